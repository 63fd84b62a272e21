"""Connected components of a link table, as repeated DataFrame joins, and helpers to find links in sorted groups.

Each round hooks every node to its smallest neighbour, follows these pointers to their ends, and replaces both
ends of every link by the nodes reached. Links within a component vanish, so the table shrinks until none is
left. Nothing is collected: a round asks only whether links or unfinished pointers remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.stored import drop, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a node to itself don't matter.
    Nodes without a link to another one are left out.
    """
    edges = stored(_clean(links), "links")
    found = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        roots = _follow(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        moved = edges.join(roots.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a").join(
            roots.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
        fewer = stored(_clean(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "links")
        drop(edges)
        edges = fewer
        if found is None:
            found = roots
            continue
        onward = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        longer = stored(found.join(onward, "root", "left").select("node", F.coalesce("further", "root").alias("root")), "roots")
        drop(found)
        drop(roots)
        found = longer
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if found is None else found
    return nodes.withColumnRenamed("root", "component")


def _follow(pointers: DataFrame) -> DataFrame:
    """Pointers ``node, root`` doubled until each leads to a node that points to itself."""
    pointers = stored(pointers, "roots")
    while True:
        steps = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        doubled = pointers.join(steps, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved"))
        doubled = stored(doubled, "roots")
        drop(pointers)
        if doubled.where("moved").isEmpty():
            return doubled
        pointers = doubled


def _clean(links: DataFrame) -> DataFrame:
    """Links between different nodes, the larger one first, each once."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches into tables that hold all rows of each key, with the bounds of the keys' runs."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        own = int(np.searchsorted(keys.to_numpy(), last.as_py(), "left"))
        if own == 0 and waiting and waiting[-1].column(key)[-1] == last:
            waiting.append(batch)
            continue
        yield from _runs([*waiting, batch.slice(0, own)], key)
        waiting = [batch.slice(own)]
    yield from _runs(waiting, key)


def _runs(parts: list[pa.RecordBatch], key: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    if sum(p.num_rows for p in parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).to_numpy()
        yield table, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def spanning(mask: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Few pairs that connect what ``mask`` connects: each row's partners are tied to the first of them.

    ``mask[i, j]`` links ``rows[i]`` with ``cols[j]``. A clique gives about as many pairs as members.
    """
    i, j = np.nonzero(mask)
    first = cols[mask.argmax(axis=1)]
    pairs = np.concatenate([np.stack([cols[j], first[i]], 1), np.stack([rows[i], first[i]], 1)])
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
