"""How document filters interact: what each removes depending on the filters before it.

Every document is reduced to the set of filters it fails. Documents with the same set form a cell, so a part of the
corpus has at most 32 cells, whatever its size. A Gray-code walk visits all subsets of the filters, switching one
filter at a time: every cell counts how many of the active filters it fails, and the survivors change only by the cells
whose counter leaves or reaches zero. From the survivors of all subsets, each step of each order of the filters is a
difference of two.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.stored import stored
from pitwall.llm.textbytes import Slice, slices, span_hashes, word_spans

#: A: few words; B: many repeated words; C: many capitals; D: markup characters; E: a copy of another text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10
MARKUP = np.isin(np.arange(256), list(b"#$%&*|"))

_COPY = 1 << FILTERS.index("E")
_ORDERS = ["".join(order) for order in permutations(FILTERS)]

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_filters(part: Slice) -> np.ndarray:
    """For each text of a slice, which of the filters A to D it fails, as bits; distinct words differ in a 64-bit hash."""
    starts, ends, n_words = word_spans(part)
    own = np.repeat(np.arange(len(n_words)), n_words)
    words = span_hashes(part.data, starts, ends)
    order = np.lexsort((words, own))
    own, words = own[order], words[order]
    new = np.append(True, (own[1:] != own[:-1]) | (words[1:] != words[:-1]))[: len(own)]
    distinct = np.bincount(own[new], minlength=len(n_words))

    def count(marked: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(marked))
        return upto[part.ends] - upto[part.starts]

    capitals = count((part.data >= 65) & (part.data <= 90))
    characters = count((part.data & 0xC0) != 0x80)
    fails = [n_words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * n_words,
             100 * capitals > MOST_CAPITALS_PERCENT * characters, count(MARKUP[part.data]) > 0]
    return sum(failed.astype(np.int32) << bit for bit, failed in enumerate(fails))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of the filters: row s sums the rows of ``cells`` whose failed filters avoid s."""
    masks = np.arange(len(cells))
    failures, alive, subset = np.zeros(len(cells), int), cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = alive
    for step in range(1, len(cells)):
        switched = step & -step  # the bit in which this Gray code differs from the one before
        subset ^= switched
        touched = (masks & switched) > 0
        if subset & switched:
            alive = alive - cells[touched & (failures == 0)].sum(axis=0)
            failures[touched] += 1
        else:
            failures[touched] -= 1
            alive = alive + cells[touched & (failures == 0)].sum(axis=0)
        states[subset] = alive
    return states


def all_orders(cells: np.ndarray) -> list[tuple]:
    """A row for every step of every order of the filters; ``cells`` has documents, good and toxic ones by failed set."""
    states, masks = survivors(cells), np.arange(len(cells))
    steps, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in _ORDERS:
        subset = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            lost = states[subset] - states[subset | bit]
            subset |= bit
            shapley[name] += int(lost[0])
            steps.append((order, step, name, int(states[subset][0]), *map(int, lost)))
    failing = {f: int(cells[(masks & 1 << k) > 0, 0].sum()) for k, f in enumerate(FILTERS)}
    alone = {f: int(cells[1 << k, 0]) for k, f in enumerate(FILTERS)}
    return [(order, step, kept, lost, failing[f] - lost, alone[f], good, toxic, shapley[f])
            for order, step, f, kept, lost, good, toxic in steps]


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Documents, good and toxic ones by part and set of failed filters: ``part, mask, n, good, toxic``.

    Of equal texts, the row with the smallest id is the original and the others are copies. Texts are compared by
    their SHA-256. No row meets its copies: of each text only the original's row is kept beside the totals, and the
    copies of a cell are its total less its originals. So a text that makes up a third of the corpus is no hot spot.
    """

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        found = [failed_filters(part) for part in slices(pa.Array.from_pandas(texts, type=pa.large_string()))]
        return pd.Series(np.concatenate(found) if found else np.zeros(0), dtype="int32")

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), failed.asNondeterministic()(text).alias("mask"))
    marks = labels.groupBy(F.col(id_col).alias("labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = rows.join(marks, F.col("id") == F.col("labelled"), "left").select(
        "id", "part", "digest", "mask", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    # One short row for each text, part and task is shuffled; stored once, as both sums below read it.
    texts = stored(rows.groupBy("digest", "part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct("id", "part", "good", "toxic")).alias("first")), "filter-audit")
    first = texts.groupBy("digest", "mask").agg(F.min("first").alias("first"))
    originals = first.select("first.part", "mask", F.lit(1).cast("long").alias("n"), "first.good", "first.toxic")
    copies = texts.select("part", F.col("mask") + _COPY, "n", "good", "toxic").unionAll(
        originals.select("part", F.col("mask") + _COPY, -F.col("n"), -F.col("good"), -F.col("toxic")))
    return originals.unionAll(copies).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """What every filter removes at every place of every order, for each value of ``part_col``.

    A null text counts as empty, a null part as an empty name, and a row without an id comes before all others. Rows
    that repeat an id and text count as copies but for one; of repeated labels the greatest counts. Texts are read
    whole. An empty table gives no rows.
    """

    def walk(part: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((1 << len(FILTERS), 3), np.int64)
        cells[part["mask"]] = part[["n", "good", "toxic"]]
        found = pd.DataFrame(all_orders(cells), columns=[c.split()[0] for c in REPORT.split(", ")[1:]])
        found.insert(0, "part", part["part"].iloc[0])
        return found

    # At most 32 rows of a part meet in a task.
    return failure_cells(docs, labels, id_col, text_col, part_col).groupBy("part").applyInPandas(walk, REPORT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five common filters over all documents, by language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return audit_filters(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
