"""Near-duplicate texts by SimHash fingerprints, retrieved through a Golay code.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. Two fingerprints that differ in at most three
bits differ in at most one bit in at least two segments. The binary Golay code (23, 12) turns a segment into the
indices of its nearby codewords, one to six, such that segments with at most one differing bit always share an
index. So the pairs of indices of every two segments are keys that no link can miss; fingerprints that share a key
are compared bit by bit.

Only distinct fingerprints take part, however many texts have them, and a group of similar fingerprints is reduced
to few links that connect the same members before anything leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import components, spanning, whole_groups
from pitwall.llm.stored import stored

#: Words per shingle, seed of the shingle hash, and differing bits up to which two fingerprints link.
SHINGLE, SEED, MAX_BITS = 3, 42, 3

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))

#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

#: Groups up to this size are compared pair by pair across many groups at once.
SMALL_GROUP = 16

#: Runs that share their answer for a fingerprint; keeps a very common fingerprint from landing in one task.
RUNS = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: lower-cased A-Z, words between white space, hashed word shingles, majority per bit."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return sum(1 << int(k) for k in np.flatnonzero(2 * counts > len(hashes)))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


def error_patterns() -> np.ndarray:
    """For each syndrome, the errors of at most three bits and those of four bits that lead to a codeword; -1 fills up.

    A word within two bits of its codeword has only that one. A word three bits away has five more at a
    distance of four, which are what a neighbour on their side decodes to.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table = np.full((1 << 11, 6), -1)
    filled = np.zeros(1 << 11, int)
    for error, syndrome in zip(errors, _syndromes(errors), strict=True):
        table[syndrome, filled[syndrome]] = error
        filled[syndrome] += 1
    return table


def codeword_keys(fingerprints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint: its row number and a key of two codeword indices and their segments."""
    nearby = []
    for low, width in SEGMENTS:
        segment = (fingerprints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        pattern = errors[_syndromes(segment)]
        nearby.append(np.where(pattern < 0, -1, (segment[:, None] ^ pattern) >> 11))
    rows, keys = [], []
    for number, (one, two) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        both = (nearby[one][:, :, None] >= 0) & (nearby[two][:, None, :] >= 0)
        key = (number << 24) | (nearby[one][:, :, None] << 12) | nearby[two][:, None, :]
        rows.append(np.nonzero(both)[0])
        keys.append(key[both])
    return np.concatenate(rows), np.concatenate(keys)


def _links(one: np.ndarray, other: np.ndarray, number: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Whether fingerprints link and first meet under keys of the segment pair ``number``.

    Fingerprints with at most one differing bit in both segments of an earlier pair have met there already.
    """
    differing = one ^ other
    near = [np.bitwise_count(differing >> np.uint64(low) & np.uint64((1 << width) - 1)) <= 1 for low, width in SEGMENTS]
    linked = np.bitwise_count(differing) <= max_bits
    for earlier, (first, second) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        linked &= ~((earlier < number) & near[first] & near[second])
    return linked


def close_pairs(values: np.ndarray, numbers: np.ndarray, bounds: np.ndarray, max_bits: int) -> np.ndarray:
    """Row pairs that connect all rows that link inside the runs that ``bounds`` delimit.

    ``numbers`` says which pair of segments the key of each row belongs to.
    """
    found = [np.zeros((0, 2), np.int64)]
    sizes = np.diff(bounds)
    after = np.repeat(np.where(sizes <= SMALL_GROUP, bounds[1:], 0), sizes)  # end of each row's run, if it is small
    at = np.arange(len(values))
    for lag in range(1, SMALL_GROUP):
        at = at[at + lag < after[at]]
        if not len(at):
            break
        near = at[_links(values[at], values[at + lag], numbers[at], max_bits)]
        found.append(np.stack([near + lag, near], 1))
    for run in np.flatnonzero(sizes > SMALL_GROUP):
        low, high = bounds[run], bounds[run + 1]
        rows = max(1, (1 << 20) // int(high - low))
        for start in range(low, high, rows):
            some = np.arange(start, min(start + rows, high))
            others = np.arange(low, some[-1] + 1)
            mask = _links(values[some][:, None], values[others][None, :], numbers[low], max_bits)
            mask &= some[:, None] > others[None, :]
            linked = mask.any(axis=1)
            if linked.any():
                found.append(spanning(mask[linked], some[linked], others))
    return np.concatenate(found)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every text: ``id_col, fingerprint, component_id``, one row per input row.

    Fingerprints link when they differ in at most ``max_bits`` (three or fewer) bits. The component is the smallest
    id reachable through links, the text's own included. A text with fewer words than a shingle is one shingle; null
    texts and texts without a word have the fingerprint zero, which links like any other. Repeated rows are linked.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find differences of up to {MAX_BITS} bits")
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select(
        F.col(id_col).alias("id"),
        F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values.view(np.int64))], ["id", "run", "print"])

    id_type = named.schema["id"].dataType.simpleString()
    prints = stored(named.mapInArrow(hashed, f"id {id_type}, run int, print long"), "fingerprints")
    lowest = prints.groupBy("run", "print").agg(F.min("id").alias("first"))
    distinct = stored(lowest.groupBy("print").agg(F.min("first").alias("first")), "distinct-fingerprints")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = error_patterns()
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                some = batch.slice(start, 4096)
                rows, keys = codeword_keys(some.column(0).to_numpy().view(np.uint64), errors)
                taken = some.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(keys), *taken.columns], ["key", "print", "first"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            numbers = table.column("key").to_numpy() >> 24
            pairs = close_pairs(table.column("print").to_numpy().view(np.uint64), numbers, bounds, max_bits)
            first = table.column("first").combine_chunks()
            yield pa.RecordBatch.from_arrays([first.take(pa.array(pairs[:, k])) for k in (0, 1)], ["a", "b"])

    keys = distinct.where("first IS NOT NULL").mapInArrow(keyed, f"key long, print long, first {id_type}")
    links = keys.repartition(n_parts, "key").sortWithinPartitions("key").mapInArrow(linked, f"a {id_type}, b {id_type}")
    reached = components(links).withColumnRenamed("node", "first")
    classes = distinct.join(reached, "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    answers = lowest.select("run", "print").join(classes, "print")
    return prints.join(answers, ["run", "print"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when every group of near-duplicates keeps one row, with the smallest id.

    Rows are told apart by a stored number, so ids may repeat. A row without an id stays only if its group has no id.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    marked = near_duplicates(numbered, "_row", text_col).join(numbered.select("_row", F.col(id_col).alias("id")), "_row")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col("_row").alias("row")))
    kept = marked.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").drop("_row")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word-shingle fingerprints differ in at most three bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
