"""Resampling a corpus towards a target distribution, by importance weights over hashed words.

Words are hashed to a fixed number of buckets. A bucket gains by how much likelier it is in the target than in the
corpus, and a document's weight is the sum of the gains of its words. The sums are exact integers, worked out
bit-sliced: the counts of a document's buckets are written as planes of one bit a bucket, and so are the gains, one set
of planes for each sign. The bits that a count plane and a gain plane share, counted and multiplied by the two planes'
powers of two, add up to the weight.

The draw keeps the documents with the greatest sums of weight and seeded Gumbel noise, which samples without
replacement in proportion to the importance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.stored import stored
from pitwall.llm.textbytes import FOLD, Slice, slices, word_spans

BUCKETS = 10_000

#: Gains are whole thousandths of a natural logarithm.
SCALE = 1000

#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

PERCENT, SEED = 10, 2024

#: Bytes between words: all of ASCII but letters and digits.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_WORDS = -(-BUCKETS // 64)
# The checksum's table, taken from checksums of single bytes by undoing their first and last inversion.
_CRC = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)
#: Words up to this many bytes are hashed together, byte by byte; longer ones singly.
_TOGETHER = 48
#: Texts whose planes are held at once.
_BLOCK = 512


def word_buckets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of a slice, A-Z folded to a-z, and how many words each text has."""
    starts, ends, n_words = word_spans(part, BREAKS)
    data, length = FOLD[part.data], ends - starts
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-length, kind="stable")
    long = int(np.searchsorted(-length[order], -_TOGETHER))
    for k in range(min(_TOGETHER, int(length.max(initial=0)))):
        own = order[long : np.searchsorted(-length[order], -k)]  # words with more than k bytes
        crc[own] = _CRC[(crc[own] ^ data[starts[own] + k]) & np.uint32(0xFF)] ^ (crc[own] >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for word in order[:long]:
        crc[word] = zlib.crc32(data[starts[word] : ends[word]].tobytes())
    return crc.astype(np.int64) % BUCKETS, n_words


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket; null counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                totals += np.bincount(word_buckets(part)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": totals})

    counted = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # one row a bucket
    totals = np.zeros(BUCKETS, np.int64)
    totals[found["bucket"]] = found["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log-ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    n_corpus, n_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([floor(SCALE * log(float((t + 1) * n_corpus) / float((s + 1) * n_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _planes(at: np.ndarray, values: np.ndarray, n_rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """The bits of ``values`` as planes: for each power of two, one bit a place, packed by 64; places ``at`` rise."""
    for power in range(int(values.max(initial=0)).bit_length()):
        set_at = at[(values >> power) & 1 == 1]
        plane = np.zeros(n_rows * _WORDS, np.uint64)
        if len(set_at):
            row, bucket = np.divmod(set_at, BUCKETS)
            word = row * _WORDS + bucket // 64
            first = np.flatnonzero(np.diff(word, prepend=-1))
            plane[word[first]] = np.bitwise_or.reduceat(np.uint64(1) << (bucket % 64).astype(np.uint64), first)
        yield power, plane.reshape(n_rows, _WORDS)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Signed powers of two with the plane of the buckets whose gain holds that power with that sign."""
    signed = []
    for sign in (1, -1):
        size = np.maximum(sign * gains, 0)
        signed += [(sign << power, plane[0]) for power, plane in _planes(np.arange(BUCKETS), size, 1)]
    return signed


def text_weights(part: Slice, signed: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and exact weight of each text of a slice."""
    buckets, n_words = word_buckets(part)
    weights, upto = np.zeros(len(n_words), np.int64), np.append(0, np.cumsum(n_words))
    for first in range(0, len(n_words), _BLOCK):
        last = min(first + _BLOCK, len(n_words))
        own = np.repeat(np.arange(last - first), n_words[first:last])
        at, counts = np.unique(own * BUCKETS + buckets[upto[first] : upto[last]], return_counts=True)
        for power, plane in _planes(at, counts, last - first):
            rows = np.flatnonzero(plane.any(axis=1))
            used = plane[rows]
            for factor, gain in signed:
                shared = np.bitwise_count(used & gain).sum(axis=1, dtype=np.int64)
                weights[first + rows] += (factor << power) * shared
    return n_words, weights


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``n_features`` (words) and ``weight`` to every row, replacing columns of those names.

    A text that is null or has no word has weight 0. Texts are read whole, however long.
    """
    signed = gain_planes(gains)

    @F.pandas_udf("n_features long, weight long")
    def weight(texts: pd.Series) -> pd.DataFrame:
        found = [text_weights(part, signed) for part in slices(pa.Array.from_pandas(texts, type=pa.large_string()))]
        counts, weights = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
        return pd.DataFrame({"n_features": np.concatenate(counts), "weight": np.concatenate(weights)})

    others = [c for c in docs.columns if c.lower() not in ("n_features", "weight")]
    weighed = docs.withColumn("__weighed", weight.asNondeterministic()(F.coalesce(F.col(text_col), F.lit(""))))
    return weighed.select(*others, "__weighed.n_features", "__weighed.weight")


def draw(weighed: DataFrame, id_col: str = "doc_id", percent: int = PERCENT, least_words: int = LEAST_WORDS,
         seed: int = SEED) -> DataFrame:
    """Add ``score`` (weight and noise) and ``rank``, which numbers the drawn rows from the greatest score on.

    So many percent of the rows with enough words are drawn, rounded down; the others' rank is null. Ties go to the
    smaller id. The noise depends on seed and id only: rows that share an id have equal noise, and a null id counts as
    an empty one. The order is a sort over ranges, so no task sees all rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-float(SCALE) * F.log(-F.log(share)))
    scored = weighed.drop("rank").withColumn("score", score).withColumn("__enough", F.col("n_features") >= least_words)
    # The id of a row in the sorted table holds its partition in the upper bits and its place there in the lower 33.
    placed = stored(scored.orderBy(F.desc("__enough"), F.desc("score"), id_col)
                    .withColumn("__place", F.monotonically_increasing_id()), "importance-order")
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("__enough").alias("enough")).orderBy("part")
    first, enough, offsets = 0, 0, []
    for row in sizes.collect():  # one row a partition
        offsets.append((row["part"], first))
        first, enough = first + row["n"], enough + row["enough"]
    before = placed.sparkSession.createDataFrame(offsets, "__part long, __first long")
    rank = F.col("__first") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1
    ranked = F.when(F.col("__enough") & (rank <= percent * enough // 100), rank)
    return placed.join(F.broadcast(before), part == F.col("__part")).select(
        *[c for c in weighed.columns if c.lower() not in ("score", "rank")], "score", ranked.alias("rank"))


def importance_sample(docs: DataFrame, target: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      percent: int = PERCENT) -> DataFrame:
    """Mark the rows of ``docs`` that a draw towards the texts of ``target`` takes.

    Repeated rows count again, in the corpus and in the draw. An empty target makes rare words gain; an empty corpus
    gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    # Stored before it is sorted, as a sort looks at its input twice.
    return draw(stored(weigh(docs, gains, text_col).drop(text_col), "importance-weights"), id_col, percent)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by how much it resembles the benchmark's texts and draw a tenth of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return importance_sample(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
