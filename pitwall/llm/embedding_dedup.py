"""Near-duplicate embeddings by iterative quantisation.

A rotation learned on a bounded sample turns vectors into binary codes whose bits are balanced; vectors of each length
have their own, as only vectors of one length can be alike. Codes are cut
into short pieces, and each piece is a hash table: vectors whose codes agree in a piece meet there and are
compared by the cosine of the original vectors. Every vector is indexed. Equal vectors are compared once, and a
group of similar vectors leaves its task as counts and as few links that connect the same members. A group too large for
one task is dealt into blocks, and every two of its blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import components, spanning, whole_groups
from pitwall.llm.stored import stored

#: Vectors that all rotations are learned from, at most, and rounds of learning.
SAMPLE, ROUNDS = 10_000, 40

#: Bits of a code's piece; a code has as many bits as vectors have components, up to 64.
PIECE_BITS = 8

#: Vectors of a group that are compared in one task, about; larger groups are compared block by block.
BLOCK = 8192

#: Least cosine of a link.
MIN_COSINE = 0.98


def learn_rotation(vectors: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code: principal directions, turned to lose least by quantising."""
    centre = vectors.mean(axis=0)
    _, directions = np.linalg.eigh((vectors - centre).T @ (vectors - centre))
    directions = directions[:, ::-1][:, :64]
    projected = (vectors - centre) @ directions
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(directions.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return centre, directions @ turn


def compare(vectors: np.ndarray, pieces: np.ndarray, table: int, copies: np.ndarray, side: np.ndarray,
            min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Of one group of a table: linked vectors of each vector, copies counted, and pairs that connect what is linked.

    Vectors of side 0 are compared with each other, those of side 1 only with those of side 2. A pair counts only in the
    first table in which it meets.
    """
    counts, pairs = np.zeros(len(vectors), np.int64), [np.zeros((0, 2), np.int64)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    within = side[0] == 0
    left = np.flatnonzero(side < 2)
    right = left if within else np.flatnonzero(side == 2)
    step = max(1, (1 << 20) // max(len(right), 1))
    for low in range(0, len(left), step):
        some = left[low : low + step]
        mask = unit[some] @ unit[right].T >= min_cosine
        if within:
            mask[np.arange(len(some)), some] = False
        for earlier in range(table):
            mask &= pieces[some, earlier][:, None] != pieces[None, right, earlier]
        counts[some] += mask @ copies[right]
        if not within:
            counts[right] += copies[some] @ mask
        if mask.any():
            linked = mask.any(axis=1)
            pairs.append(spanning(mask[linked], some[linked], right))
    return counts, np.concatenate(pairs)


def in_blocks(keys: DataFrame, block: int) -> DataFrame:
    """Deal the rows of every ``key`` with more than ``block`` rows into blocks that meet two by two under keys of their own.

    Adds ``side``: 0 for rows that are all compared with each other, 1 and 2 for those of two blocks. Every two rows meet
    exactly once.
    """
    sizes = keys.groupBy("key").count().where(F.col("count") > block)
    large = sizes.select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = keys.join(large, "key", "left").withColumn("own", F.pmod(F.xxhash64("first", F.lit(1)), F.coalesce("blocks", F.lit(1))).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    key = F.when(F.col("blocks").isNull(), F.col("key")).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    return met.withColumn("side", side).withColumn("key", key).drop("blocks", "own", "other")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Links and component of every vector: ``id_col, n_links, component_id, kept``, one row per input row.

    Vectors link when their labels are equal and their cosine in double precision is at least ``min_cosine``.
    Retrieval is approximate: a link is missed if the codes of its vectors agree in no piece; none is made up. The
    component is the smallest id reachable, and that row is kept. Vectors that are null, empty, zero or with null or
    non-finite components link with nothing, and so do vectors of different lengths and rows without a label. Of rows
    that share an id each has its own answer. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.pmod(F.spark_partition_id(), F.lit(4096)).alias("run"), vector.alias("vector"),
        F.col(label_col).cast("string").alias("label"), F.coalesce(sound & F.col(label_col).isNotNull(), F.lit(False)).alias("sound"))
    text = F.concat_ws("|", "label", F.array_join(F.col("vector").cast("array<string>"), ","))
    rows = stored(rows.withColumn("digest", F.when(F.col("sound"), F.sha2(text, 256))), "vectors")
    usable = rows.where("sound")
    id_type = rows.schema["id"].dataType.simpleString()
    lowest = usable.groupBy("run", "digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    distinct = stored(lowest.groupBy("digest").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")), "distinct-vectors")

    sizes = distinct.groupBy(F.size("vector").alias("length")).count().toPandas().set_index("length")["count"]
    # Each length has its part of the sample, at least a few of its vectors.
    share = F.greatest(F.lit(0.9 * SAMPLE / max(sizes.sum(), 1)), 64 / F.col("n_alike"))
    lengths = spark.createDataFrame([(int(k), int(n)) for k, n in sizes.items()], "length int, n_alike long")
    drawn = distinct.join(F.broadcast(lengths), F.size("vector") == F.col("length")).where(
        F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < share * (1 << 30)).select("length", "vector").toPandas()
    rotations = {}
    for length in sizes.index:
        sample = np.array(drawn["vector"][drawn["length"] == length].tolist() or [[1.0] * length])
        rotations[int(length)] = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == length)))
                values = own.column(2).flatten().to_numpy().reshape(own.num_rows, -1)
                centre, projection = rotations[int(length)]
                bits = (values / np.linalg.norm(values, axis=1, keepdims=True) - centre) @ projection >= 0
                pieces = np.packbits(bits, axis=1)[:, : max(1, bits.shape[1] // PIECE_BITS)]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array([x.tobytes() for x in pieces], pa.binary())], [*own.schema.names, "code"])

    codes = stored(distinct.select("first", "copies", "vector", "label").mapInArrow(
        coded, f"first {id_type}, copies long, vector array<double>, label string, code binary"), "vector-codes")
    tables = codes.select(F.explode(F.sequence(F.lit(0), F.length("code") - 1)).alias("table"), "*")
    keys = tables.select(F.xxhash64(F.size("vector"), "label", "table", F.substring("code", F.col("table") + 1, F.lit(1))).alias("key"), "*")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, bounds in whole_groups(batches):
            vectors, codes = group.column("vector").combine_chunks(), group.column("code").to_pylist()
            values, at = vectors.flatten().to_numpy(), np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
            table, copies, side = (group.column(c).to_numpy() for c in ("table", "copies", "side"))
            first = group.column("first").combine_chunks()
            counts, pairs = np.zeros(group.num_rows, np.int64), [np.zeros((0, 2), np.int64)]
            for low, high in zip(bounds[:-1], bounds[1:]):
                if high - low > 1:
                    same = values[at[low] : at[high]].reshape(high - low, -1)
                    pieces = np.frombuffer(b"".join(codes[low:high]), np.uint8).reshape(high - low, -1)
                    counts[low:high], own = compare(same, pieces, table[low], copies[low:high], side[low:high], min_cosine)
                    pairs.append(own + low)
            some, pair = np.flatnonzero(counts), np.concatenate(pairs)
            a = pa.concat_arrays([first.take(pa.array(some)), first.take(pa.array(pair[:, 0]))])
            b = pa.concat_arrays([pa.nulls(len(some), first.type), first.take(pa.array(pair[:, 1]))])
            n = np.concatenate([counts[some], np.zeros(len(pair), np.int64)])
            yield pa.RecordBatch.from_arrays([a, b, pa.array(n)], ["a", "b", "n"])

    found = stored(in_blocks(keys, block).repartition(n_parts, "key").sortWithinPartitions("key").mapInArrow(linked, f"a {id_type}, b {id_type}, n long"), "vector-links")
    others = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    reached = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "first")
    classes = distinct.select("digest", "first", "copies").join(others, "first", "left").join(reached, "first", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    answers = lowest.select("run", "digest").join(classes, "digest")
    component = F.coalesce("component_id", "id")
    return rows.join(answers, ["run", "digest"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings of a label whose cosine is at least 0.98, keeping one of each group."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
