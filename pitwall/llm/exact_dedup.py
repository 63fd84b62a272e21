"""Exact duplicate texts, found by merging runs of digests in a tree.

Every input partition turns its texts into one sorted run: a row per distinct digest with the
identifier to keep and the number of copies. Runs then meet in rounds; in each round
``FAN_IN`` neighbouring runs are merged into one, which again holds one row per digest in order.
A text with very many copies therefore shrinks to one row per run before it travels,
and no task ever sees more than ``FAN_IN`` rows of it. The answer goes back down the same way:
first to the runs, then to the documents of each run.

Only DataFrame functions are used. A digest is verified at every level by the text's length and
a second, independent hash; both belong to the merge key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.stored import stored

#: Runs at the lowest level, and runs merged into one per round: two rounds end with one run.
RUNS, FAN_IN = 4096, 64

KEY = ["digest", "n_bytes", "second_hash"]

#: What :func:`exact_duplicates` returns, in SQL.
EXACT_DUPLICATES_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def fold_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def digest_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its id, its run and the merge key of its folded text."""
    text = docs.select(F.col(id_col).alias("id"), fold_ascii(F.col(text_col)).alias("folded"))
    return text.select(
        "id",
        F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"),
        F.unhex(F.sha2("folded", 256)).alias("digest"),
        F.octet_length("folded").alias("n_bytes"),
        F.xxhash64("folded").alias("second_hash"),
    )


def merged(rows: DataFrame, keep: str, size: Column) -> DataFrame:
    """One row per run and key: the largest ``keep`` and the sum of ``size``.

    The largest id is found as a struct, which Spark aggregates by sorting: each task sorts what it has by run and key,
    joins equal neighbours, and the receiving task merges the sorted rows the same way. No task needs a hash table.
    """
    return rows.groupBy("run", *KEY).agg(F.max(F.struct(keep)).alias("best"), F.sum(size).alias("group_size")).select(
        "run", *KEY, F.col("best")[keep].alias("keep_id"), "group_size")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge rows ``(run, key, keep_id, group_size)`` until a single run is left."""
    width = RUNS
    while width > 1:
        width //= FAN_IN
        runs = merged(runs.withColumn("run", F.expr(f"run div {FAN_IN}")), "keep_id", F.col("group_size"))
    return runs.drop("run")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every document which document of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z only. Of equal texts the row
    with the largest id stays. Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row
    per input row.

    A null text counts as empty, and empty texts are equal to each other. Rows that share both id
    and text are copies of each other and share one decision. A row without an id stays only if no
    copy has one. An empty table gives an empty result; other columns are ignored.
    """
    rows = stored(digest_runs(docs, id_col, text_col), "digest-runs")
    lowest = merged(rows, "id", F.lit(1))
    answers = lowest.select("run", *KEY).join(merge_runs(lowest), KEY)
    return rows.join(answers, ["run", *KEY]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when every group of equal texts keeps one row, with the largest id.

    Rows are told apart by a stored number, so ids may be missing or repeat.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    key = F.struct(F.col(id_col).alias("id"), F.col("_row").alias("row"))
    marked = mark_copies(numbered.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text")
    dropped = marked.where(~F.col("kept")).select(F.col("key.row").alias("_row"))
    return numbered.join(dropped, "_row", "left_anti").drop("_row")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all documents, keeping the newest (largest id) of each group."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
