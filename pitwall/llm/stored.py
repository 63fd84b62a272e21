"""Intermediate tables in the shared work folder.

Iterative operators cut their lineage by writing a table under the folder that
``spark.checkpoint.dir`` names and reading it back, so a lost executor costs a
re-read and not a recomputation. Folders made here are removed when they are
dropped or when the Python process ends; no other folder is ever removed.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from pitwall.runtime import _fs_path, work_dir

#: Bytes of rows that a task holds before it writes them, and at most about as many that a reader holds at a time.
ROW_GROUP_BYTES = 1 << 24

_made: dict[str, SparkSession] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it as read from there.

    A row may hold a whole block of texts. So sizes are checked from the first row on and not, as is usual, after a hundred.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    _made[path] = spark
    (df.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size.row.check.min", 1).parquet(path))
    back = spark.read.schema(df.schema).parquet(path)
    back._stored_path = path
    return back


def drop(df: DataFrame) -> None:
    """Remove the folder behind a DataFrame that :func:`stored` returned."""
    _remove(getattr(df, "_stored_path", ""))


def _remove(path: str) -> None:
    spark = _made.pop(path, None)
    if spark is not None:
        fs, folder = _fs_path(spark, path)
        fs.delete(folder, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_made):
        try:
            _remove(path)
        except Exception:  # the JVM may be gone already; the folder then stays with the cluster's clean-up
            return
