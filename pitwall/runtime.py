"""Session-level helpers: shared work folders and path checks.

Jobs that must write intermediate tables (staging areas, lakes of a dry run,
stream checkpoints, stored status tables) put them under the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def run_id() -> str:
    """A short unique id for one run."""
    return uuid.uuid4().hex[:12]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/pitwall-work/{name}-{run_id()}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def uri(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as libraries other than Hadoop's understand it."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toUri().toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of the entries of a folder, in order; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return sorted(str(entry.getPath()) for entry in fs.listStatus(p)) if fs.exists(p) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
