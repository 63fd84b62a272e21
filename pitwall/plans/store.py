"""Session stores: Parquet datasets whose unit of replacement is a whole session.

A write replaces exactly the sessions it contains and leaves all others alone; an empty write changes nothing. Every
stored row carries the version of its copy (delivery_id, fetched_at), the flat ``source_file`` name and
``published_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import runtime
from pitwall.functions import naming
from pitwall.runtime import path_exists
from pitwall.schemas import KEY, STORED, VERSION_ORDER, struct
from pitwall.sources.files import partition_path, write_files

STORED_COLUMNS = [f.name for f in STORED.fields]
SEASON_GRAIN = ["series_id", "season"]
DELIVERY_GRAIN = ["delivery_id"]
# Replacements that are recorded but may not be finished yet, in a folder that readers of the dataset skip.
_REPLACING = "_replacing"
# Marks a store with one file per partition; others were written by Spark's partitioned writer and are kept that way.
_SINGLE_FILES = "_single-files"


def to_stored(rows: DataFrame, fetched_at=None, published_at=None) -> DataFrame:
    """Shape rows into the stored layout, filling missing version and name columns.

    ``fetched_at`` stamps rows without their own version (a collection run);
    a null KEY part fails the write instead of producing a 'null' name.
    """
    cols = set(rows.columns)
    exprs = []
    for f in STORED.fields:
        if f.name in cols:
            e = F.col(f.name)
        elif f.name == "fetched_at" and fetched_at is not None:
            e = F.lit(fetched_at)
        elif f.name == "source_file":
            e = naming.session_file_name()
        elif f.name == "published_at" and published_at is not None:
            e = F.lit(published_at)
        else:
            e = F.lit(None)
        exprs.append(e.cast(f.dataType).alias(f.name))
    guard = F.lit(True)
    for c in KEY:
        guard = guard & F.col(c).isNotNull()
    checked = F.when(guard, F.lit(True)).otherwise(
        F.raise_error(F.lit("a session key is incomplete; quarantine such rows before storing")))
    return rows.where(checked).select(*exprs)


def restrict_to(df: DataFrame, pairs: DataFrame, columns=tuple(SEASON_GRAIN)) -> DataFrame:
    """Rows of ``df`` whose ``columns`` values occur in ``pairs``; on partition columns only those partitions are read."""
    cols = list(columns)
    return df.join(pairs.select(*cols).distinct(), cols, "left_semi")


def newest_versions(stored: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """KEY and the newest version per session, optionally only of the given (series, season)s."""
    if seasons is not None:
        stored = restrict_to(stored, seasons)
    return stored.groupBy(*KEY).agg(F.max(F.struct(*VERSION_ORDER)).alias("version"))


class SessionStore:
    """A folder of sessions stored as Parquet, partitioned by ``grain``, with one file per partition.

    With the KEY grain every session is its own partition folder, named by its key. With a coarser grain such as
    (series_id, season), a write merges the new sessions into the touched partitions (copy-on-write): rows of the
    replaced sessions are dropped, all other rows are kept, and each touched partition is rewritten as a whole. Either
    way a write replaces exactly the sessions it contains. A store has one writer at a time.

    Copy-on-write replaces folders one after another, so a run can stop between two of them. The merged partitions are
    therefore recorded before any folder changes. Records are numbered in order; a write first finishes every older one
    that is complete but not marked as finished, so no record is ever put in place over something written after it.
    Until then readers see its rows instead of the partitions it replaces. A record that a stopped run left
    incomplete has changed nothing and is ignored.
    """

    def __init__(self, spark: SparkSession, path: str, grain=tuple(KEY)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.grain = list(grain)

    def read(self) -> DataFrame:
        """All stored rows in the stored layout; empty if nothing was ever written."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED)
        stored = self.spark.read.schema(STORED).option("basePath", self.path).parquet(self.path).select(*STORED_COLUMNS)
        for record in self._unfinished():
            recorded = self.spark.read.schema(STORED).parquet(f"{record}/rows")
            replaced = recorded.select(*self.grain).distinct()
            stored = stored.join(replaced, self.grain, "left_anti").select(*STORED_COLUMNS).unionByName(recorded)
        return stored

    def write(self, rows: DataFrame) -> None:
        """Replace, whole, every session present in ``rows``; leave all others untouched.

        ``rows`` is evaluated up to three times; store it first if that is expensive. If it depends on what this store
        holds, call ``recover`` before reading that.
        """
        stored = to_stored(rows)
        if not path_exists(self.spark, self.path):
            runtime.touch(self.spark, f"{self.path}/{_SINGLE_FILES}")
            self._add(stored)
            return
        if self.grain == KEY:
            self._replace(stored)
            return
        self.recover()
        # As long as the list of folders that Spark's commit replaces.
        touched = map(self.partition_folder, stored.select(*self.grain).distinct().toLocalIterator())
        existing = [folder for folder in touched if path_exists(self.spark, folder)]
        if not existing:
            self._add(stored)
            return
        record = self._next_record()
        self._merged(existing, stored).write.parquet(f"{record}/rows")
        self._finish(record)
        runtime.remove_made(self.spark, f"{record}/rows")  # before its mark, without which it would count as unfinished
        runtime.remove_made(self.spark, record)

    def recover(self) -> None:
        """Put recorded partitions in place that a stopped or failed write left unfinished, oldest first."""
        for record in self._unfinished():
            self._finish(record)

    def _records(self) -> list[str]:
        return runtime.list_folder(self.spark, f"{self.path}/{_REPLACING}")

    def _unfinished(self) -> list[str]:
        """Complete records without the mark of a finished replacement, in the order they were written."""
        return [r for r in self._records()
                if not path_exists(self.spark, f"{r}/finished") and path_exists(self.spark, f"{r}/rows/_SUCCESS")]

    def _next_record(self) -> str:
        last = max((int(r.rsplit("/", 1)[1].split("-")[0]) for r in self._records()), default=0)
        return f"{self.path}/{_REPLACING}/{last + 1:09d}-{runtime.run_id()}"

    def _finish(self, record: str) -> None:
        self._replace(self.spark.read.schema(STORED).parquet(f"{record}/rows"))
        runtime.touch(self.spark, f"{record}/finished")

    def _replace(self, stored: DataFrame) -> None:
        """Put ``stored`` in place of the partitions it touches."""
        if path_exists(self.spark, f"{self.path}/{_SINGLE_FILES}"):
            self._add(stored)
            return
        (stored.hint("rebalance", *self.grain).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.grain).parquet(self.path))

    def _add(self, stored: DataFrame) -> None:
        """Write ``stored`` where none of its partitions exists yet or all have a single file, which the new one replaces."""
        if path_exists(self.spark, f"{self.path}/{_SINGLE_FILES}"):
            grain = self.grain
            write_files(stored, self.path, grain, lambda *values: f"{partition_path(grain, values)}/sessions.parquet")
            return
        stored.hint("rebalance", *self.grain).write.mode("append").partitionBy(*self.grain).parquet(self.path)

    def _merged(self, folders: list[str], stored: DataFrame) -> DataFrame:
        """The partitions in ``folders`` after replacing the incoming sessions; only these folders are read."""
        existing = self.spark.read.schema(STORED).option("basePath", self.path).parquet(*folders)
        kept = existing.select(*STORED_COLUMNS).join(stored.select(*KEY).distinct(), KEY, "left_anti")
        return kept.unionByName(stored)

    def partition_folder(self, values) -> str:
        """Folder of the partition with the given grain values."""
        return f"{self.path}/{partition_path(self.grain, [values[c] for c in self.grain])}"

    def versions(self, seasons: DataFrame | None = None) -> DataFrame:
        """KEY and the newest stored version per session, optionally only of the given (series, season)s."""
        return newest_versions(self.read(), seasons)

    def per_session(self, aggregates: Sequence[Column], seasons: DataFrame | None = None) -> DataFrame:
        """KEY and ``aggregates`` of each session's rows, optionally only of the given (series, season)s."""
        stored = self.read()
        return (stored if seasons is None else restrict_to(stored, seasons)).groupBy(*KEY).agg(*aggregates)


def lake_store(spark: SparkSession, path: str) -> SessionStore:
    """A lake: sessions kept in one partition per series and season, replaced by copy-on-write."""
    return SessionStore(spark, path, SEASON_GRAIN)


class BatchStore:
    """Sessions kept in the order of their writes: each write adds a batch, and a session is read from its newest one.

    A write thus costs as much as the sessions it brings, however many the store holds, and nothing stored before is
    written again. A batch is a file per writing task, so their number doesn't follow the number of sessions. It counts
    once it is complete, so a stopped write changes nothing. ``unit`` names the columns whose equal values make the rows
    that are replaced together: a session's by default. After ``_MERGED_AFTER`` batches a write first merges them into
    one; those before it are never read again, and ``retired`` lists them for the storage's own clean-up. A store has one
    writer at a time.
    """

    _MERGED_AFTER = 50

    def __init__(self, spark: SparkSession, path: str, unit=tuple(KEY)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.unit = list(unit)

    def _folders(self) -> list[str]:
        return [folder for folder in runtime.list_folder(self.spark, self.path) if "/batch=" in folder]

    def _batches(self) -> list[str]:
        """Complete batches from the last merged one on, oldest first."""
        batches = []
        for folder in reversed(self._folders()):
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                batches.insert(0, folder)
                if path_exists(self.spark, f"{folder}/_merged"):
                    break
        return batches

    def retired(self) -> list[str]:
        """Batches that a later merged one holds and batches of stopped writes: nothing reads them."""
        return sorted(set(self._folders()) - set(self._batches()))

    def _rows(self, batches: list[str]) -> DataFrame:
        """All rows of the given batches, replaced ones too, with the number of their batch."""
        schema = struct([*STORED.fields, T.StructField("batch", T.IntegerType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*batches)

    def read(self) -> DataFrame:
        """All stored rows in the stored layout; empty if nothing was ever written. Later writes don't change them."""
        batches = self._batches()
        if not batches:
            return self.spark.createDataFrame([], STORED)
        stored = self._rows(batches)
        if len(batches) == 1:
            return stored.select(*STORED_COLUMNS)
        later = stored.where(F.col("batch") > int(batches[0].rsplit("=", 1)[1]))
        newest = later.groupBy(*[F.col(c).alias(f"_{c}") for c in self.unit]).agg(F.max("batch").alias("_newest"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.unit]
        return stored.join(newest, same, "left").where("_newest IS NULL OR batch = _newest").select(*STORED_COLUMNS)

    def write(self, rows: DataFrame) -> None:
        """Replace, whole, every session present in ``rows``; leave all others untouched. ``rows`` is evaluated once."""
        if len(self._batches()) >= self._MERGED_AFTER:
            merged = self._next_batch()
            runtime.touch(self.spark, f"{merged}/_merged")
            self._add(self.read(), merged)
        self._add(to_stored(rows), self._next_batch())

    def _next_batch(self) -> str:
        last = max((int(b.rsplit("=", 1)[1]) for b in self._folders()), default=0)
        return f"{self.path}/batch={last + 1:09d}"

    def _add(self, stored: DataFrame, folder: str) -> None:
        # Each task writes the rows it has: exchanging and sorting whole rows would cost more than the rest of the write.
        stored.write.mode("append").parquet(folder)

    def recover(self) -> None:
        """Nothing to do: a stopped write leaves only an incomplete batch, which isn't read."""

    def versions(self, seasons: DataFrame | None = None) -> DataFrame:
        """KEY and the newest stored version per session, optionally only of the given (series, season)s."""
        return newest_versions(self.read(), seasons)

    def per_session(self, aggregates: Sequence[Column], seasons: DataFrame | None = None) -> DataFrame:
        """KEY and ``aggregates`` of each session's rows, optionally only of the given (series, season)s.

        Every batch's copy of a session is aggregated for itself before the newest is chosen, so whole rows aren't shuffled.
        """
        batches = self._batches()
        if not batches or self.unit != KEY:
            found = self.read().groupBy(*KEY).agg(*aggregates)
        else:
            copies = self._rows(batches).groupBy(*KEY, "batch").agg(*aggregates)
            names = [c for c in copies.columns if c not in (*KEY, "batch")]
            newest = copies.groupBy(*KEY).agg(F.max_by(F.struct(*names), "batch").alias("newest"))
            found = newest.select(*KEY, *[F.col(f"newest.`{c}`").alias(c) for c in names])
        return found if seasons is None else restrict_to(found, seasons)
