"""Staging and publishing semantics on small made-up sessions."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import jobs, schemas
from pitwall.operators import deliveries
from pitwall.schemas import KEY
from pitwall.sources.tables import Tables

UTC = dt.timezone.utc
FIELDS = schemas.struct(schemas.KEY_FIELDS + schemas.PAYLOAD_FIELDS + schemas.ADDED_FIELDS
                        + schemas.VERSION_FIELDS)


def rows(spark, session, drivers, version=None, points=1.0):
    """Made-up result rows: one per driver of a (series, season, round, mode) session."""
    delivery, fetched = version or (None, None)
    data = []
    for d in drivers:
        row = {f.name: None for f in FIELDS.fields}
        row.update(dict(zip(KEY, session)), driver_id=d, points=points, delivery_id=delivery, fetched_at=fetched)
        data.append(row)
    return spark.createDataFrame(data, FIELDS)


def union(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


A, B, C = (1, 2021, 1, "R"), (1, 2021, 2, "R"), (1, 2021, 3, "S")


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="pitwall-lake-")


def test_command_line_lists_jobs():
    from pitwall.__main__ import available
    jobs_by_name = available()
    assert "collect_results" in jobs_by_name and "landing_stream_publish" in jobs_by_name
    assert all(fn.__doc__ for fn in jobs_by_name.values())


def season_folder_lost(store, stored):
    """The old season folder is gone and the new one isn't there yet when the run stops."""
    for season in (2021, 2022):
        folder = f"{store.path}/series_id=1/season={season}"
        if os.path.exists(folder) and stored.where(F.col("season") == season).count():
            os.rename(folder, tempfile.mkdtemp(prefix="pitwall-taken-") + "/season")
    raise OSError("storage is away")


def test_an_empty_delivery_that_declares_nothing_is_complete(spark):
    manifest = spark.createDataFrame(
        [(7, 1, 2021, ["R"], 0, 0)],
        "delivery_id long, series_id long, season int, requested_modes array<string>, declared_rows long, declared_sessions int")
    checked = deliveries.manifest_check(rows(spark, A, ["x"], (8, None)), manifest)
    assert {r.delivery_id: r.complete for r in checked.collect()} == {7: True, 8: False}


def test_corrections_and_recalls_need_no_file_per_session(spark, odd, tmp_path):
    sessions = Tables(spark, odd).lake_results.select(*KEY).distinct().count()
    for job in (jobs.lake_correction_run, jobs.lake_delivery_recall):
        job(spark, odd, work=f"{tmp_path}/{job.__name__}")
        files = [f for _, _, names in os.walk(f"{tmp_path}/{job.__name__}/lake") for f in names if f.endswith(".parquet")]
        assert len(files) < sessions / 2
