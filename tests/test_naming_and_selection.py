"""Session file names, lake paths, file-name parsing and request parameters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.functions import naming
from pitwall.operators import selection


def test_file_names_and_paths(spark):
    rows = spark.createDataFrame(
        [(2021, 3, "R", "a/b/x.parquet"), (2023, 12, "S", "x.parquet"), (None, 4, "R", "y.parquet")],
        "season int, round_no int, mode_code string, path string")
    out = rows.select(naming.session_file_name().alias("name"),
                      naming.lake_target_path(F.lit("L"), "path").alias("target")).collect()
    assert [r["name"] for r in out] == ["2021_03_R.parquet", "2023_12_S.parquet", None]
    assert [r["target"] for r in out] == ["L/Files/Results/x.parquet", "L/Files/Results/x.parquet",
                                          "L/Files/Results/y.parquet"]


def test_parse_file_names(spark):
    names = ["2021_03_R.parquet", "2021_003_FP1.parquet", "2021_03_R.PARQUET", "notes.parquet", "2021_3_.parquet"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    season, round_no, mode = naming.parse_file_name("name")
    got = [tuple(r) for r in df.select(season, round_no, mode).collect()]
    assert got == [(2021, 3, "R"), (2021, 3, "FP1"), (None, None, None), (None, None, None), (None, None, None)]


def test_season_parameters():
    assert selection.resolve_seasons() == [2021, 2022, 2023]
    assert selection.resolve_seasons(start=2021, stop=2023) == [2021, 2022, 2023]
    assert selection.resolve_seasons(start=2023, stop=2021) == []
    assert selection.resolve_seasons([2022, 2021, 2022]) == [2022, 2021]
    with pytest.raises(ValueError):
        selection.resolve_seasons(start=2021)


def test_mode_parameters():
    assert selection.resolve_modes() == ["R", "S"]
    assert selection.resolve_modes(["S", "R", "S", "X"]) == ["S", "R", "X"]


def test_grid_keeps_mode_order_and_first_positions(spark):
    series = spark.createDataFrame([(1, ["S", "R", "S"])], "series_id long, default_modes array<string>")
    grid = selection.key_grid(series, [2021], None, max_rounds=2)
    got = [(r["round_no"], r["mode_pos"], r["mode_code"]) for r in grid.orderBy("round_no", "mode_pos").collect()]
    assert got == [(1, 0, "S"), (1, 1, "R"), (2, 0, "S"), (2, 1, "R")]
