"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_drivers_within_5_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = {r["season"]: r["n"] for r in Tables(spark, data).delivered_results.groupBy("season").agg(
        F.countDistinct("driver_id").alias("n")).collect()}
    got = {r["season"]: r["drivers_estimate"] for r in jobs.approx_distinct_drivers(spark, data).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


def _exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values, start=1):
        if i >= need:
            return v
    return values[-1]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_finish_gap_quantiles_within_5_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    lake = Tables(spark, data).lake_results
    vals = (lake.where((F.col("mode_code") == "R") & (F.col("position") > 1) & F.col("time_ns").isNotNull())
            .select("series_id", "season", "round_no", "mode_code", "driver_id", "time_ns").distinct()
            .groupBy("series_id", "season").agg(F.collect_list("time_ns").alias("v")).collect())
    exact = {(r["series_id"], r["season"]): r["v"] for r in vals}
    got = {(r["series_id"], r["season"]): r for r in jobs.approx_finish_gap_quantiles(spark, data).collect()}
    assert set(got) == set(exact)
    for key, v in exact.items():
        assert got[key]["n"] == len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            want = _exact_quantile(v, q)
            assert abs(got[key][col] - want) <= 0.05 * abs(want)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_team_share_reports_heavy_hitters(spark, request, folder):
    data = request.getfixturevalue(folder)
    delivered = Tables(spark, data).delivered_results
    total = delivered.count()
    exact = {r["team_id"]: r["count"] / total for r in delivered.groupBy("team_id").count().collect()}
    got = {r["team_id"]: r["share_estimate"] for r in jobs.approx_team_share(spark, data).collect()}
    for team, share in exact.items():
        if share >= 0.05 and team is not None:
            assert team in got
    for team, est in got.items():
        assert exact[team] >= 0.04
        assert abs(est - exact[team]) <= 0.1 * exact[team]
