"""Approximate statistics from mergeable sketches, for sizing and skew checks.

Each is computed with partial aggregation, so per-task sketches merge at the
reducer and no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_drivers_per_season(delivered: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null driver_id per season (relative sd ``rsd``)."""
    return delivered.groupBy("season").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers_estimate"))


def finish_gap_quantiles(lake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of the gap to the winner per series and season, with exact n.

    Values come from distinct race rows behind the winner; percentile_approx
    keeps a mergeable quantile summary whose rank error is 1/accuracy.
    """
    rows = lake.where((F.col("mode_code") == "R") & (F.col("position") > 1) & F.col("time_ns").isNotNull()) \
        .select("series_id", "season", "round_no", "mode_code", "driver_id", "time_ns").distinct()
    q = F.percentile_approx("time_ns", [0.5, 0.9], accuracy)
    return rows.groupBy("series_id", "season").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "series_id", "season", "n", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"))


def team_share(delivered: DataFrame, min_share: float = 0.05, floor_share: float = 0.04) -> DataFrame:
    """Teams holding at least ``min_share`` of all rows, with their share.

    Candidates come from Spark's frequent-items sketch (Misra-Gries) at
    support ``floor_share``: at most 1/floor_share items, a bound set by the
    parameter, not the data. Their shares are then counted exactly in one
    pass, and teams at or above the midpoint of the two thresholds are kept.
    The final window spans only the counted candidates (at most 1/floor_share
    rows plus one for all other teams).
    """
    candidates = delivered.stat.freqItems(["team_id"], floor_share).first()[0]
    candidates = [c for c in candidates if c is not None]
    if not candidates:
        return delivered.sparkSession.createDataFrame([], "team_id string, share_estimate double")
    counted = delivered.groupBy(F.when(F.col("team_id").isin(candidates), F.col("team_id")).alias("team_id")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    cut = (min_share + floor_share) / 2
    return counted.select("team_id", (F.col("n") / total).alias("share_estimate")).where(
        F.col("team_id").isNotNull() & (F.col("share_estimate") >= cut))
