"""When a season's title was decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON = ["series_id", "season"]


def title_decided(lake: DataFrame, sessions: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per series and season, the round after which nobody could catch the leader, and that driver.

    A driver leads for good once their total exceeds every other driver's total plus the most that the scheduled
    sessions still ahead can score. Both columns are null for open seasons and for series without a scoring table.
    Arrays hold the rounds of one season or one driver's season, so their length doesn't grow with the data.
    """
    scored = lake.distinct().groupBy(*SEASON, "driver_id", "round_no").agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
    rounds = scored.groupBy(*SEASON).agg(F.collect_set("round_no").alias("rounds"))
    drivers = scored.groupBy(*SEASON, "driver_id").agg(F.collect_list(F.struct("round_no", "points")).alias("scored"))

    best = scoring.groupBy("series_id", "mode_code").agg(F.greatest(F.max("points"), F.lit(0.0)).alias("points"))
    ahead = (sessions.select(*SEASON, "round_no", "mode_code").distinct().join(best, ["series_id", "mode_code"])
             .groupBy(*SEASON).agg(F.collect_list(F.struct("round_no", "points")).alias("ahead")))
    known = scoring.select("series_id").distinct().withColumn("known", F.lit(True))
    seasons = rounds.join(ahead, SEASON, "left").join(known, "series_id", "left")

    def points_of(column: str, counts) -> F.Column:
        chosen = F.filter(column, lambda x: counts(x["round_no"]))
        return F.coalesce(F.aggregate(chosen, F.lit(0.0), lambda total, x: total + x["points"]), F.lit(0.0))

    left = seasons.withColumn("after", F.explode("rounds")).select(
        *SEASON, "known", "after", points_of("ahead", lambda r: r > F.col("after")).alias("to_win"))
    totals = left.join(drivers, SEASON).select(
        *SEASON, "known", "after", "to_win", "driver_id", points_of("scored", lambda r: r <= F.col("after")).alias("total"))
    order = Window.partitionBy(*SEASON, "after").orderBy(F.desc("total"), "driver_id")
    leaders = totals.withColumn("place", F.row_number().over(order)).where("place <= 2")
    standing = leaders.groupBy(*SEASON, "after", "known", "to_win").agg(
        F.max(F.when(F.col("place") == 1, F.col("total"))).alias("first"),
        F.max(F.when(F.col("place") == 2, F.col("total"))).alias("second"),
        F.max(F.when(F.col("place") == 1, F.col("driver_id"))).alias("driver_id"))
    decided = F.col("known") & (F.col("second").isNull() | (F.col("first") > F.col("second") + F.col("to_win")))
    return standing.groupBy(*SEASON).agg(F.min(F.when(decided, F.struct("after", "driver_id"))).alias("won")).select(
        *SEASON, F.col("won.after").alias("decided_round"), F.col("won.driver_id").alias("champion"))


TITLE_DECIDED_SQL = """
WITH p AS (SELECT series_id, season, driver_id, round_no, sum(coalesce(points, 0)) AS pts
           FROM (SELECT DISTINCT * FROM lake_results) GROUP BY ALL),
     d AS (SELECT DISTINCT series_id, season, driver_id FROM p),
     r AS (SELECT DISTINCT series_id, season, round_no AS r FROM p),
     t AS (SELECT d.series_id, d.season, d.driver_id, r.r, coalesce(sum(p.pts), 0) AS total
           FROM d JOIN r USING (series_id, season)
           LEFT JOIN p ON p.series_id = d.series_id AND p.season = d.season AND p.round_no <= r.r
                      AND p.driver_id IS NOT DISTINCT FROM d.driver_id GROUP BY ALL),
     best AS (SELECT series_id, mode_code, greatest(max(points), 0) AS b FROM scoring_tables GROUP BY ALL),
     s AS (SELECT DISTINCT series_id, season, round_no, mode_code FROM race_sessions),
     a AS (SELECT r.series_id, r.season, r.r, coalesce(sum(b), 0) AS to_win
           FROM r LEFT JOIN (s JOIN best USING (series_id, mode_code)) s
             ON s.series_id = r.series_id AND s.season = r.season AND s.round_no > r.r GROUP BY ALL),
     top AS (SELECT series_id, season, r, max(total, 2) AS best_two, arg_max(driver_id, total) AS leader FROM t GROUP BY ALL),
     won AS (SELECT series_id, season, min(r) AS decided_round, arg_min(leader, r) AS champion
             FROM top JOIN a USING (series_id, season, r)
             WHERE series_id IN (SELECT series_id FROM scoring_tables)
               AND (len(best_two) = 1 OR best_two[1] > best_two[2] + to_win) GROUP BY ALL)
SELECT series_id, season, decided_round, champion
FROM (SELECT DISTINCT series_id, season FROM r) LEFT JOIN won USING (series_id, season)"""
