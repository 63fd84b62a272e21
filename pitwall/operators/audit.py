"""Audits of the lake and of publishing: what runs did, which sessions are late or stuck, how files lie, whether points
add up, who drove for whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.schemas import KEY

#: File size that a compaction aims at: 128 MiB.
TARGET_FILE_BYTES = 134217728

#: Hours between two refreshes of the current season, within which a new session should reach the lake.
REFRESH_HOURS = 6


def publish_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Sessions written, skipped, failed and cleared per publish run; each session counts once, by its best outcome."""
    had = {event: F.bool_or(F.col("event") == event).alias(event) for event in ("written", "failed", "older", "cleared")}
    sessions = log.groupBy("run_id", *KEY).agg(*had.values())
    counts = sessions.groupBy("run_id").agg(
        F.count_if("written").alias("written"),
        F.count_if(~F.col("written") & ~F.col("failed") & F.col("older")).alias("skipped"),
        F.count_if(~F.col("written") & F.col("failed")).alias("failed"),
        F.count_if("cleared").alias("cleared"))
    columns = [F.coalesce(c, F.lit(0)).alias(c) for c in ("written", "skipped", "failed", "cleared")]
    return runs.join(counts, "run_id", "full").select("run_id", "series_id", "started_at", "finished_at", *columns)


def stuck_sessions(log: DataFrame, lake: DataFrame) -> DataFrame:
    """Sessions that failed in a later run than any that settled them: since when, how often, and the latest message.

    A run settles a session that it wrote, skipped as older than the lake, or cleared. The window holds the events of one
    session.
    """
    settles = F.when(F.col("event").isin("written", "older", "cleared"), F.col("run_id"))
    settled = F.max(settles).over(Window.partitionBy(*KEY))
    failures = log.withColumn("settled", settled).where(
        (F.col("event") == "failed") & (F.col("settled").isNull() | (F.col("run_id") > F.col("settled"))))
    latest = F.max(F.when(F.col("error").isNotNull(), F.struct("run_id", "logged_at", "delivery_id", "error")))
    stuck = failures.groupBy(*KEY).agg(F.count_distinct("run_id").alias("failed_runs"), F.min("logged_at").alias("failing_since"),
                                       latest["error"].alias("last_error"))
    held = lake.select(*KEY).distinct().withColumn("in_lake", F.lit(True))
    return stuck.join(held, KEY, "left").withColumn("in_lake", F.coalesce("in_lake", F.lit(False)))


def publish_delay(deliveries: DataFrame, delivered: DataFrame, log: DataFrame, hours: int = REFRESH_HOURS) -> DataFrame:
    """Per series and season, the sessions that reached the lake within ``hours`` of their first collection, later or never."""
    copies = delivered.select("delivery_id", *KEY).distinct()
    collected = copies.join(deliveries.select("delivery_id", "fetched_at"), "delivery_id").groupBy(*KEY).agg(
        F.min("fetched_at").alias("collected"))
    written = log.where(F.col("event") == "written").groupBy(*KEY).agg(F.min("logged_at").alias("written"))
    delay = F.unix_micros("written") - F.unix_micros("collected")
    on_time = F.col("delay") <= hours * 3_600_000_000
    return collected.join(written, KEY, "left").withColumn("delay", delay).groupBy("series_id", "season").agg(
        F.count("*").alias("sessions"), F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"),
        F.count_if(F.col("delay").isNull()).alias("never"), F.max("delay").alias("longest")).select(
        "series_id", "season", "sessions", "on_time", "late", "never", F.expr("longest div 1000000").alias("longest_s"))


def compaction_plan(files: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Data files and bytes per series and season, and whether full-sized files would be fewer."""
    data = files.where(F.col("file_path").endswith(".parquet"))
    once = data.groupBy("series_id", "season", "file_path").agg(F.max("size_bytes").alias("size_bytes"))
    sums = once.groupBy("series_id", "season").agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    needed = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("bytes") / target_bytes))
    return sums.withColumn("target_files", needed).withColumn("rewrite", F.col("files") > F.col("target_files"))


def recomputed_points(lake: DataFrame, scoring: DataFrame) -> DataFrame:
    """Points by each series' own scoring table beside the stored ones; unknown for series without a table."""
    rows = lake.select(*KEY, "driver_id", "classified_position", "points").distinct()
    rows = rows.withColumn("place", F.when(F.col("classified_position").rlike("^[0-9]+$"),
                                           F.col("classified_position").try_cast("int")))
    table = scoring.select("series_id", "mode_code", "place", F.col("points").alias("scored")).distinct()
    known = scoring.select("series_id").distinct().withColumn("known", F.lit(True))
    joined = rows.join(table, ["series_id", "mode_code", "place"], "left").join(known, "series_id", "left")
    expected = F.when(F.col("known"), F.coalesce("scored", F.lit(0.0)))
    return joined.select(*KEY, "driver_id", "classified_position", "points", expected.alias("expected"),
                         (F.coalesce("points", F.lit(0.0)) - expected).alias("difference"))


def team_spells(lake: DataFrame) -> DataFrame:
    """Each driver's runs of consecutive races with one team, in order; windows hold the races of one driver."""
    races = lake.where(F.col("mode_code") == "R").select("series_id", "driver_id", "season", "round_no", "team_id").distinct()
    order = Window.partitionBy("series_id", "driver_id").orderBy("season", "round_no")
    changed = F.row_number().over(order).eqNullSafe(1) | ~F.col("team_id").eqNullSafe(F.lag("team_id").over(order))
    spells = races.withColumn("changed", changed.cast("int")).withColumn("spell_no", F.sum("changed").over(order).cast("int"))
    when = F.struct("season", "round_no")
    return spells.groupBy("series_id", "driver_id", "spell_no").agg(
        F.first("team_id").alias("team_id"), F.min(when).alias("start"), F.max(when).alias("end"), F.count("*").alias("races"),
    ).select("series_id", "driver_id", "spell_no", "team_id", F.col("start.season").alias("first_season"),
             F.col("start.round_no").alias("first_round"), F.col("end.season").alias("last_season"),
             F.col("end.round_no").alias("last_round"), "races")


PUBLISH_RUN_AUDIT_SQL = """
WITH s AS (SELECT run_id, series_id, season, round_no, mode_code, list(event) AS e FROM publish_log GROUP BY ALL),
     k AS (SELECT *, CASE WHEN list_contains(e, 'written') THEN 'w' WHEN list_contains(e, 'failed') THEN 'f'
                          WHEN list_contains(e, 'older') THEN 'o' END AS kind FROM s),
     c AS (SELECT run_id, count(*) FILTER (WHERE kind = 'w') AS written, count(*) FILTER (WHERE kind = 'o') AS skipped,
                  count(*) FILTER (WHERE kind = 'f') AS failed,
                  count(*) FILTER (WHERE list_contains(e, 'cleared')) AS cleared FROM k GROUP BY run_id)
SELECT run_id, r.series_id, started_at, finished_at, coalesce(written, 0) AS written, coalesce(skipped, 0) AS skipped,
       coalesce(failed, 0) AS failed, coalesce(cleared, 0) AS cleared
FROM publish_runs r FULL JOIN c USING (run_id)"""

STUCK_SESSIONS_SQL = """
WITH s AS (SELECT series_id, season, round_no, mode_code,
                  max(run_id) FILTER (WHERE event IN ('written', 'older', 'cleared')) AS settled FROM publish_log GROUP BY ALL),
     f AS (SELECT l.*, {'a': run_id, 'b': logged_at, 'c': delivery_id, 'd': error} AS e
           FROM publish_log l JOIN s USING (series_id, season, round_no, mode_code)
           WHERE event = 'failed' AND (settled IS NULL OR run_id > settled))
SELECT series_id, season, round_no, mode_code, count(DISTINCT run_id) AS failed_runs, min(logged_at) AS failing_since,
       (max(e) FILTER (WHERE error IS NOT NULL)).d AS last_error,
       (series_id, season, round_no, mode_code) IN (SELECT (series_id, season, round_no, mode_code) FROM lake_results) AS in_lake
FROM f GROUP BY series_id, season, round_no, mode_code"""

PUBLISH_DELAY_SQL = f"""
WITH c AS (SELECT r.series_id, r.season, round_no, mode_code, min(fetched_at) AS collected
           FROM delivered_results r JOIN deliveries USING (delivery_id) GROUP BY ALL),
     w AS (SELECT series_id, season, round_no, mode_code, min(logged_at) AS written FROM publish_log WHERE event = 'written' GROUP BY ALL),
     d AS (SELECT *, written - collected AS delay FROM c LEFT JOIN w USING (series_id, season, round_no, mode_code))
SELECT series_id, season, count(*) AS sessions, count(*) FILTER (WHERE delay <= INTERVAL {REFRESH_HOURS} HOURS) AS on_time,
       count(*) FILTER (WHERE delay > INTERVAL {REFRESH_HOURS} HOURS) AS late, count(*) FILTER (WHERE delay IS NULL) AS never,
       CAST(trunc(max(epoch_us(written) - epoch_us(collected)) / 1000000) AS BIGINT) AS longest_s
FROM d GROUP BY series_id, season"""

LAKE_COMPACTION_PLAN_SQL = f"""
WITH f AS (SELECT DISTINCT series_id, season, file_path, size_bytes FROM lake_files WHERE file_path LIKE '%.parquet'),
     s AS (SELECT series_id, season, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes FROM f GROUP BY ALL)
SELECT *, greatest(1, (bytes + {TARGET_FILE_BYTES - 1}) // {TARGET_FILE_BYTES}) AS target_files,
       files > greatest(1, (bytes + {TARGET_FILE_BYTES - 1}) // {TARGET_FILE_BYTES}) AS rewrite FROM s"""

POINTS_FROM_POSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM lake_results), t AS (SELECT DISTINCT * FROM scoring_tables),
     x AS (SELECT r.*, CASE WHEN r.series_id IN (SELECT series_id FROM t) THEN coalesce(t.points, 0) END AS expected
           FROM r LEFT JOIN t ON t.series_id = r.series_id AND t.mode_code = r.mode_code AND t.place =
             CASE WHEN regexp_full_match(classified_position, '[0-9]+') THEN TRY_CAST(classified_position AS INT) END)
SELECT series_id, season, round_no, mode_code, driver_id, classified_position, points, expected,
       coalesce(points, 0) - expected AS difference FROM x"""

DRIVER_TEAM_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT series_id, driver_id, season, round_no, team_id FROM lake_results WHERE mode_code = 'R'),
     n AS (SELECT *, row_number() OVER (PARTITION BY series_id, driver_id ORDER BY season, round_no)
             - row_number() OVER (PARTITION BY series_id, driver_id, team_id ORDER BY season, round_no) AS island FROM r),
     s AS (SELECT series_id, driver_id, team_id, min(season * 1000 + round_no) AS a, max(season * 1000 + round_no) AS b,
                  count(*) AS races FROM n GROUP BY series_id, driver_id, team_id, island)
SELECT series_id, driver_id, CAST(row_number() OVER (PARTITION BY series_id, driver_id ORDER BY a) AS INT) AS spell_no, team_id,
       CAST(a // 1000 AS INT) AS first_season, CAST(a % 1000 AS INT) AS first_round, CAST(b // 1000 AS INT) AS last_season,
       CAST(b % 1000 AS INT) AS last_round, races FROM s"""
