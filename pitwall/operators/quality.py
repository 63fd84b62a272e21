"""Data-quality checks that keep bad rows out of staging and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import fingerprint, naming
from pitwall.operators.enrich import latest_sessions
from pitwall.schemas import KEY, PAYLOAD, ROUND_KEY


def split_orphans(results: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of scheduled sessions, rows of unscheduled sessions with reason='unscheduled_session')."""
    scheduled = sessions.select(*KEY).distinct()
    passed = results.join(scheduled, KEY, "left_semi")
    orphans = results.join(scheduled, KEY, "left_anti").withColumn("reason", F.lit("unscheduled_session"))
    return passed, orphans


def split_null_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete KEY, rows with any KEY part null plus reason='null_key')."""
    incomplete = F.lit(False)
    for c in KEY:
        incomplete = incomplete | F.col(c).isNull()
    passed = rows.where(~incomplete)
    rejected = rows.where(incomplete).withColumn("reason", F.lit("null_key"))
    return passed, rejected


def calendar_key_conflicts(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Session and event keys listed more than once, with the newest id and all ids ascending."""
    s = sessions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("session_id").alias("newest_id"),
        F.array_sort(F.collect_list("session_id")).alias("ids"))
    e = events.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("event_id").alias("newest_id"),
        F.array_sort(F.collect_list("event_id")).alias("ids"))
    cols = ["kind", *KEY, "n_rows", "newest_id", "ids"]
    return (
        s.where(F.col("n_rows") > 1).withColumn("kind", F.lit("session")).select(*cols)
        .unionByName(e.where(F.col("n_rows") > 1).withColumn("kind", F.lit("event"))
                     .withColumn("mode_code", F.lit(None).cast("string")).select(*cols))
    )


def year_date_mismatch(sessions: DataFrame) -> DataFrame:
    """Scheduled sessions dated in another calendar year than their season."""
    latest = latest_sessions(sessions)
    return latest.where(F.col("Date").isNotNull() & (F.col("Year") != F.col("season"))).select(
        *KEY, F.col("Date").alias("session_ts"), F.col("Year").alias("session_year"),
        naming.session_file_name().alias("file_name"))


def missed_corrections(lake: DataFrame, upstream: DataFrame) -> DataFrame:
    """Sessions whose lake copy differs from today's source, compared as row multisets per KEY."""
    content = KEY + PAYLOAD
    lake_fp = lake.groupBy(*KEY).agg(*fingerprint.multiset_aggs(content, "l_"))
    up_fp = upstream.groupBy(*KEY).agg(*fingerprint.multiset_aggs(content, "u_"))
    both = lake_fp.join(up_fp, KEY, "full")
    kind = (F.when(F.col("l_n").isNull(), F.lit("not_in_lake"))
            .when(F.col("u_n").isNull(), F.lit("not_upstream"))
            .otherwise(F.lit("changed")))
    return both.where(~fingerprint.same_multiset("l_", "u_")).select(
        *KEY, F.coalesce("l_n", F.lit(0)).alias("lake_rows"), F.coalesce("u_n", F.lit(0)).alias("upstream_rows"),
        kind.alias("kind"))


def staged_key_recovery(lake: DataFrame) -> DataFrame:
    """Key parsed from each flat file name, checked against the rows stored under it."""
    season, round_no, mode = naming.parse_file_name("source_file")
    match = F.coalesce((F.col("season") == F.col("file_season")) & (F.col("round_no") == F.col("file_round"))
                       & (F.col("mode_code") == F.col("file_mode")), F.lit(False))
    return (
        lake.select("series_id", "source_file", "season", "round_no", "mode_code")
        .withColumns({"file_season": season, "file_round": round_no, "file_mode": mode})
        .groupBy("series_id", "source_file", "file_season", "file_round", "file_mode")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.bool_and(match).alias("matches"))
        .select("series_id", "source_file", "file_season", "file_round", "file_mode", "n_rows", "matches")
    )


def lake_inventory(lake: DataFrame, series: DataFrame) -> DataFrame:
    """Every session the lake holds: rows, distinct rows, file name, publish time and target path."""
    all_cols = lake.columns
    per_row = lake.groupBy(*KEY, fingerprint.row_hash(all_cols).alias("h"),
                           fingerprint.row_hash2(all_cols).alias("h2")).agg(
        F.count(F.lit(1)).alias("n"), F.min("source_file").alias("source_file"),
        F.max("published_at").alias("published_at"))
    per_key = per_row.groupBy(*KEY).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("source_file").alias("source_file"), F.max("published_at").alias("published_at"))
    roots = series.select("series_id", "lake_root")
    return per_key.join(roots, "series_id", "left").select(
        *KEY, F.col("n_rows").cast("bigint"), "n_distinct", "source_file", "published_at",
        naming.lake_target_path("lake_root", "source_file").alias("target_path"))


# Reference SQL (DuckDB dialect) for the checks.
ORPHAN_RESULTS_QUARANTINE_SQL = """
SELECT u.*, 'unscheduled_session' AS reason FROM upstream_results u
ANTI JOIN race_sessions s USING (series_id, season, round_no, mode_code)"""

CALENDAR_KEY_CONFLICTS_SQL = """
SELECT 'session' AS kind, series_id, season, round_no, mode_code, count(*) AS n_rows,
       max(session_id) AS newest_id, list_sort(list(session_id)) AS ids
FROM race_sessions GROUP BY series_id, season, round_no, mode_code HAVING count(*) > 1
UNION ALL
SELECT 'event', series_id, season, round_no, CAST(NULL AS VARCHAR), count(*), max(event_id),
       list_sort(list(event_id))
FROM race_events GROUP BY series_id, season, round_no HAVING count(*) > 1"""

YEAR_DATE_MISMATCH_SQL = """
SELECT series_id, season, round_no, mode_code, session_ts, CAST(year(session_ts) AS INTEGER) AS session_year,
       printf('%d_%02d_%s.parquet', season, round_no, mode_code) AS file_name
FROM race_sessions
QUALIFY row_number() OVER (PARTITION BY series_id, season, round_no, mode_code ORDER BY session_id DESC) = 1
    AND session_ts IS NOT NULL AND year(session_ts) <> season"""

_SQL_PAYLOAD = ", ".join(KEY + PAYLOAD)

MISSED_CORRECTIONS_SQL = f"""
WITH l AS (SELECT {_SQL_PAYLOAD}, count(*) AS c FROM lake_results GROUP BY ALL),
     u AS (SELECT {_SQL_PAYLOAD}, count(*) AS c FROM upstream_results GROUP BY ALL),
     lk AS (SELECT series_id, season, round_no, mode_code, sum(c) AS n FROM l GROUP BY ALL),
     uk AS (SELECT series_id, season, round_no, mode_code, sum(c) AS n FROM u GROUP BY ALL),
     diff AS (SELECT DISTINCT coalesce(l.series_id, u.series_id) AS series_id, coalesce(l.season, u.season) AS season,
                     coalesce(l.round_no, u.round_no) AS round_no, coalesce(l.mode_code, u.mode_code) AS mode_code
              FROM l FULL JOIN u ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM u.{c}" for c in KEY + PAYLOAD)}
                                AND l.c = u.c
              WHERE l.c IS NULL OR u.c IS NULL)
SELECT d.series_id, d.season, d.round_no, d.mode_code, CAST(coalesce(lk.n, 0) AS BIGINT) AS lake_rows,
       CAST(coalesce(uk.n, 0) AS BIGINT) AS upstream_rows,
       CASE WHEN lk.n IS NULL THEN 'not_in_lake' WHEN uk.n IS NULL THEN 'not_upstream' ELSE 'changed' END AS kind
FROM diff d LEFT JOIN lk USING (series_id, season, round_no, mode_code)
LEFT JOIN uk USING (series_id, season, round_no, mode_code)"""

STAGED_KEY_RECOVERY_SQL = """
WITH p AS (SELECT *, regexp_matches(source_file, '^([0-9]+)_([0-9]+)_([A-Za-z0-9]+)\\.parquet$') AS ok FROM lake_results)
SELECT series_id, source_file,
       CASE WHEN ok THEN CAST(regexp_extract(source_file, '^([0-9]+)_', 1) AS INTEGER) END AS file_season,
       CASE WHEN ok THEN CAST(regexp_extract(source_file, '^[0-9]+_([0-9]+)_', 1) AS INTEGER) END AS file_round,
       CASE WHEN ok THEN regexp_extract(source_file, '^[0-9]+_[0-9]+_([A-Za-z0-9]+)\\.parquet$', 1) END AS file_mode,
       count(*) AS n_rows,
       bool_and(coalesce(ok AND season = CAST(regexp_extract(source_file, '^([0-9]+)_', 1) AS INTEGER)
                AND round_no = CAST(regexp_extract(source_file, '^[0-9]+_([0-9]+)_', 1) AS INTEGER)
                AND mode_code = regexp_extract(source_file, '^[0-9]+_[0-9]+_([A-Za-z0-9]+)\\.parquet$', 1), false))
           AS matches
FROM p GROUP BY series_id, source_file, ok"""

LAKE_SESSION_INVENTORY_SQL = """
WITH d AS (SELECT series_id, season, round_no, mode_code, count(*) AS n FROM (SELECT DISTINCT * FROM lake_results)
           GROUP BY ALL),
     k AS (SELECT series_id, season, round_no, mode_code, count(*) AS n_rows, min(source_file) AS source_file,
                  max(published_at) AS published_at FROM lake_results GROUP BY ALL)
SELECT k.series_id, k.season, k.round_no, k.mode_code, k.n_rows, d.n AS n_distinct, k.source_file, k.published_at,
       r.lake_root || '/Files/Results/' || k.source_file AS target_path
FROM k JOIN d USING (series_id, season, round_no, mode_code) LEFT JOIN racing_series r USING (series_id)"""

RESULTS_TYPED_READ_SQL = """
SELECT series_id, season, round_no, mode_code, driver_id, CAST(position AS INTEGER) AS position_no,
       CAST(grid_position AS INTEGER) AS grid_no,
       to_microseconds(CAST(trunc(q1_ns / 1000) AS BIGINT)) AS q1,
       to_microseconds(CAST(trunc(q2_ns / 1000) AS BIGINT)) AS q2,
       to_microseconds(CAST(trunc(q3_ns / 1000) AS BIGINT)) AS q3,
       to_microseconds(CAST(trunc(time_ns / 1000) AS BIGINT)) AS race_time, points
FROM upstream_results"""
