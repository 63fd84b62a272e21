"""Keeping the lake complete and correct: why scheduled sessions are missing, and replacing outdated ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import enrich, quality
from pitwall.plans import collect
from pitwall.plans.store import BatchStore, SessionStore, to_stored
from pitwall.schemas import KEY, PAYLOAD, RESULT_COLUMNS


def lake_gaps(series: DataFrame, sessions: DataFrame, results: DataFrame, delivered: DataFrame, lake: DataFrame,
              seasons: Sequence[int]) -> DataFrame:
    """Scheduled sessions of each series' default modes that the lake lacks, with the first reason that holds.

    ``not_published``: delivered but not in the lake; ``no_results``: the source has none; ``cut_off``: a backfill of
    ``seasons`` ends before it; ``not_collected``: none of these.
    """
    wanted = series.select("series_id", F.explode("default_modes").alias("mode_code"))
    missing = (enrich.latest_sessions(sessions).select(*KEY, F.col("Date").alias("session_ts"))
               .join(wanted, ["series_id", "mode_code"], "left_semi").join(lake, KEY, "left_anti"))
    visited = collect.visit_status(series, sessions, results, seasons).where("visited")
    for name, keys in (("delivered", delivered), ("has_results", results), ("visited", visited)):
        missing = missing.join(keys.select(*KEY).distinct().withColumn(name, F.lit(True)), KEY, "left")
    reason = (F.when(F.col("delivered"), "not_published").when(F.col("has_results").isNull(), "no_results")
              .when(F.col("visited").isNull(), "cut_off").otherwise("not_collected"))
    return missing.select(*KEY, "session_ts", reason.alias("reason"))


def scheduled_seasons(sessions: DataFrame) -> range:
    """All seasons from the first to the last one of the schedule."""
    ends = sessions.agg(F.min("season").alias("first"), F.max("season").alias("last")).first()
    return range(0) if ends["first"] is None else range(ends["first"], ends["last"] + 1)


def correct_lake(lake: SessionStore | BatchStore, results: DataFrame, sessions: DataFrame, events: DataFrame, report_path: str,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Replace, whole, the lake's sessions whose results the source has changed since; return their keys.

    The keys are stored at ``report_path`` before anything is written. Sessions that the source or the schedule no
    longer lists stay as they are, and none are added. A second run finds nothing to replace. Corrected sessions count
    as fetched ``as_of`` (now by default), so an older staged copy never undoes them.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    changed = quality.missed_corrections(lake.read(), results).where(F.col("kind") == "changed").select(*KEY)
    changed.join(sessions, KEY, "left_semi").write.mode("overwrite").parquet(report_path)
    replaced = results.sparkSession.read.schema(changed.schema).parquet(report_path)
    details = enrich.session_metadata(sessions, events).join(replaced, KEY, "left_semi")
    corrected = enrich.with_metadata(results.select(*KEY, *PAYLOAD), details)
    lake.write(to_stored(corrected, fetched_at=as_of, published_at=as_of))
    return replaced


def complete_deliveries(deliveries: DataFrame, delivered: DataFrame) -> DataFrame:
    """``delivery_id, fetched_at`` of the deliveries that hold exactly the rows they declared, repeats counted."""
    counts = delivered.groupBy("delivery_id").agg(F.count("*").alias("n_rows"))
    held = deliveries.join(counts, "delivery_id", "left").where(F.coalesce("n_rows", F.lit(0)) == F.col("declared_rows"))
    return held.select("delivery_id", "fetched_at")


def recall_deliveries(lake: SessionStore | BatchStore, log: DataFrame, deliveries: DataFrame, delivered: DataFrame, report_path: str,
                      log_path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Replace, whole, the lake's sessions that came from an incomplete delivery by their newest complete copy.

    A session came from the delivery that ``log``, the publish log, names last as written. The report is stored at
    ``report_path`` before anything is written: the sessions' keys, the delivery each came from, and ``delivery_id``, the
    one that replaces it, or null where no complete copy exists; such sessions keep their rows. Replacements are logged
    at ``log_path`` in the layout of ``log``, under a run of their own, after they are written: a run that stops between
    the two repeats them, and one that reads both logs finds nothing to replace.
    """
    spark = delivered.sparkSession
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    latest = F.max(F.struct("logged_at", "run_id", "delivery_id"))
    origin = log.where(F.col("event") == "written").groupBy(*KEY).agg(latest["delivery_id"].alias("came_from"))
    complete = complete_deliveries(deliveries, delivered)
    sound = complete.select(F.col("delivery_id").alias("came_from"))
    recalled = origin.join(sound, "came_from", "left_anti").join(lake.read().select(*KEY).distinct(), KEY, "left_semi")
    newest = F.max(F.struct("fetched_at", "delivery_id"))
    copies = delivered.select(*KEY, "delivery_id").distinct().join(complete, "delivery_id").groupBy(*KEY).agg(newest.alias("newest"))
    report = recalled.join(copies, KEY, "left").select(*KEY, "came_from", "newest.delivery_id", "newest.fetched_at")
    report.write.parquet(report_path)
    report = spark.read.schema(report.schema).parquet(report_path)
    replacing = report.where(F.col("delivery_id").isNotNull()).drop("came_from")
    lake.write(to_stored(delivered.join(replacing, [*KEY, "delivery_id"]), published_at=as_of))
    last = log.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("run_id"), F.max("logged_at").alias("logged_at")).first()
    logged_at = F.greatest(F.lit(as_of), F.lit(last["logged_at"]).cast("timestamp"))
    replacing.select(F.lit(last["run_id"] + 1).cast("long").alias("run_id"), "delivery_id", *KEY, F.lit("written").alias("event"),
                     F.lit(None).cast("string").alias("error"), logged_at.alias("logged_at")).write.parquet(log_path)
    return report


_KEY, _CONTENT = ", ".join(KEY), ", ".join(f'"{c}"' for c in RESULT_COLUMNS)

LAKE_GAPS_SQL = "WITH " + collect._sql_default_modes_grid(2012, 2026) + collect._SQL_SCHEDULED + f"""
SELECT {_KEY}, session_ts,
       CASE WHEN ({_KEY}) IN (SELECT ({_KEY}) FROM delivered_results) THEN 'not_published'
            WHEN ({_KEY}) NOT IN (SELECT ({_KEY}) FROM upstream_results) THEN 'no_results'
            WHEN ({_KEY}) NOT IN (SELECT ({_KEY}) FROM visited) THEN 'cut_off' ELSE 'not_collected' END AS reason
FROM sess SEMI JOIN series_modes USING (series_id, mode_code) ANTI JOIN lake_results USING ({_KEY})"""

LAKE_CORRECTIONS_SQL = "WITH " + collect._SQL_FIXED_GRID + collect._SQL_SCHEDULED + f""",
replaced AS (SELECT {_KEY} FROM ({quality.MISSED_CORRECTIONS_SQL}) WHERE kind = 'changed'
             INTERSECT SELECT {_KEY} FROM race_sessions)
SELECT u.*, CAST(year(session_ts) AS INTEGER) AS "Year", session_ts AS "Date", session_name AS "Mode", e.round_no AS "RoundNumber",
       official_event_name AS "OfficialEventName", country AS "Country", location AS "Location", true AS replaced
FROM upstream_results u SEMI JOIN replaced USING ({_KEY}) JOIN sess USING ({_KEY})
LEFT JOIN ev e ON e.series_id = u.series_id AND e.season = u.season AND e.round_no = u.round_no
UNION ALL
SELECT {_CONTENT}, false FROM lake_results ANTI JOIN replaced USING ({_KEY})"""

LAKE_RECALL_SQL = f"""
WITH origin AS (SELECT {_KEY}, arg_max(delivery_id, {{'a': logged_at, 'b': run_id, 'c': delivery_id}}) AS came_from
                FROM publish_log WHERE event = 'written' GROUP BY {_KEY}),
     complete AS (SELECT delivery_id, fetched_at FROM deliveries d WHERE declared_rows =
                  (SELECT count(*) FROM delivered_results r WHERE r.delivery_id = d.delivery_id)),
     newest AS (SELECT r.series_id, r.season, round_no, mode_code,
                       arg_max(delivery_id, {{'a': fetched_at, 'b': delivery_id}}) AS delivery_id
                FROM delivered_results r JOIN complete USING (delivery_id) GROUP BY ALL),
     recalled AS (SELECT {_KEY}, delivery_id FROM origin LEFT JOIN newest USING ({_KEY})
                  WHERE came_from NOT IN (SELECT delivery_id FROM complete)
                    AND ({_KEY}) IN (SELECT ({_KEY}) FROM lake_results))
SELECT {_CONTENT}, 'restored' AS outcome FROM delivered_results SEMI JOIN recalled USING ({_KEY}, delivery_id)
UNION ALL
SELECT {_CONTENT}, CASE WHEN ({_KEY}) IN (SELECT ({_KEY}) FROM recalled) THEN 'suspect' END
FROM lake_results WHERE ({_KEY}) NOT IN (SELECT ({_KEY}) FROM recalled WHERE delivery_id IS NOT NULL)"""
