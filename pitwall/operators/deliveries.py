"""The landing zone: deliveries of collection runs and the copies of sessions they hold.

A delivery is one season's run of one series, described by a manifest row in
``deliveries``. A session delivered several times has several copies; the
newest copy is the one from the delivery with the greatest fetched_at, ties
going to the greater delivery_id, so a late arrival of an older fetch never
wins. Work is done at the grain of copies (session x delivery) wherever
possible, which is far smaller than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import fingerprint
from pitwall.schemas import ADDED, KEY, PAYLOAD

CONTENT = KEY + PAYLOAD + ADDED


def _version_order():
    return F.struct("fetched_at", "delivery_id")


def copies(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per (KEY, delivery_id) copy with its row count and the manifest's fetched_at.

    Rows whose delivery has no manifest are ignored.
    """
    per_copy = delivered.groupBy(*KEY, "delivery_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_copy.join(deliveries.select("delivery_id", "fetched_at", "written_at"), "delivery_id", "inner")


def newest_copy_ids(copy_rows: DataFrame) -> DataFrame:
    """Per KEY: the newest copy's delivery_id, fetched_at, n_rows and the number of copies."""
    newest = F.max_by(F.struct("delivery_id", "fetched_at", "n_rows"), _version_order())
    return copy_rows.groupBy(*KEY).agg(newest.alias("c"), F.count(F.lit(1)).alias("n_copies")).select(
        *KEY, "c.delivery_id", "c.fetched_at", "c.n_rows", "n_copies")


def newest_copies(delivered: DataFrame, deliveries: DataFrame, chosen_path: str | None = None) -> DataFrame:
    """The rows of each session's newest copy, repeats kept, with delivery_id and fetched_at.

    With ``chosen_path`` the choice, a short row per session, is first stored there. Its size is known then before the
    delivered rows are read, so these aren't exchanged between tasks as long as the choice is small.
    """
    chosen = newest_copy_ids(copies(delivered, deliveries)).select(*KEY, "delivery_id", "fetched_at")
    if chosen_path:
        chosen.write.parquet(chosen_path)
        chosen = delivered.sparkSession.read.schema(chosen.schema).parquet(chosen_path)
    return delivered.join(chosen, [*KEY, "delivery_id"], "inner")


def latest_delivery_per_session(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    return newest_copy_ids(copies(delivered, deliveries)).select(
        *KEY, "delivery_id", "fetched_at", "n_rows", "n_copies")


def snapshot_as_of(delivered: DataFrame, deliveries: DataFrame, as_of) -> DataFrame:
    """The lake as it stood at ``as_of``: newest copy per session among deliveries written by then."""
    arrived = deliveries.where(F.col("written_at") <= F.lit(as_of))
    return newest_copies(delivered, arrived).select("delivery_id", *CONTENT)


def manifest_check(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: declared vs actual rows and sessions, foreign rows and completeness.

    Rows are first counted per (delivery, KEY); the manifest joins that small
    grain, since whether a row is foreign depends only on its KEY.
    """
    per_copy = delivered.groupBy("delivery_id", *KEY).agg(F.count(F.lit(1)).alias("n"))
    manifest = deliveries.select("delivery_id", F.col("series_id").alias("m_series"),
                                 F.col("season").alias("m_season"), "requested_modes",
                                 "declared_rows", "declared_sessions")
    foreign = ~((F.col("series_id") == F.col("m_series")) & (F.col("season") == F.col("m_season"))
                & F.array_contains("requested_modes", F.col("mode_code")))
    actual = per_copy.join(manifest, "delivery_id", "left").groupBy("delivery_id").agg(
        F.sum("n").alias("actual_rows"),
        F.count(F.lit(1)).alias("actual_sessions"),
        F.sum(F.when(foreign, F.col("n")).otherwise(F.lit(0))).alias("foreign_rows"),
    )
    out = manifest.select("delivery_id", "declared_rows", "declared_sessions").join(actual, "delivery_id", "full")
    return out.select(
        "delivery_id", "declared_rows",
        F.coalesce("actual_rows", F.lit(0)).cast("bigint").alias("actual_rows"),
        "declared_sessions",
        F.coalesce("actual_sessions", F.lit(0)).cast("bigint").alias("actual_sessions"),
        F.coalesce("foreign_rows", F.lit(0)).cast("bigint").alias("foreign_rows"),
        F.coalesce((F.coalesce("actual_rows", F.lit(0)) == F.col("declared_rows"))
                   & (F.coalesce("actual_sessions", F.lit(0)) == F.col("declared_sessions")),
                   F.lit(False)).alias("complete"),
    )


def ingest_checks(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery id seen in rows or manifest: accepted flag and the first failed check."""
    check = manifest_check(delivered, deliveries)
    reason = (
        F.when(F.col("declared_rows").isNull(), F.lit("no_manifest"))
        .when(F.col("actual_rows") != F.col("declared_rows"), F.lit("row_count"))
        .when(F.col("actual_sessions") != F.col("declared_sessions"), F.lit("session_count"))
        .when(F.col("foreign_rows") > 0, F.lit("foreign_rows"))
    )
    return check.select("delivery_id", reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def landing_ingest(delivered: DataFrame, deliveries: DataFrame,
                   checks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows plus fetched_at, quarantined rows plus reason).

    ``checks`` may be a stored copy of :func:`ingest_checks` (one row per
    delivery), so both outputs reuse it instead of recounting the rows.
    """
    checks = ingest_checks(delivered, deliveries) if checks is None else checks
    fetched = deliveries.select("delivery_id", "fetched_at")
    accepted = (delivered.join(checks.where("accepted").select("delivery_id"), "delivery_id", "left_semi")
                .join(fetched, "delivery_id", "inner"))
    quarantined = delivered.join(checks.where(~F.col("accepted")).select("delivery_id", "reason"),
                                 "delivery_id", "inner")
    return accepted, quarantined


def repeat_rows(delivered: DataFrame) -> DataFrame:
    """Rows that occur more than once within one delivery, with their number of copies.

    Grouped by (delivery, KEY, driver) and a fingerprint of the whole row, a
    narrow key that still tells different rows apart.
    """
    all_cols = delivered.columns
    return (
        delivered.groupBy("delivery_id", *KEY, "driver_id", fingerprint.row_hash(all_cols).alias("h"),
                          fingerprint.row_hash2(all_cols).alias("h2"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("delivery_id", *KEY, "driver_id", "copies")
    )


def duplicate_deliveries(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries repeating an earlier delivery's content (same series, season, fetch and rows)."""
    content = [c for c in delivered.columns if c not in ("delivery_id", "written_at")]
    prints = delivered.groupBy("delivery_id").agg(*fingerprint.multiset_aggs(content))
    keyed = prints.join(deliveries.select("delivery_id", "series_id", "season", "fetched_at"), "delivery_id")
    group = ["series_id", "season", "fetched_at", "n", "h1", "h2"]
    first = keyed.groupBy(*group).agg(F.min("delivery_id").alias("duplicate_of"))
    return keyed.join(first, group).where(F.col("delivery_id") > F.col("duplicate_of")).select(
        "delivery_id", "duplicate_of")


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that arrived after an earlier-numbered delivery with a newer fetch of the same season."""
    earlier = (Window.partitionBy("series_id", "season").orderBy("delivery_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (
        deliveries.select("delivery_id", "series_id", "season", "fetched_at", "written_at",
                          F.max("fetched_at").over(earlier).alias("newer_fetched_at"))
        .where(F.col("newer_fetched_at") > F.col("fetched_at"))
    )


def change_diff(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Drivers added, removed or changed by each copy of a session against the copy before it.

    Copies are ordered by (fetched_at, delivery_id) with a window over the copy
    grain; rows are deduplicated per copy and compared by a full outer join on
    (KEY, copy pair, driver_id), payloads by two 64-bit hashes (nulls equal,
    text exact; a false "unchanged" needs a 2^-128 collision).
    """
    order = Window.partitionBy(*KEY).orderBy("fetched_at", "delivery_id")
    pairs = (copies(delivered, deliveries)
             .select(*KEY, "delivery_id", F.lag("delivery_id").over(order).alias("prev_delivery_id"))
             .where(F.col("prev_delivery_id").isNotNull()))
    compared = [c for c in PAYLOAD if c != "driver_id"]
    # Each driver's result is carried as two 64-bit hashes of its payload, not the payload itself,
    # so the shuffles move a few columns per row.
    value = F.struct(fingerprint.row_hash(compared).alias("h1"), fingerprint.row_hash2(compared).alias("h2"))
    rows = delivered.select("delivery_id", *KEY, "driver_id", value.alias("v")).distinct()
    new = rows.join(pairs, [*KEY, "delivery_id"], "inner").select(
        *KEY, "delivery_id", "prev_delivery_id", "driver_id", F.col("v").alias("new_v"))
    old = rows.withColumnRenamed("delivery_id", "prev_delivery_id").join(
        pairs, [*KEY, "prev_delivery_id"], "inner").select(
        *KEY, "delivery_id", "prev_delivery_id", "driver_id", F.col("v").alias("old_v"))
    joined = new.join(old, [*KEY, "delivery_id", "prev_delivery_id", "driver_id"], "full")
    change = (
        F.when(F.col("old_v").isNull(), F.lit("added"))
        .when(F.col("new_v").isNull(), F.lit("removed"))
        .when(~F.col("new_v").eqNullSafe(F.col("old_v")), F.lit("changed"))
    )
    return joined.select(*KEY, "driver_id", "delivery_id", "prev_delivery_id", change.alias("change")).where(
        F.col("change").isNotNull())


# Reference SQL (DuckDB dialect) for the landing-zone reports.
_SQL_NEWEST = """
copies AS (SELECT r.series_id, r.season, r.round_no, r.mode_code, r.delivery_id, d.fetched_at, count(*) AS n_rows
           FROM delivered_results r JOIN deliveries d USING (delivery_id) {where} GROUP BY ALL),
newest AS (SELECT *, count(*) OVER (PARTITION BY series_id, season, round_no, mode_code) AS n_copies FROM copies
           QUALIFY row_number() OVER (PARTITION BY series_id, season, round_no, mode_code
                                      ORDER BY fetched_at DESC, delivery_id DESC) = 1)
"""

LATEST_DELIVERY_PER_SESSION_SQL = "WITH " + _SQL_NEWEST.format(where="") + """
SELECT series_id, season, round_no, mode_code, delivery_id, fetched_at, n_rows, n_copies FROM newest"""

LAKE_SNAPSHOT_AS_OF_SQL = "WITH " + _SQL_NEWEST.format(
    where="WHERE d.written_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'") + """
SELECT r.* EXCLUDE (written_at) FROM delivered_results r
SEMI JOIN newest n USING (series_id, season, round_no, mode_code, delivery_id)"""

DELIVERY_MANIFEST_CHECK_SQL = """
WITH a AS (SELECT r.delivery_id, count(*) AS actual_rows,
                  count(DISTINCT (r.series_id, r.season, r.round_no, r.mode_code)) AS actual_sessions,
                  count(*) FILTER (WHERE NOT (r.series_id = d.series_id AND r.season = d.season
                                              AND list_contains(d.requested_modes, r.mode_code))) AS foreign_rows
           FROM delivered_results r LEFT JOIN deliveries d USING (delivery_id) GROUP BY r.delivery_id)
SELECT coalesce(d.delivery_id, a.delivery_id) AS delivery_id, d.declared_rows,
       CAST(coalesce(a.actual_rows, 0) AS BIGINT) AS actual_rows, d.declared_sessions,
       CAST(coalesce(a.actual_sessions, 0) AS BIGINT) AS actual_sessions,
       CAST(coalesce(a.foreign_rows, 0) AS BIGINT) AS foreign_rows,
       coalesce(coalesce(a.actual_rows, 0) = d.declared_rows
                AND coalesce(a.actual_sessions, 0) = d.declared_sessions, false) AS complete
FROM deliveries d FULL JOIN a USING (delivery_id)"""

DELIVERY_LANDING_INGEST_SQL = "WITH chk AS (" + DELIVERY_MANIFEST_CHECK_SQL + """)
SELECT r.*, d.fetched_at FROM delivered_results r JOIN deliveries d USING (delivery_id)
SEMI JOIN (SELECT delivery_id FROM chk WHERE complete AND foreign_rows = 0) USING (delivery_id)"""

_SQL_DELIVERED_COLUMNS = ", ".join(["delivery_id", "written_at", *CONTENT])

DELIVERY_REPEAT_ROWS_SQL = f"""
SELECT delivery_id, series_id, season, round_no, mode_code, driver_id, count(*) AS copies
FROM delivered_results GROUP BY {_SQL_DELIVERED_COLUMNS} HAVING count(*) > 1"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH c AS (SELECT d.series_id AS m_series, d.season AS m_season, d.fetched_at AS m_fetched,
                  r.delivery_id, list_sort(list(CAST(row({", ".join("r." + c for c in CONTENT)}) AS VARCHAR)))
                  AS content
           FROM delivered_results r JOIN deliveries d USING (delivery_id) GROUP BY ALL)
SELECT delivery_id, min(delivery_id) OVER (PARTITION BY m_series, m_season, m_fetched, content) AS duplicate_of
FROM c QUALIFY delivery_id > duplicate_of"""

LATE_DELIVERIES_SQL = """
SELECT delivery_id, series_id, season, fetched_at, written_at, newer_fetched_at FROM (
  SELECT *, max(fetched_at) OVER (PARTITION BY series_id, season ORDER BY delivery_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_fetched_at
  FROM deliveries) WHERE newer_fetched_at > fetched_at"""

SESSION_CHANGE_DIFF_SQL = """
WITH c AS (SELECT DISTINCT r.series_id, r.season, r.round_no, r.mode_code, r.delivery_id, d.fetched_at
           FROM delivered_results r JOIN deliveries d USING (delivery_id)),
     p AS (SELECT * FROM (SELECT *, lag(delivery_id) OVER (PARTITION BY series_id, season, round_no, mode_code
                                                           ORDER BY fetched_at, delivery_id) AS prev_delivery_id
                          FROM c) WHERE prev_delivery_id IS NOT NULL),
     r AS (SELECT DISTINCT delivery_id, series_id, season, round_no, mode_code, driver_id,
                  (driver_number, broadcast_name, abbreviation, team_name, team_color, team_id, first_name,
                   last_name, full_name, headshot_url, country_code, position, classified_position, grid_position,
                   q1_ns, q2_ns, q3_ns, time_ns, status, points) AS v
           FROM delivered_results),
     n AS (SELECT p.*, r.driver_id, r.v FROM p JOIN r USING (series_id, season, round_no, mode_code, delivery_id)),
     o AS (SELECT p.*, r.driver_id, r.v FROM p JOIN r ON p.series_id = r.series_id AND p.season = r.season
             AND p.round_no = r.round_no AND p.mode_code = r.mode_code AND p.prev_delivery_id = r.delivery_id)
SELECT coalesce(n.series_id, o.series_id) AS series_id, coalesce(n.season, o.season) AS season,
       coalesce(n.round_no, o.round_no) AS round_no, coalesce(n.mode_code, o.mode_code) AS mode_code,
       coalesce(n.driver_id, o.driver_id) AS driver_id, coalesce(n.delivery_id, o.delivery_id) AS delivery_id,
       coalesce(n.prev_delivery_id, o.prev_delivery_id) AS prev_delivery_id,
       CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM n FULL JOIN o ON n.series_id = o.series_id AND n.season = o.season AND n.round_no = o.round_no
     AND n.mode_code = o.mode_code AND n.delivery_id = o.delivery_id AND n.driver_id = o.driver_id
WHERE n.v IS NULL OR o.v IS NULL OR n.v IS DISTINCT FROM o.v"""
