"""Championship analytics over the published lake.

The lake may hold a session row more than once; rows equal in KEY and
driver_id are copies, so each analysis first reduces to one row per
(KEY, driver_id) on the columns it needs. That reduction is a map-side
partially aggregated distinct, so a team or session holding a large share of
the rows never lands whole in one task before it is shrunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.schemas import KEY

SEASON = ["series_id", "season"]


def distinct_rows(lake: DataFrame, *columns: str) -> DataFrame:
    """One row per (KEY, driver_id) copy group, projected to KEY, driver_id and ``columns``."""
    cols = list(dict.fromkeys([*KEY, "driver_id", *columns]))
    return lake.select(*cols).distinct()


def driver_season_points(lake: DataFrame) -> DataFrame:
    """Points (nulls as 0) and distinct sessions per driver, series and season."""
    rows = distinct_rows(lake, "points")
    return rows.groupBy(*SEASON, "driver_id").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
        F.count(F.lit(1)).alias("sessions"),
    )


def team_season_points(lake: DataFrame) -> DataFrame:
    """Points and distinct drivers per team, series and season (null team_id is its own group).

    Pre-aggregated per (team, driver) first, so a dominant team is summed in
    parts before its final row is formed.
    """
    rows = distinct_rows(lake, "team_id", "points")
    per_driver = rows.groupBy(*SEASON, "team_id", "driver_id").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
    return per_driver.groupBy(*SEASON, "team_id").agg(
        F.sum("points").alias("points"),
        F.count("driver_id").alias("drivers"),
    )


def team_standings(lake: DataFrame) -> DataFrame:
    """Team standings: points per team, series and season with a competition rank (null team_id ranks too)."""
    points = team_season_points(lake)
    w = Window.partitionBy(*SEASON).orderBy(F.col("points").desc())
    return points.select(*SEASON, "team_id", "points", F.rank().over(w).cast("int").alias("rank"))


def driver_careers(lake: DataFrame) -> DataFrame:
    """Per driver across all series: seasons (years) with a race, points, race wins and podiums.

    A year raced in two series is one season; a year with qualifying rows only is none.

    Built from one row per (KEY, driver) copy group, aggregated partially.
    """
    rows = distinct_rows(lake, "points", "classified_position")
    race = F.col("mode_code") == "R"
    per_season = rows.groupBy("driver_id", *SEASON).agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
        F.count_if(race & (F.col("classified_position") == "1")).alias("wins"),
        F.count_if(race & F.col("classified_position").isin("1", "2", "3")).alias("podiums"),
        F.count_if(race).alias("races"))
    raced = F.when(F.col("races") > 0, F.col("season"))
    return per_season.groupBy("driver_id").agg(
        F.count_distinct(raced).alias("seasons"),
        F.sum("races").alias("races"),
        F.sum("points").alias("points"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        F.min(raced).alias("first_season"),
        F.max(raced).alias("last_season"))


def race_winners(lake: DataFrame) -> DataFrame:
    """Every distinct race row classified first."""
    rows = distinct_rows(lake.where((F.col("mode_code") == "R") & (F.col("classified_position") == "1")),
                         "team_id", "time_ns")
    return rows.select(*SEASON, "round_no", "driver_id", "team_id", "time_ns")


def season_standings(lake: DataFrame) -> DataFrame:
    """Driver standings: points and a competition rank (ties share, next rank skips).

    The window runs over one row per driver and season, after aggregation.
    """
    points = driver_season_points(lake)
    w = Window.partitionBy(*SEASON).orderBy(F.col("points").desc())
    return points.select(*SEASON, "driver_id", "points", F.rank().over(w).cast("int").alias("rank"))


def points_running_total(lake: DataFrame) -> DataFrame:
    """Points per driver and round with the season's running total through that round."""
    rows = distinct_rows(lake, "points")
    per_round = rows.groupBy(*SEASON, "driver_id", "round_no").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("round_points"))
    w = (Window.partitionBy(*SEASON, "driver_id").orderBy("round_no")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.select(*SEASON, "driver_id", "round_no", "round_points",
                            F.sum("round_points").over(w).alias("cumulative"))


def grid_to_finish(lake: DataFrame) -> DataFrame:
    """Places gained (grid - finish) by every classified race starter."""
    rows = distinct_rows(
        lake.where((F.col("mode_code") == "R") & (F.col("grid_position") > 0) & F.col("position").isNotNull()),
        "grid_position", "position")
    return rows.select(*SEASON, "round_no", "driver_id", "grid_position", "position",
                       (F.col("grid_position") - F.col("position")).alias("gain"))


def qualifying_best_times(lake: DataFrame) -> DataFrame:
    """Best of q1..q3 per driver and qualifying session, ranked within the session."""
    rows = distinct_rows(lake.where(F.col("mode_code") == "Q"), "q1_ns", "q2_ns", "q3_ns")
    best = rows.select(*SEASON, "round_no", "driver_id",
                       F.least("q1_ns", "q2_ns", "q3_ns").alias("best_ns")).where(F.col("best_ns").isNotNull())
    w = Window.partitionBy(*SEASON, "round_no").orderBy("best_ns")
    return best.select(*SEASON, "round_no", "driver_id", "best_ns", F.rank().over(w).cast("int").alias("rank"))


def teammate_head_to_head(lake: DataFrame) -> DataFrame:
    """Races together and races finished ahead, per ordered pair of team-mates and season.

    The pairing is an equi-join on (series, season, round, team): its output is
    the team-mate pairs the report asks for, bounded by each race's team size.
    """
    rows = distinct_rows(
        lake.where((F.col("mode_code") == "R") & F.col("position").isNotNull() & F.col("team_id").isNotNull()),
        "team_id", "position").select(*SEASON, "round_no", "team_id", "driver_id", "position")
    mate = rows.select(*SEASON, "round_no", "team_id",
                       F.col("driver_id").alias("teammate_id"), F.col("position").alias("mate_position"))
    pairs = rows.join(mate, [*SEASON, "round_no", "team_id"], "inner").where(
        F.col("driver_id") != F.col("teammate_id"))
    return pairs.groupBy(*SEASON, "team_id", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("position") < F.col("mate_position")).alias("ahead"),
    )


def normalized_status(status="status"):
    """Status with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(F.col(status), r"^\s+|\s+$", ""))


def status_counts(lake: DataFrame) -> DataFrame:
    """Rows per series, season, mode and normalised status."""
    rows = distinct_rows(lake, "status")
    return rows.groupBy(*SEASON, "mode_code", normalized_status().alias("status_norm")).agg(
        F.count(F.lit(1)).alias("n"))


def team_name_variants(lake: DataFrame, teams: DataFrame) -> DataFrame:
    """Spellings of each team's name in the lake beside its reference name.

    ``teams`` is a fixed reference list, small by construction, so it is
    broadcast; the per-team sets are gathered with partial aggregation.
    """
    canonical = F.broadcast(teams.select("team_id", F.col("team_name").alias("canonical")))
    rows = lake.where(F.col("team_id").isNotNull()).select("team_id", "team_name").join(canonical, "team_id", "left")
    off = F.col("team_name").isNull() | ~F.col("team_name").eqNullSafe(F.col("canonical"))
    return rows.groupBy("team_id").agg(
        F.max("canonical").alias("canonical"),
        F.array_sort(F.collect_set("team_name")).alias("variants"),
        F.count_if(off).alias("off_canonical"),
    ).select("team_id", "canonical", "variants", F.size("variants").cast("bigint").alias("n_variants"),
             "off_canonical")


# Reference SQL (DuckDB dialect) for the analytics, over lake_results.
DRIVER_SEASON_POINTS_SQL = """
SELECT series_id, season, driver_id, sum(coalesce(points, 0)) AS points,
       count(DISTINCT (round_no, mode_code)) AS sessions
FROM (SELECT DISTINCT * FROM lake_results) GROUP BY ALL"""

TEAM_SEASON_POINTS_SQL = """
SELECT series_id, season, team_id, sum(coalesce(points, 0)) AS points, count(DISTINCT driver_id) AS drivers
FROM (SELECT DISTINCT * FROM lake_results) GROUP BY ALL"""

RACE_WINNERS_SQL = """
SELECT series_id, season, round_no, driver_id, team_id, time_ns
FROM (SELECT DISTINCT * FROM lake_results) WHERE mode_code = 'R' AND classified_position = '1'"""

SEASON_STANDINGS_RANK_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY series_id, season ORDER BY points DESC) AS INTEGER) AS rank FROM (
  SELECT series_id, season, driver_id, sum(coalesce(points, 0)) AS points
  FROM (SELECT DISTINCT * FROM lake_results) GROUP BY ALL)"""

POINTS_RUNNING_TOTAL_SQL = """
SELECT *, sum(round_points) OVER (PARTITION BY series_id, season, driver_id ORDER BY round_no) AS cumulative FROM (
  SELECT series_id, season, driver_id, round_no, sum(coalesce(points, 0)) AS round_points
  FROM (SELECT DISTINCT * FROM lake_results) GROUP BY ALL)"""

GRID_TO_FINISH_CHANGE_SQL = """
SELECT series_id, season, round_no, driver_id, grid_position, position, grid_position - position AS gain
FROM (SELECT DISTINCT * FROM lake_results)
WHERE mode_code = 'R' AND grid_position > 0 AND position IS NOT NULL"""

QUALIFYING_BEST_TIMES_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY series_id, season, round_no ORDER BY best_ns) AS INTEGER) AS rank FROM (
  SELECT series_id, season, round_no, driver_id, least(q1_ns, q2_ns, q3_ns) AS best_ns
  FROM (SELECT DISTINCT * FROM lake_results)
  WHERE mode_code = 'Q' AND coalesce(q1_ns, q2_ns, q3_ns) IS NOT NULL)"""

TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM lake_results WHERE mode_code = 'R' AND position IS NOT NULL
                                                 AND team_id IS NOT NULL)
SELECT a.series_id, a.season, a.team_id, a.driver_id, b.driver_id AS teammate_id, count(*) AS races,
       count(*) FILTER (WHERE a.position < b.position) AS ahead
FROM r a JOIN r b ON a.series_id = b.series_id AND a.season = b.season AND a.round_no = b.round_no
                 AND a.team_id = b.team_id AND a.driver_id <> b.driver_id
GROUP BY ALL"""

STATUS_NORMALIZED_COUNTS_SQL = """
SELECT series_id, season, mode_code, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status_norm,
       count(*) AS n
FROM (SELECT DISTINCT * FROM lake_results) GROUP BY ALL"""

TEAM_NAME_VARIANTS_SQL = """
SELECT l.team_id, any_value(t.team_name) AS canonical,
       coalesce(list_sort(list(DISTINCT l.team_name) FILTER (WHERE l.team_name IS NOT NULL)), []::VARCHAR[])
           AS variants,
       CAST(count(DISTINCT l.team_name) AS BIGINT) AS n_variants,
       count(*) FILTER (WHERE l.team_name IS NULL OR l.team_name IS DISTINCT FROM t.team_name) AS off_canonical
FROM lake_results l LEFT JOIN teams t USING (team_id)
WHERE l.team_id IS NOT NULL GROUP BY l.team_id"""

TEAM_STANDINGS_RANK_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY series_id, season ORDER BY points DESC) AS INTEGER) AS rank FROM (
  SELECT series_id, season, team_id, sum(coalesce(points, 0)) AS points
  FROM (SELECT DISTINCT * FROM lake_results) GROUP BY ALL)"""

DRIVER_CAREER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM lake_results),
     s AS (SELECT driver_id, series_id, season, sum(coalesce(points, 0)) AS points,
                  count(*) FILTER (WHERE mode_code = 'R' AND classified_position = '1') AS wins,
                  count(*) FILTER (WHERE mode_code = 'R' AND classified_position IN ('1', '2', '3')) AS podiums,
                  count(*) FILTER (WHERE mode_code = 'R') AS races
           FROM d GROUP BY ALL)
SELECT driver_id, count(DISTINCT season) FILTER (WHERE races > 0) AS seasons, CAST(sum(races) AS BIGINT) AS races, sum(points) AS points,
       CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(podiums) AS BIGINT) AS podiums,
       min(season) FILTER (WHERE races > 0) AS first_season, max(season) FILTER (WHERE races > 0) AS last_season
FROM s GROUP BY driver_id"""
