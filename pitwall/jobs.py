"""Ready-to-run jobs over one data folder, each a function of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
(staging areas, lakes, stream checkpoints) use a fresh folder under the
session's shared checkpoint folder and return what they read back, so the
returned DataFrame always reflects what was really stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import runtime
from pitwall.functions import durations, naming
from pitwall.operators import approximate, audit, coverage, deliveries, enrich, forecast, quality, selection, standings, titles
from pitwall.plans import collect, lake as lake_ops, refresh, upkeep
from pitwall.streaming import landing
from pitwall.schemas import KEY, PAYLOAD, RESULT_COLUMNS
from pitwall.sources import flat
from pitwall.sources.tables import Tables

UPSTREAM_COLUMNS = KEY + PAYLOAD
BACKFILL_SEASONS = list(range(2012, 2027))


# --- selection and coverage -------------------------------------------------

def session_key_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate sessions of every series for seasons 2021-2023, modes R then S."""
    t = Tables(spark, data_dir)
    return selection.key_grid(t.racing_series, selection.resolve_seasons(), selection.resolve_modes())


def session_results_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows of requested, scheduled sessions (seasons 2021-2023, modes R, S, rounds 1-49)."""
    t = Tables(spark, data_dir)
    seasons, modes = selection.resolve_seasons(), selection.resolve_modes()
    rows = selection.select_modes(selection.select_seasons(t.upstream_results, seasons), modes)
    rows = rows.where(F.col("round_no").between(1, selection.MAX_ROUNDS))
    rows = rows.join(t.racing_series.select("series_id"), "series_id", "left_semi")
    return rows.join(coverage.scheduled_keys(t.race_sessions), KEY, "left_semi").select(*UPSTREAM_COLUMNS)


def missing_session_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate key: n_rows and has_data (unknown and empty sessions are both missing)."""
    t = Tables(spark, data_dir)
    status = collect.visit_status(t.racing_series, t.race_sessions, t.upstream_results,
                                  selection.resolve_seasons(), selection.resolve_modes())
    return status.select(*KEY, "n_rows", "has_data")


def season_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept keys: visited before each season's first race without data, and with data."""
    t = Tables(spark, data_dir)
    status = collect.visit_status(t.racing_series, t.race_sessions, t.upstream_results,
                                  selection.resolve_seasons(), selection.resolve_modes())
    return status.where("kept").select(*KEY)


def session_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat staged file name of every kept key."""
    return season_cutoff(spark, data_dir).select(*KEY, naming.session_file_name().alias("file_name"))


def lake_target_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake path of every kept key's staged file under its series' lake root."""
    t = Tables(spark, data_dir)
    staged_path = F.concat(F.lit("data/"), naming.session_file_name())
    return season_cutoff(spark, data_dir).join(t.racing_series.select("series_id", "lake_root"), "series_id") \
        .select(*KEY, naming.lake_target_path("lake_root", staged_path).alias("target_path"))


def season_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows of seasons 2021 to 2023 (an inclusive range)."""
    t = Tables(spark, data_dir)
    return selection.select_seasons(t.upstream_results, selection.resolve_seasons(start=2021, stop=2023))


def current_season_select(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 8, 15)) -> DataFrame:
    """Result rows of the season of ``as_of``'s year."""
    t = Tables(spark, data_dir)
    return selection.select_current_season(t.upstream_results, as_of)


def mode_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows of session types R and S."""
    t = Tables(spark, data_dir)
    return selection.select_modes(t.upstream_results, selection.resolve_modes())


# --- enrichment and collection ---------------------------------------------

def session_metadata_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled result rows plus Year, Date and Mode from the newest schedule revision."""
    t = Tables(spark, data_dir)
    return enrich.with_session(t.upstream_results, t.race_sessions)


def event_metadata_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled result rows plus the event's round, official name, country and location."""
    t = Tables(spark, data_dir)
    return enrich.with_event(t.upstream_results, t.race_sessions, t.race_events)


def collect_results(spark: SparkSession, data_dir: str, seasons=selection.DEFAULT_SEASONS,
                    modes=selection.DEFAULT_MODES) -> DataFrame:
    """Flagship backfill: enriched results of the chosen seasons and modes, each season cut."""
    t = Tables(spark, data_dir)
    return collect.collect_results(t.racing_series, t.race_sessions, t.race_events, t.upstream_results,
                                   seasons, modes).select(*RESULT_COLUMNS)


def backfill_collect(spark: SparkSession, data_dir: str, seasons=BACKFILL_SEASONS,
                     work: str | None = None) -> DataFrame:
    """Backfill every series with its default modes: stage kept sessions and store their status.

    Returns the staged rows read back.
    """
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "backfill")
    status = collect.visit_status(t.racing_series, t.race_sessions, t.upstream_results, seasons, None)
    status.where("visited").select(*KEY, "mode_pos", "n_rows", "has_data", "kept", "stops_season") \
        .write.mode("overwrite").parquet(f"{work}/session_status")
    kept = spark.read.parquet(f"{work}/session_status").where("kept")
    rows = collect.results_of(kept, t.race_sessions, t.race_events, t.upstream_results, seasons)
    staging = lake_ops.StagingArea(spark, f"{work}/staging")
    staging.stage(rows, fetched_at=dt.datetime.now(dt.timezone.utc))
    return staging.sessions.read().select(*RESULT_COLUMNS)


def previous_season_backfill(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = dt.datetime(2027, 1, 8, 12, 0)) -> DataFrame:
    """After New Year: collect and stage last season again for every series."""
    return backfill_collect(spark, data_dir, [collect.previous_season(as_of)])


def session_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visited key of a full backfill with its data, kept and stop flags."""
    t = Tables(spark, data_dir)
    status = collect.visit_status(t.racing_series, t.race_sessions, t.upstream_results, BACKFILL_SEASONS, None)
    return status.where("visited").select(*KEY, "mode_pos", "n_rows", "has_data", "kept", "stops_season")


def season_probe_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups, kept sessions and rows, and the stopping round per series and season of a backfill."""
    t = Tables(spark, data_dir)
    status = collect.visit_status(t.racing_series, t.race_sessions, t.upstream_results, BACKFILL_SEASONS, None)
    return coverage.probe_plan(status, collect.series_seasons(t.racing_series, BACKFILL_SEASONS))


# --- checks ------------------------------------------------------------------

def orphan_results_quarantine(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Quarantine result rows of unscheduled sessions and return them; scheduled rows go on, unchanged, to ``scheduled``."""
    t = Tables(spark, data_dir)
    scheduled, orphans = quality.split_orphans(t.upstream_results, t.race_sessions)
    work = work or runtime.work_dir(spark, "orphans")
    scheduled.write.mode("overwrite").parquet(f"{work}/scheduled")
    path = f"{work}/quarantine"
    orphans.write.mode("overwrite").parquet(path)
    return spark.read.schema(orphans.schema).parquet(path)


def calendar_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session and event keys listed more than once, with the revision jobs use."""
    t = Tables(spark, data_dir)
    return quality.calendar_key_conflicts(t.race_sessions, t.race_events)


def year_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled sessions dated in another calendar year than their season."""
    t = Tables(spark, data_dir)
    return quality.year_date_mismatch(t.race_sessions)


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose lake copy differs from what the results source returns today."""
    t = Tables(spark, data_dir)
    return quality.missed_corrections(t.lake_results, t.upstream_results)


def staged_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session keys parsed from flat file names, checked against the rows stored under them."""
    t = Tables(spark, data_dir)
    return quality.staged_key_recovery(t.lake_results)


def lake_session_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session the lake holds: rows, distinct rows, file name, publish time, target path."""
    t = Tables(spark, data_dir)
    return quality.lake_inventory(t.lake_results, t.racing_series)


def results_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows with places as INT and nanosecond durations as day-to-second intervals."""
    t = Tables(spark, data_dir)
    return t.upstream_results.select(
        *KEY, "driver_id",
        durations.whole_to_int("position").alias("position_no"),
        durations.whole_to_int("grid_position").alias("grid_no"),
        durations.nanos_to_interval("q1_ns").alias("q1"),
        durations.nanos_to_interval("q2_ns").alias("q2"),
        durations.nanos_to_interval("q3_ns").alias("q3"),
        durations.nanos_to_interval("time_ns").alias("race_time"),
        "points")


# --- landing zone --------------------------------------------------------------

def delivery_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery against its manifest: row and session counts, foreign rows, completeness."""
    t = Tables(spark, data_dir)
    return deliveries.manifest_check(t.delivered_results, t.deliveries)


def delivery_landing_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Accepted deliveries' rows plus fetched_at; the rest is stored in a quarantine table."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "ingest")
    deliveries.ingest_checks(t.delivered_results, t.deliveries).write.mode("overwrite").parquet(f"{work}/checks")
    checks = spark.read.parquet(f"{work}/checks")
    accepted, quarantined = deliveries.landing_ingest(t.delivered_results, t.deliveries, checks)
    quarantined.write.mode("overwrite").parquet(f"{work}/quarantine")
    return accepted.select(*t.delivered_results.columns, "fetched_at")


def latest_delivery_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the delivery holding its newest copy and how many copies exist."""
    t = Tables(spark, data_dir)
    return deliveries.latest_delivery_per_session(t.delivered_results, t.deliveries)


def session_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers added, removed or changed by each newer copy of a session."""
    t = Tables(spark, data_dir)
    return deliveries.change_diff(t.delivered_results, t.deliveries)


def lake_snapshot_as_of(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The lake as it stood at a past moment, rebuilt from the landing zone."""
    t = Tables(spark, data_dir)
    return deliveries.snapshot_as_of(t.delivered_results, t.deliveries, as_of)


def delivery_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows repeated inside one delivery."""
    t = Tables(spark, data_dir)
    return deliveries.repeat_rows(t.delivered_results)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries repeating an earlier delivery's content under a new id."""
    t = Tables(spark, data_dir)
    return deliveries.duplicate_deliveries(t.delivered_results, t.deliveries)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that arrived after a newer fetch of the same series and season."""
    t = Tables(spark, data_dir)
    return deliveries.late_deliveries(t.deliveries)


# --- analytics -------------------------------------------------------------------

def driver_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and sessions per driver, series and season from the lake."""
    return standings.driver_season_points(Tables(spark, data_dir).lake_results)


def team_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and drivers per team, series and season from the lake."""
    return standings.team_season_points(Tables(spark, data_dir).lake_results)


def team_standings_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team standings per series and season, ranked by points with ties sharing a rank."""
    return standings.team_standings(Tables(spark, data_dir).lake_results)


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons, races, points, wins and podiums of every driver across the lake."""
    return standings.driver_careers(Tables(spark, data_dir).lake_results)


def race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of every published race."""
    return standings.race_winners(Tables(spark, data_dir).lake_results)


def season_standings_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver standings per series and season with competition ranks."""
    return standings.season_standings(Tables(spark, data_dir).lake_results)


def points_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's points per round and running total through the season."""
    return standings.points_running_total(Tables(spark, data_dir).lake_results)


def grid_to_finish_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained or lost from grid to finish by classified race starters."""
    return standings.grid_to_finish(Tables(spark, data_dir).lake_results)


def qualifying_best_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best qualifying lap per driver and session with its rank."""
    return standings.qualifying_best_times(Tables(spark, data_dir).lake_results)


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races together and races finished ahead per pair of team-mates and season."""
    return standings.teammate_head_to_head(Tables(spark, data_dir).lake_results)


def status_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing statuses per series, season and mode after folding case and spaces."""
    return standings.status_counts(Tables(spark, data_dir).lake_results)


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each team's name in the lake beside its reference name."""
    t = Tables(spark, data_dir)
    return standings.team_name_variants(t.lake_results, t.teams)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct drivers per season in the landing zone (HyperLogLog++)."""
    return approximate.distinct_drivers_per_season(Tables(spark, data_dir).delivered_results)


def approx_finish_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of race gaps per series and season."""
    return approximate.finish_gap_quantiles(Tables(spark, data_dir).lake_results)


def approx_team_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams holding a large share of landing-zone rows, to spot skew before partitioning."""
    return approximate.team_share(Tables(spark, data_dir).delivered_results)


# --- staging, publishing and refresh ---------------------------------------------

def imported_lake(spark: SparkSession, lake_results: DataFrame, path: str) -> lake_ops.BatchStore:
    """A lake at ``path`` holding the rows of an existing lake table; later writes add only the sessions they bring."""
    lake = lake_ops.BatchStore(spark, path)
    lake.write(lake_results)
    return lake


def staged_from_landing(spark: SparkSession, t: Tables, path: str) -> lake_ops.LandingZone:
    """The landing zone as staging: each session's newest delivered copy, with a cleared log at ``path``."""
    return lake_ops.LandingZone(spark, t.delivered_results, t.deliveries, f"{path}/cleared")


def lake_publish_overwrite(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Publish the newest staged copy of every session into the lake; return the lake read back."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "publish")
    lake = imported_lake(spark, t.lake_results, f"{work}/lake")
    staging = staged_from_landing(spark, t, f"{work}/staging")
    lake_ops.publish_staging(staging, lake, f"{work}/status")
    return lake_ops.lake_view(lake)


def publish_staged(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Publish everything staged; per session its rows, lake target path and whether the lake holds it."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "publish")
    lake = imported_lake(spark, t.lake_results, f"{work}/lake")
    staging = staged_from_landing(spark, t, f"{work}/staging")
    result = lake_ops.publish_staging(staging, lake, f"{work}/status")
    roots = t.racing_series.select("series_id", "lake_root")
    return result.status.join(roots, "series_id", "left").select(
        *KEY, "n_rows", naming.lake_target_path("lake_root", naming.session_file_name()).alias("target_path"), "ok")


def backlog_publish_batch(spark: SparkSession, data_dir: str, work: str | None = None,
                          lake: lake_ops.SessionStore | lake_ops.BatchStore | None = None) -> DataFrame:
    """Publish every staged session the lake does not hold yet; report what was in the backlog."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "backlog")
    lake = lake or imported_lake(spark, t.lake_results, f"{work}/lake")
    report = lake_ops.publish_backlog(refresh.staged_copies(t.delivered_results, t.deliveries), lake,
                                      f"{work}/backlog-{runtime.run_id()}")
    return report


def refresh_cycle(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 12, 31, 18, 0),
                  work: str | None = None) -> DataFrame:
    """One refresh cycle over leftovers already staged; return the lake afterwards."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "refresh")
    lake = imported_lake(spark, t.lake_results, f"{work}/lake")
    leftovers = staged_from_landing(spark, t, f"{work}/landing")
    staging = lake_ops.StagingArea(spark, f"{work}/staging", lake_ops.SEASON_GRAIN)
    refresh.refresh_cycle(t.racing_series, t.race_sessions, t.race_events, t.upstream_results,
                          staging, leftovers, lake, f"{work}/status", as_of)
    return lake_ops.lake_view(lake)


def incremental_refresh(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream refresh deliveries into an empty lake; return the lake's content."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "incremental")
    lake = lake_ops.lake_store(spark, f"{work}/lake")
    manifests = landing.manifest_stream(spark, data_dir, "deliveries.parquet")
    query = landing.start(manifests, t.delivered_results, lake, f"{work}/checkpoint", kinds=["refresh"],
                          require_complete=False)
    landing.run_until_drained(query)
    return lake.read().select(*RESULT_COLUMNS)


def landing_stream_publish(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream every complete delivery into the lake; incomplete ones are quarantined by id."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "landing")
    lake = imported_lake(spark, t.lake_results, f"{work}/lake")
    manifests = landing.manifest_stream(spark, data_dir, "deliveries.parquet")
    query = landing.start(manifests, t.delivered_results, lake, f"{work}/checkpoint",
                          quarantine_path=f"{work}/quarantine")
    landing.run_until_drained(query)
    return lake_ops.lake_view(lake)


def flat_lake_export(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Export the lake as one flat file per session below its series' lake root; return the files read back."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "export")
    return flat.export_flat_lake(t.lake_results, t.racing_series, f"{work}/flat-lake")


# --- audits ------------------------------------------------------------------

def publish_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every publish run did with the sessions it had staged."""
    t = Tables(spark, data_dir)
    return audit.publish_runs(t.publish_runs, t.publish_log)


def stuck_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that keep failing to reach the lake, since when and why."""
    t = Tables(spark, data_dir)
    return audit.stuck_sessions(t.publish_log, t.lake_results)


def publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions reach the lake within one refresh cycle of their first collection, later or never."""
    t = Tables(spark, data_dir)
    return audit.publish_delay(t.deliveries, t.delivered_results, t.publish_log)


def lake_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per series and season, and which of them a compaction should rewrite."""
    return audit.compaction_plan(Tables(spark, data_dir).lake_files)


def points_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points recomputed from classified positions, compared with the points the lake stores."""
    t = Tables(spark, data_dir)
    return audit.recomputed_points(t.lake_results, t.scoring_tables)


def driver_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's spells with a team, in order."""
    return audit.team_spells(Tables(spark, data_dir).lake_results)


def title_decided_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The round after which each season's champion could no longer be caught."""
    t = Tables(spark, data_dir)
    return titles.title_decided(t.lake_results, t.race_sessions, t.scoring_tables)


def lake_gap_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled sessions that the lake lacks, and why."""
    t = Tables(spark, data_dir)
    return upkeep.lake_gaps(t.racing_series, t.race_sessions, t.upstream_results, t.delivered_results, t.lake_results,
                            upkeep.scheduled_seasons(t.race_sessions))


def lake_correction_run(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Replace the lake's sessions whose results were corrected since; return the lake, marking replaced rows."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "corrections")
    lake = lake_ops.BatchStore(spark, f"{work}/lake")  # writes only the corrected sessions
    lake.write(t.lake_results)
    replaced = upkeep.correct_lake(lake, t.upstream_results, t.race_sessions, t.race_events, f"{work}/replaced")
    marked = lake.read().join(replaced.withColumn("replaced", F.lit(True)), KEY, "left")
    return marked.select(*RESULT_COLUMNS, F.coalesce("replaced", F.lit(False)).alias("replaced"))


def lake_delivery_recall(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Take sessions of incomplete deliveries back to their newest complete copy; return the lake with each row's outcome."""
    t = Tables(spark, data_dir)
    work = work or runtime.work_dir(spark, "recall")
    lake = lake_ops.BatchStore(spark, f"{work}/lake")  # writes only the restored sessions
    lake.write(t.lake_results)
    report = upkeep.recall_deliveries(lake, t.publish_log, t.deliveries, t.delivered_results, f"{work}/report", f"{work}/log")
    outcome = F.when(F.col("delivery_id").isNull(), "suspect").otherwise("restored").alias("outcome")
    return lake.read().select(*RESULT_COLUMNS).join(report.select(*KEY, outcome), KEY, "left")


# --- estimates -----------------------------------------------------------------

def race_win_forecast(spark: SparkSession, data_dir: str, last_learned: int = 2023, work: str | None = None) -> DataFrame:
    """Chances to win each race after season ``last_learned``, with stored weights learned from the seasons up to it."""
    work = work or runtime.work_dir(spark, "win-forecast")
    features = forecast.race_features(Tables(spark, data_dir).lake_results)
    features.write.parquet(f"{work}/features")
    features = spark.read.schema(features.schema).parquet(f"{work}/features")
    learned = forecast.learn_win_weights(features.where(F.col("season") <= last_learned))
    weights = forecast.store_weights(spark, learned, f"{work}/weights")
    return forecast.win_chances(features.where(F.col("season") > last_learned), weights)


def driver_car_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a race result is due to the driver and how much to the season's car."""
    return forecast.driver_car_strength(Tables(spark, data_dir).lake_results)


def title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's chance of the title after every round, from playing out the rounds left."""
    t = Tables(spark, data_dir)
    return forecast.title_odds(t.lake_results, t.race_sessions)
