"""Declared schemas of every table the engine reads or writes.

Inputs are always read with these schemas instead of inferring them, so a
drifting file fails loudly (or is mapped explicitly) rather than silently
changing a job's output types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The session key: one collected session of one championship.
KEY = ["series_id", "season", "round_no", "mode_code"]
# The calendar key of a round (an event).
ROUND_KEY = ["series_id", "season", "round_no"]

KEY_FIELDS = [
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("mode_code", T.StringType()),
]

# What the results source returns per driver; the engine passes it through.
PAYLOAD_FIELDS = [
    T.StructField("driver_number", T.StringType()),
    T.StructField("broadcast_name", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("team_color", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("headshot_url", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("position", T.DoubleType()),
    T.StructField("classified_position", T.StringType()),
    T.StructField("grid_position", T.DoubleType()),
    T.StructField("q1_ns", T.LongType()),
    T.StructField("q2_ns", T.LongType()),
    T.StructField("q3_ns", T.LongType()),
    T.StructField("time_ns", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("points", T.DoubleType()),
]
PAYLOAD = [f.name for f in PAYLOAD_FIELDS]

# The seven columns added to every collected row, in their stored order.
ADDED_FIELDS = [
    T.StructField("Year", T.IntegerType()),
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Mode", T.StringType()),
    T.StructField("RoundNumber", T.IntegerType()),
    T.StructField("OfficialEventName", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Location", T.StringType()),
]
ADDED = [f.name for f in ADDED_FIELDS]
SESSION_ADDED = ["Year", "Date", "Mode"]
EVENT_ADDED = ["RoundNumber", "OfficialEventName", "Country", "Location"]

# KEY, payload and the added columns: the content of a collected session.
RESULT_COLUMNS = KEY + PAYLOAD + ADDED


def struct(fields) -> T.StructType:
    return T.StructType(list(fields))


RACING_SERIES = struct([
    T.StructField("series_id", T.LongType()),
    T.StructField("series_code", T.StringType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("lake_root", T.StringType()),
    T.StructField("default_modes", T.ArrayType(T.StringType())),
])

RACE_EVENTS = struct([
    T.StructField("event_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("official_event_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_format", T.StringType()),
])

RACE_SESSIONS = struct([
    T.StructField("session_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("mode_code", T.StringType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("session_ts", T.TimestampNTZType()),
])

UPSTREAM_RESULTS = struct(KEY_FIELDS + PAYLOAD_FIELDS)

DELIVERIES = struct([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("requested_modes", T.ArrayType(T.StringType())),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("declared_sessions", T.IntegerType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("landing_path", T.StringType()),
])

DELIVERED_RESULTS = struct(
    [T.StructField("delivery_id", T.LongType()), T.StructField("written_at", T.TimestampType())]
    + KEY_FIELDS + PAYLOAD_FIELDS + ADDED_FIELDS
)

LAKE_RESULTS = struct(
    KEY_FIELDS + PAYLOAD_FIELDS + ADDED_FIELDS
    + [T.StructField("source_file", T.StringType()), T.StructField("published_at", T.TimestampType())]
)

TEAMS = struct([
    T.StructField("team_id", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("base_country", T.StringType()),
    T.StructField("team_color", T.StringType()),
])

SESSION_TYPES = struct([
    T.StructField("mode_code", T.StringType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("is_competitive", T.BooleanType()),
    T.StructField("awards_points", T.BooleanType()),
])

LAKE_FILES = struct([
    T.StructField("file_path", T.StringType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

PUBLISH_RUNS = struct([
    T.StructField("run_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

PUBLISH_LOG = struct([
    T.StructField("run_id", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    *KEY_FIELDS,
    T.StructField("event", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCORING_TABLES = struct([
    T.StructField("series_id", T.LongType()),
    T.StructField("mode_code", T.StringType()),
    T.StructField("place", T.IntegerType()),
    T.StructField("points", T.DoubleType()),
])

TABLES = {
    "lake_files": LAKE_FILES,
    "publish_runs": PUBLISH_RUNS,
    "publish_log": PUBLISH_LOG,
    "scoring_tables": SCORING_TABLES,
    "racing_series": RACING_SERIES,
    "race_events": RACE_EVENTS,
    "race_sessions": RACE_SESSIONS,
    "upstream_results": UPSTREAM_RESULTS,
    "deliveries": DELIVERIES,
    "delivered_results": DELIVERED_RESULTS,
    "lake_results": LAKE_RESULTS,
    "teams": TEAMS,
    "session_types": SESSION_TYPES,
}

# Provenance kept beside every staged and published session: which delivery
# (or collection run) the copy came from and when it was fetched. Copies are
# ordered by (fetched_at, delivery_id); a lower version never replaces a higher.
VERSION_FIELDS = [
    T.StructField("delivery_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
]
VERSION = [f.name for f in VERSION_FIELDS]
# Copies compare by fetch time first, then delivery id.
VERSION_ORDER = ["fetched_at", "delivery_id"]

# Stored layout of staging areas and lakes: content, version, file name.
STORED = struct(
    KEY_FIELDS + PAYLOAD_FIELDS + ADDED_FIELDS + VERSION_FIELDS
    + [T.StructField("source_file", T.StringType()), T.StructField("published_at", T.TimestampType())]
)
