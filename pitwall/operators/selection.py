"""Which sessions a job asks for: seasons, session types and the candidate key grid.

A collection request is a set of seasons and an ordered list of session type
codes ("modes"). The candidate grid is every series x season x round 1..49 x
mode, with each mode's 0-based position in the request, because the visiting
order (round, then mode position) decides where a season stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEASONS = (2021, 2022, 2023)
DEFAULT_MODES = ("R", "S")
MAX_ROUNDS = 49
STOP_MODE = "R"


def _first_occurrences(values: Iterable) -> list:
    seen, out = set(), []
    for v in values:
        if v not in seen:
            seen.add(v)
            out.append(v)
    return out


def resolve_seasons(seasons: Sequence[int] | None = None, start: int | None = None,
                    stop: int | None = None) -> list[int]:
    """Seasons from a list or an inclusive range; the default is 2021 to 2023.

    A reversed range selects nothing, half a range is an error and repeated
    seasons count once.
    """
    if seasons is not None:
        if start is not None or stop is not None:
            raise ValueError("give either a season list or a range, not both")
        return _first_occurrences(int(s) for s in seasons)
    if (start is None) != (stop is None):
        raise ValueError("a season range needs both start and stop")
    if start is None:
        return list(DEFAULT_SEASONS)
    return list(range(int(start), int(stop) + 1))


def resolve_modes(modes: Sequence[str] | None = None) -> list[str]:
    """Session type codes in visiting order; None means R then S. Codes are not validated."""
    return _first_occurrences(DEFAULT_MODES if modes is None else modes)


def current_season(as_of: dt.date | dt.datetime | None = None) -> int:
    """The season of the clock's year, worked out anew on every call."""
    return (as_of or dt.datetime.now()).year


def select_seasons(df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Rows of the given seasons; a literal IN filter, so it reaches the Parquet scan."""
    return df.where(F.col("season").isin(list(seasons)))


def select_modes(df: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Rows whose mode_code is one of the codes, compared exactly (case-sensitive)."""
    return df.where(F.col("mode_code").isin(list(modes)))


def select_current_season(df: DataFrame, as_of: dt.date | dt.datetime | None = None) -> DataFrame:
    """Rows of the current season; the season decides, not the session date."""
    return df.where(F.col("season") == F.lit(current_season(as_of)))


def _literal_array(values: Sequence, type_name: str) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{type_name}>")


def key_grid(series: DataFrame, seasons: Sequence[int], modes: Sequence[str] | Column | None = None,
             max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Candidate sessions: series x seasons x rounds 1..max_rounds x modes, with mode_pos.

    ``modes`` is a list shared by all series, or None to use each series'
    ``default_modes`` column (repeated codes count once, at their first
    position). Rows are generated with explode on each series row, so no join
    is needed and the grid is spread like the series table.
    """
    seasons = _first_occurrences(seasons)
    if modes is None:
        mode_array = F.array_distinct(F.col("default_modes"))
    elif isinstance(modes, Column):
        mode_array = F.array_distinct(modes)
    else:
        mode_array = _literal_array(_first_occurrences(modes), "string")
    season_array = _literal_array(seasons, "int")
    return (
        series.select("series_id", mode_array.alias("modes"), F.explode(season_array).alias("season"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(max_rounds))).alias("round_no"))
        .select("series_id", "season", "round_no", F.posexplode("modes").alias("mode_pos", "mode_code"))
        .select("series_id", "season", "round_no", F.col("mode_pos").cast("int"), "mode_code")
    )


# Reference SQL (DuckDB dialect) for the selectors with their default parameters.
SEASON_SELECT_SQL = "SELECT * FROM upstream_results WHERE season BETWEEN 2021 AND 2023"
CURRENT_SEASON_SELECT_SQL = "SELECT * FROM upstream_results WHERE season = year(DATE '2026-08-15')"
MODE_SELECT_SQL = "SELECT * FROM upstream_results WHERE mode_code IN ('R', 'S')"
