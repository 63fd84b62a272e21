"""Names of staged session files and their places in the lake.

A session's flat file name comes from its requested key, not from the session
date: (2021, 3, 'R') is ``2021_03_R.parquet``. The lake path of a staged file
is its last path segment placed under ``<lake_root>/Files/Results/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder under a series' lake root that holds published result files.
RESULTS_FOLDER = "/Files/Results/"
# Flat session file names: <season>_<round>_<mode code>.parquet.
FILE_NAME_PATTERN = r"^([0-9]+)_([0-9]+)_([A-Za-z0-9]+)\.parquet$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_file_name(season="season", round_no="round_no", mode_code="mode_code") -> Column:
    """``<season>_<round as two digits>_<mode>.parquet``; null when any key part is null.

    A null key must never produce a name (it would print as the text 'null').
    """
    s, r, m = _col(season), _col(round_no), _col(mode_code)
    two_digits = F.when(r.between(0, 9), F.concat(F.lit("0"), r.cast("string"))).otherwise(r.cast("string"))
    return F.concat(s.cast("string"), F.lit("_"), two_digits, F.lit("_"), m, F.lit(".parquet"))


def lake_target_path(lake_root, path) -> Column:
    """Last '/'-separated segment of ``path`` placed under ``<lake_root>/Files/Results/``."""
    return F.concat(_col(lake_root), F.lit(RESULTS_FOLDER), F.substring_index(_col(path), "/", -1))


def parse_file_name(name) -> tuple[Column, Column, Column]:
    """(season, round, mode) parsed from a flat session file name, all null for other names."""
    n = _col(name)
    ok = n.rlike(FILE_NAME_PATTERN)
    season = F.when(ok, F.regexp_extract(n, FILE_NAME_PATTERN, 1).try_cast("int"))
    round_no = F.when(ok, F.regexp_extract(n, FILE_NAME_PATTERN, 2).try_cast("int"))
    mode = F.when(ok, F.regexp_extract(n, FILE_NAME_PATTERN, 3))
    return season, round_no, mode
