"""pitwall: a Spark engine that builds and maintains a data lake of motor-racing results.

It selects sessions by season, round and session type, ends each season at its
first race without results, adds session and event details to every result row,
stages each session as its own unit and publishes it to a lake, replacing the
session whole and keeping failed ones for the next run. Backfills are DataFrame
jobs; the current season refreshes through Structured Streaming.
"""

from pitwall.schemas import ADDED, KEY, PAYLOAD, RESULT_COLUMNS

__all__ = ["ADDED", "KEY", "PAYLOAD", "RESULT_COLUMNS"]
