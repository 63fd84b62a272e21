"""Typed views of raw result values.

Durations arrive as BIGINT nanoseconds and finishing places as whole-number
doubles. These expressions give them their declared types; a value that does
not fit is an error, never a silent null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nanos_to_interval(name: str) -> Column:
    """BIGINT nanoseconds as INTERVAL DAY TO SECOND, truncated toward zero to microseconds.

    ``div`` truncates toward zero; multiplying the one-microsecond interval is
    exact and raises on overflow.
    """
    return F.expr(f"INTERVAL '0.000001' SECOND * (`{name}` div 1000)")


def whole_to_int(name: str) -> Column:
    """A whole-number DOUBLE as INT; null stays null, a fraction or an overflow is an error."""
    x = F.col(name)
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(x == F.floor(x), x.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), x.cast("string"))).cast("int"))
    )
