"""Order-insensitive fingerprints of row multisets.

Comparing two copies of a session row by row would shuffle every row of both.
Instead each row gets two 64-bit hashes over its columns, with a null marker
per column (xxhash64 alone skips nulls, which would make ('a', null) and
(null, 'a') alike). A multiset is summarised by its row count and the sums of
both hashes as decimal(38,0), which cannot overflow. Two multisets with equal
fingerprints differ only with probability about 2^-128. All of this is map-side
partial aggregation: only one small row per group and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SALT = "pitwall-fingerprint"


def _marked(columns: Sequence[str]) -> list[Column]:
    out = []
    for c in columns:
        out.append(F.col(c))
        out.append(F.col(c).isNull())
    return out


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a row over ``columns``, nulls told apart by position."""
    return F.xxhash64(*_marked(columns))


def row_hash2(columns: Sequence[str]) -> Column:
    """A second, independent 64-bit row hash (salted)."""
    return F.xxhash64(F.lit(_SALT), *_marked(columns))


def multiset_aggs(columns: Sequence[str], prefix: str = "") -> list[Column]:
    """Aggregates (n, h1, h2) that fingerprint the multiset of rows over ``columns``."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.sum(row_hash(columns).cast("decimal(38,0)")).alias(f"{prefix}h1"),
        F.sum(row_hash2(columns).cast("decimal(38,0)")).alias(f"{prefix}h2"),
    ]


def same_multiset(left: str, right: str) -> Column:
    """True when two fingerprints (column prefixes) describe the same multiset; absent equals empty."""
    def part(p, name):
        return F.coalesce(F.col(f"{p}{name}"), F.lit(0))
    return (
        (part(left, "n") == part(right, "n"))
        & (part(left, "h1") == part(right, "h1"))
        & (part(left, "h2") == part(right, "h2"))
    )
