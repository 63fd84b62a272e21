"""Order-insensitive comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["racing_series", "race_events", "race_sessions", "upstream_results", "deliveries",
          "delivered_results", "lake_results", "teams", "session_types",
          "lake_files", "publish_runs", "publish_log", "scoring_tables"]

DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz", "TIMESTAMP WITH TIME ZONE": "timestamp", "INTERVAL": "interval day to second",
    "BIGINT[]": "array<bigint>", "VARCHAR[]": "array<string>", "DATE": "date", "HUGEINT": "bigint",
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (pd.Timedelta, np.timedelta64)):
        return pd.Timedelta(v).to_pytimedelta()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a Spark result and the SQL's result (empty list when they agree)."""
    problems = []
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [str(t) for t in rel.types]
    spark_cols = spark_df.columns
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: spark={spark_cols} sql={duck_cols}")
        return problems
    for f, dtype in zip(spark_df.schema.fields, duck_types):
        want = DUCK_TO_SPARK.get(dtype, dtype.lower())
        if f.dataType.simpleString() != want:
            problems.append(f"type of {f.name}: spark={f.dataType.simpleString()} sql={dtype}")
    got = Counter(tuple(_norm(v) for v in row) for row in spark_df.collect())
    exp = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    if got != exp:
        missing = list((exp - got).elements())[:3]
        extra = list((got - exp).elements())[:3]
        problems.append(f"rows differ: spark={sum(got.values())} sql={sum(exp.values())} "
                        f"missing={missing} extra={extra}")
    return problems
