"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

LANDED_TABLES = (
    "run_records", "sleep_docs", "health_docs", "hydration_docs", "weight_docs", "hr_zone_docs",
    "strength_docs", "plan_docs", "race_prediction_docs", "profile_updates", "soreness_entries", "activity_catalog",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def normalize(value, places: int = 6):
    """A comparable, hashable form of a value: floats rounded, structures made tuples."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        return round(f, places) + 0.0
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, normalize(v, places)) for k, v in sorted(value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict(recursive=True), places)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    return value


def rows_of_spark(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def diff(spark_rows: list[dict], ref_rows: list[dict], columns: list[str], places: int = 6) -> list[str]:
    """Differences between two row multisets over ``columns`` (empty when equal)."""
    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(normalize(r.get(c), places) for c in columns)
            out[k] = out.get(k, 0) + 1
        return out

    a, b = keyed(spark_rows), keyed(ref_rows)
    problems = []
    only_spark = [k for k in a if a[k] != b.get(k, 0)]
    only_ref = [k for k in b if b[k] != a.get(k, 0)]
    for k in sorted(only_spark, key=repr)[:5]:
        problems.append(f"spark x{a[k]} ref x{b.get(k, 0)}: {dict(zip(columns, k))}")
    for k in sorted(only_ref, key=repr)[:5]:
        problems.append(f"ref x{b[k]} spark x{a.get(k, 0)}: {dict(zip(columns, k))}")
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row counts: spark {len(spark_rows)} ref {len(ref_rows)}")
    return problems
