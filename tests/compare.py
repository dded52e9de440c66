"""Order-insensitive comparison of a Spark result with a DuckDB result.

Floating-point values may differ in their last bits between engines (sums
are added in different orders), so rows are matched after sorting on a
coarse key and floats are compared with a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("locations", "raw_weather", "weather_responses", "weather_messages")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def _coarse(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 3)
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), _coarse(v) if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff_rows(got, want, limit: int = 5) -> list[str]:
    got, want = normalized(got), normalized(want)
    if len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want)):
        return []
    problems = []
    if len(got) != len(want):
        problems.append(f"row count differs: spark={len(got)} sql={len(want)}")
    coarse_got = Counter(tuple(_coarse(v) for v in r) for r in got)
    coarse_want = Counter(tuple(_coarse(v) for v in r) for r in want)
    missing = list((coarse_want - coarse_got).elements())
    extra = list((coarse_got - coarse_want).elements())
    problems.append(f"{len(missing)} rows only in sql, e.g. {missing[:limit]}")
    problems.append(f"{len(extra)} rows only in spark, e.g. {extra[:limit]}")
    return problems


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty if equal)."""
    names, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns differ: spark={spark_df.columns} sql={names}")
    return problems + diff_rows(spark_rows(spark_df), expected, limit)
