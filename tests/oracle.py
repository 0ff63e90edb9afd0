"""Compare a Spark result with the same answer computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return normalize(float(value), digits)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df, digits: int = 6):
    return sorted((normalize(tuple(r), digits) for r in df.collect()), key=sort_key)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((normalize(tuple(r), digits) for r in con.execute(sql).fetchall()), key=sort_key)


def assert_matches_sql(df, sql: str, tables_dir: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(duck(tables_dir), sql, digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for a, b in zip(got, want):
        assert a == b, f"Spark row {a!r} differs from DuckDB row {b!r}"
