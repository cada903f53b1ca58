"""Compare a Spark result with the job's reference SQL run in DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from shelfcast.sources.tables import RAW_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same(spark_df, sql: str, folder: str) -> None:
    con = duck(folder)
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = rows_of(expected.fetchall())
    assert exp_cols == spark_df.columns, (exp_cols, spark_df.columns)
    got_rows = rows_of([tuple(r) for r in spark_df.collect()])
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert g == e, (g, e)
