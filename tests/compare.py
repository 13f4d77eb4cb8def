"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("sales_train", "calendar_days", "sell_prices", "sales_feed", "sales_wide")


def duck(directory: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v + 1e-9, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_rows, duck_rows, limit: int = 5):
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def assert_same(df, directory: str, sql: str):
    cols, expected = duck(directory, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df)
    only_spark, only_duck = diff(got, expected)
    assert not only_spark and not only_duck, (
        f"{len(got)} vs {len(expected)} rows; only in spark: {only_spark}; only in duckdb: {only_duck}")
