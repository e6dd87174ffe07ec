"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["uploads", "sheet_rows", "stock_counts", "product_master"]


def normalise(value):
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.10g}")
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    return value


def spark_rows(df) -> Counter:
    return Counter(normalise(r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return Counter(normalise(r) for r in rel.fetchall())


def assert_same(spark_df, sql: str, tables_dir: str):
    cols = spark_df.columns
    got = spark_rows(spark_df)
    want = duckdb_rows(sql, tables_dir, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
