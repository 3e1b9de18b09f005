"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("claimdetail", "claimchargedetail", "eobdetail", "facilitydetail")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    return value


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), rows_of(df.collect())


def assert_same(df, con, sql: str) -> None:
    got_cols, got = spark_rows(df)
    exp_cols, exp = sql_rows(con, sql)
    assert got_cols == exp_cols, (got_cols, exp_cols)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
