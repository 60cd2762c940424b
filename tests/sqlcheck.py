"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["books", "loans", "loans_v1", "loan_requests", "return_requests", "book_requests",
          "delete_requests", "edit_requests", "commands"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    return value


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def sql_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(folder)
    rel = con.sql(sql)
    return list(rel.columns), rows(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows(tuple(r) for r in df.collect())
