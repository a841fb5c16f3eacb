"""Compare a Spark result with reference SQL run on DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

EXTRACTS = ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "shop_returns"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def diff(spark_rows, sql_rows, limit=5):
    """Human-readable difference of two sorted row lists, '' when equal."""
    if spark_rows == sql_rows:
        return ""
    a, b = set(spark_rows), set(sql_rows)
    only_a, only_b = sorted(a - b, key=repr)[:limit], sorted(b - a, key=repr)[:limit]
    return (f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
