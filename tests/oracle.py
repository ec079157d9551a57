"""Comparing a Spark result with the DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ["txn_feed", "txn_feed_prev", "gift_feed", "ship_feed", "taxonomy", "order_export"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def diff(spark_result: list[tuple], duck_result: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description of the difference."""
    if spark_result == duck_result:
        return ""
    from collections import Counter

    a, b = Counter(spark_result), Counter(duck_result)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {len(spark_result)} rows, duckdb {len(duck_result)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
