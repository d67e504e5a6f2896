"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEED_TABLES = ("direct_spend", "ga_spend", "crm_outcomes")


def duck_connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (Decimal, int)):
        return (1, Decimal(v).normalize() if isinstance(v, Decimal) else Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, (dt.date, dt.datetime)):
        return (2, v.isoformat())
    return (3, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty when both results hold the same rows with the same columns."""
    (scols, srows), (dcols, drows) = spark_result, duck_result
    if list(scols) != list(dcols):
        return f"columns differ: {scols} vs {dcols}"
    a, b = normalized(srows), normalized(drows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in duckdb: {only_b}"
