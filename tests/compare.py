"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb

TABLES = ("ga_events", "session_extracts", "experiment_configs", "effect_plans")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, oracle_rows, digits: int = 6, show: int = 5) -> str:
    a, b = multiset(spark_rows, digits), multiset(oracle_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"rows spark={sum(a.values())} oracle={sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in oracle: {only_b}"
    )


def compare(df, sql: str, data_dir: str, digits: int = 6) -> str:
    cols, oracle = duckdb_rows(sql, data_dir)
    spark_rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return diff(spark_rows, oracle, digits)
