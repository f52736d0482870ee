"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_connection(staging_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(staging_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalized(rows, columns, places: int = 6):
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in rows)


def assert_same_rows(spark_df, con, sql: str, ignore=(), places: int = 6):
    columns = [c for c in spark_df.columns if c not in ignore]
    got = [r.asDict() for r in spark_df.select(*columns).collect()]
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, r)) for r in cur.fetchall()]
    a, b = normalized(got, columns, places), normalized(want, columns, places)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(want)} SQL rows; columns {columns}\n"
            f"only in spark: {only_spark}\nonly in SQL: {only_duck}")
