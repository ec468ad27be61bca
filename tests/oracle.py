"""Compare a Spark DataFrame with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("log_events", "log_lines", "log_files", "song_records", "song_files")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duck_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in spark_rows] == \
               [tuple(_norm(v) for v in r) for r in duck]
    else:
        a, b = normalized(spark_rows), normalized(duck)
        if a != b:
            only_spark = list((a - b).items())[:5]
            only_duck = list((b - a).items())[:5]
            raise AssertionError(f"{len(spark_rows)} vs {len(duck)} rows; spark-only "
                                 f"{only_spark}; duckdb-only {only_duck}")
