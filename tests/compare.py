"""Compare a Spark result with DuckDB's answer to the same question over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value, digits: int = 9):
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, float):
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def assert_same_rows(df: DataFrame, sql: str, data_dir: str, digits: int = 9) -> int:
    """Spark rows and DuckDB rows are equal as multisets (columns matched by name)."""
    names, expected = duck_rows(sql, data_dir)
    assert sorted(names) == sorted(df.columns), (names, df.columns)
    got = [normalize(tuple(r[n] for n in names), digits) for r in df.collect()]
    want = [normalize(r, digits) for r in expected]
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:3]
    extra = list((cg - cw).elements())[:3]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
    return len(got)
