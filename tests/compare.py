"""Multiset comparison of a Spark result with a DuckDB reference query."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["invoice_lines", "next_day_lines", "landed_files"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(r):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def rows(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=_sort_key)


def _same(g, w) -> bool:
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    got = rows(spark_df.collect())
    want = rows(duck(tables_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
