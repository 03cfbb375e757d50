"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "braise" / "plans" / "sql"
RAW = ["weather_hist", "weather_recent", "tree_measures", "plot_sites", "town_centres", "fire_alerts"]


def duckdb_rows(root: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    rel = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, tol=1e-9):
    assert list(spark_cols) == list(duck_cols)
    assert len(spark_rows) == len(duck_rows)
    left = sorted((tuple(r) for r in spark_rows), key=_key)
    right = sorted(duck_rows, key=_key)
    for a, b in zip(left, right):
        assert all(_same(x, y, tol) for x, y in zip(a, b)), (a, b)
