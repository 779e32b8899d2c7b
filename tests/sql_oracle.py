"""Compare a Spark job's result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["topic_records", "offset_commits", "landed_lines", "legacy_rows", "change_log",
          "data_files", "catalog_tables", "table_specs"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day, v.hour, v.minute, v.second, v.microsecond)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def compare(df, folder: str, sql: str) -> None:
    """Assert the job's rows equal the SQL's rows as multisets, column by name."""
    spark_cols = df.columns
    rows = [tuple(_norm(r[c]) for c in spark_cols) for r in df.collect()]
    cols, expected = duck_rows(folder, sql)
    assert sorted(cols) == sorted(spark_cols), (cols, spark_cols)
    index = [cols.index(c) for c in spark_cols]
    want = [tuple(_norm(r[i]) for i in index) for r in expected]
    assert_same_rows(rows, want)


def _coarse(row):
    return repr(tuple(float(f"{v:.4g}") if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal as multisets; floats compared with a small tolerance."""
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    exact_g, exact_w = Counter(got), Counter(want)
    if exact_g == exact_w:
        return
    g_sorted, w_sorted = sorted(got, key=_coarse), sorted(want, key=_coarse)
    for g, w in zip(g_sorted, w_sorted):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), (g, w)
