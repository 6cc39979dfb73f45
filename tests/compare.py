"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

SOURCE_TABLES = ["season_stats", "season_lines", "leagues"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), str(x) if not isinstance(x, (int, float)) else x) for x in row)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, folder: str, keys: list[str] | None = None,
            rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result; empty when equal."""
    problems = []
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(sql, folder)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    idx = [s_cols.index(k) for k in keys] if keys else list(range(len(s_cols)))
    by_key_s = sorted(s_rows, key=lambda r: _sort_key([r[i] for i in idx]))
    by_key_d = sorted(d_rows, key=lambda r: _sort_key([r[i] for i in idx]))
    shown = 0
    for a, b in zip(by_key_s, by_key_d):
        if not all(close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            bad = [(s_cols[i], x, y) for i, (x, y) in enumerate(zip(a, b)) if not close(x, y, rel, abs_tol)]
            problems.append(f"row {[a[i] for i in idx]}: {bad[:4]}")
            shown += 1
            if shown >= 5:
                break
    return problems
