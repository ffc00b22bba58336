"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["store_days", "outlets", "demand_forecasts", "landing_lines"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sortable(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        out.append(v)
    return _key(out)


def compare(spark_df, data_dir: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark DataFrame and the DuckDB SQL, as messages (empty: equal)."""
    s_cols = spark_df.columns
    d_cols, d_rows = duck_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        # align by name when the SQL lists the columns in another order
        if sorted(c.lower() for c in d_cols) != sorted(c.lower() for c in s_cols):
            return [f"columns differ: spark {s_cols} duckdb {d_cols}"]
        idx = [[c.lower() for c in d_cols].index(c.lower()) for c in s_cols]
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count: spark {len(s_rows)} duckdb {len(d_rows)}")
    s_sorted = sorted(s_rows, key=_sortable)
    d_sorted = sorted(d_rows, key=_sortable)
    for a, b in zip(s_sorted, d_sorted):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark  {a}\n  duckdb {b}")
            if len(problems) >= max_report:
                break
    return problems
