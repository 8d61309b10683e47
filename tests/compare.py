"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["retail_lines", "card_messages", "trip_lines", "text_lines", "student_scores", "roster",
          "subjects", "employees", "dogs", "credit_scores", "credit_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(df: DataFrame, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Rows that differ between the Spark result and the SQL result (empty when equal).

    Rows are compared as multisets; doubles within a relative 1e-9, since
    sums depend on the order in which partitions are added.
    """
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    result = duck(folder).execute(sql)
    want_cols = [d[0] for d in result.description]
    if sorted(cols) != sorted(want_cols):
        return [f"columns differ: {cols} vs {want_cols}"]
    index = [want_cols.index(c) for c in cols]
    want = [tuple(row[i] for i in index) for row in result.fetchall()]
    g, w = _sorted(got), _sorted(want)
    if len(g) != len(w):
        return [f"row counts differ: {len(g)} vs {len(w)}"]
    bad = []
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad.append(f"{a} != {b}")
            if len(bad) >= limit:
                break
    return bad
