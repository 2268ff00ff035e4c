"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "logger_rows", "stations", "station_pairs", "radiation_feed", "rain_grid",
    "model_scores", "rnn_weights", "tree_importances",
)


def duck(root: str, sql: str):
    """(columns, rows) of a DuckDB statement over the tables under `root`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _rows(records, idx):
    return [tuple(_norm(rec[i]) for i in idx) for rec in records]


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None or (isinstance(a, float) and pd.isna(a)):
        return (a is None or (isinstance(a, float) and pd.isna(a))) and (b is None or (isinstance(b, float) and pd.isna(b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "asDict"):
        a = tuple(a)
    if hasattr(b, "values") and isinstance(b, dict):
        b = tuple(b.values())
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, root: str, sql: str, tol: float = 1e-9, sort_cols=None):
    cols = list(spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duck(root, sql)
    assert sorted(cols) == sorted(want_cols), (cols, want_cols)
    a = sorted(_rows(got, range(len(cols))), key=_key)
    b = sorted(_rows(want, [want_cols.index(c) for c in cols]), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]} (columns {cols})"
