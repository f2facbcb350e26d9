"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "demand_weeks", "sku_master", "lead_cycles", "shipments", "inspections", "lead_times",
    "freight_moves", "lanes", "sku_profile", "basket_lines",
)


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches(spark_df, sf_dir, sql, key, tol=1e-9, columns=None):
    got = spark_df.toPandas()
    want = duck(sf_dir, sql)
    cols = columns or list(got.columns)
    assert list(got.columns) == list(spark_df.columns)
    assert set(cols) <= set(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    w = {tuple(_norm(r[k]) for k in key): r for r in want.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in Spark result"
    assert g.keys() == w.keys()
    bad = []
    for k in g:
        for c in cols:
            a, b = _norm(g[k][c]), _norm(w[k][c])
            if isinstance(a, tuple) or isinstance(b, tuple):
                ok = a == b
            else:
                ok = _close(a, b, tol)
            if not ok:
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
