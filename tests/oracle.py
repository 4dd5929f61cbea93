"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "user_visit_action", "user_info", "city_info", "product_info", "category_info", "ads_log", "ad_impressions", "app_action",
    "task_condition",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if hasattr(v, "item") and not hasattr(v, "tolist") is False and getattr(v, "ndim", 1) == 0:
        return _norm(v.item())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, columns=None):
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = columns or list(got.columns)
    assert list(want.columns)[: len(cols)] == cols or set(cols) <= set(want.columns), (list(want.columns), cols)
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
