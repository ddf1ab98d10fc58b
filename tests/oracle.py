"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["programas", "inscritos", "datos_modelo", "notas_sentimiento"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(x) for x in r) for r in rows]


def assert_matches_sql(df, sql: str, data_dir: str, check_columns: bool = True):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    sc, dc = Counter(s_rows), Counter(d_rows)
    only_spark = list((sc - dc).elements())[:5]
    only_duck = list((dc - sc).elements())[:5]
    assert sc == dc, f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_spark}; sql only {only_duck}"
