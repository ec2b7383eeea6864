"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""
from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("store_polls", "store_polls_autumn", "store_zones", "store_hours")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, con, sql: str, ignore: tuple[str, ...] = ()) -> tuple[int, int, list]:
    """(spark rows, oracle rows, first differing pairs) comparing as multisets."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    cols = [c for c in got.columns if c not in ignore]
    missing = [c for c in cols if c not in exp.columns]
    if missing:
        return len(got), len(exp), [("missing columns", missing)]
    a, b = normalized_rows(got, cols), normalized_rows(exp, cols)
    bad = []
    if a != b:
        sa, sb = set(a), set(b)
        bad = [("spark only", r) for r in a if r not in sb][:5] + [("oracle only", r) for r in b if r not in sa][:5]
        if not bad:
            bad = [("multiplicity differs", len(a), len(b))]
    return len(a), len(b), bad
