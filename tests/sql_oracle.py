"""Compares a DataFrame with the rows of reference SQL run by DuckDB over the tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["web_links", "web_nodes", "graph_dumps", "rank_runs", "run_commits", "rank_snapshots"]


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if isinstance(v, (datetime.datetime, datetime.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def _rows(df: pd.DataFrame, cols: list[str], digits: int) -> Counter:
    out = Counter()
    for rec in df[cols].astype(object).itertuples(index=False):
        out[tuple(_norm(x, digits) for x in rec)] += 1
    return out


def compare(spark_df, sql: str, tables_dir: str, digits: int = 8) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines."""
    got = spark_df.toPandas()
    want = duckdb_rows(sql, tables_dir)
    cols = list(got.columns)
    problems = []
    if sorted(cols) != sorted(want.columns):
        return [f"columns differ: spark {cols} sql {list(want.columns)}"]
    a, b = _rows(got, cols, digits), _rows(want, cols, digits)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        problems.append(f"rows differ: {sum(a.values())} vs {sum(b.values())}; spark-only {extra}; sql-only {missing}")
    return problems
