"""Compare a Spark job with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["price_prints", "instruments", "market_history", "series_catalog", "releases", "stat_cube",
          "indicator_docs", "recession_intervals"]


def run_sql(folder: Path, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return str(a) == str(b)


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _as_dict_cells(rows):
    fixed = []
    for r in rows:
        fixed.append(tuple(dict(v) if isinstance(v, list) and v and isinstance(v[0], tuple) else v for v in r))
    return fixed


def assert_same(spark_df, sql_pdf: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> int:
    """Same columns, same key set and values equal within ``tol`` (relative). Returns the row count."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(sql_pdf.columns) == cols, (list(sql_pdf.columns), cols)
    g = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(got, cols)}
    e = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(sql_pdf, cols)}
    assert len(g) == len(got), "duplicate keys in Spark output"
    assert len(e) == len(sql_pdf), "duplicate keys in SQL output"
    missing, extra = e.keys() - g.keys(), g.keys() - e.keys()
    assert not missing and not extra, (f"missing {list(missing)[:5]}", f"extra {list(extra)[:5]}")
    bad = [(k, g[k], e[k]) for k in e if not _close(list(g[k]), list(e[k]), tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(e)
