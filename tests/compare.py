"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, base_dir: str, tables: list[str] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[:-8] for f in os.listdir(base_dir) if f.endswith(".parquet")]
    for name in names:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _rows(df: pd.DataFrame, cols: list[str]):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return pd.Timestamp(a) == pd.Timestamp(b) if hasattr(a, "year") else a == b


def assert_same(spark_df, sql: str, base_dir: str, order_cols: list[str] | None = None,
                rel: float = 1e-6, abs_tol: float = 1e-6, tables: list[str] | None = None) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows (floats approximately)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, base_dir, tables)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    keys = order_cols or cols
    g = sorted(_rows(got, cols), key=lambda r: _key(tuple(r[cols.index(k)] for k in keys)))
    w = sorted(_rows(want, cols), key=lambda r: _key(tuple(r[cols.index(k)] for k in keys)))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)), f"\n got {a}\nwant {b}"
    return len(g)
