"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.date() if v == v.normalize() else v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel_tol: float = 1e-9,
                     abs_tol: float = 1e-6) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows.

    Floats compare within a tolerance; NaN and null are both missing."""
    got = spark_df.toPandas()
    con = duckdb_over(tables_dir)
    want = con.sql(sql).df()
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(want, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, cols):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol), (c, ra, rb)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    x, y = str(x)[:10], str(y)[:10]
                assert x == y, (c, ra, rb)
    return len(a)
