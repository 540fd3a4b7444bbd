"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of a scale (sf0.001, sf0.01, sf0.1 or odd) below ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table of the folder."""
    con = duckdb.connect()
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) if isinstance(v, (int, bool)) else (2, str(v))
        for v in row
    )


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False, limit: int = 10):
    """Equal multisets of rows (or equal sequences), floats within a tolerance."""
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} sql {len(sql_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_sort_key)
    b = sql_rows if ordered else sorted(sql_rows, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]}"


def compare_with_sql(df, sql: str, tables_dir: str, ordered: bool = False):
    """Collect ``df`` and run ``sql`` in DuckDB; assert the same rows in the same columns."""
    columns = df.columns
    got = df.toPandas()
    want = duck(tables_dir).sql(sql).df()
    assert list(want.columns) == list(columns), f"columns differ: {list(want.columns)} vs {columns}"
    assert_same_rows(rows_of(got, columns), rows_of(want, columns), ordered=ordered)
