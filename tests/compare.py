"""Order-insensitive comparison of query results (multisets of rows)."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0  # -0.0 and 0.0 are the same reading
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v)
                          for v in rec))
    def key(r):
        return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)

    return sorted(rows, key=key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    """Both frames hold the same rows, as multisets, within a relative float tolerance."""
    columns = columns or list(expected.columns)
    a, e = normalise(actual, columns), normalise(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        for x, y in zip(ra, re):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"row {i}: {ra} != {re}"
            else:
                assert x == y, f"row {i}: {ra} != {re}"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(con, sql: str):
    return con.sql(sql).to_arrow_table().to_pandas()
