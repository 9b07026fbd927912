"""Helpers comparing a Spark result with DuckDB reference SQL over the same files."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = out[c].map(lambda v: None if v is None else float(v)).astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object and out[c].map(lambda v: hasattr(v, "isoformat")).any():
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype("float64")
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("object")
    cols = list(out.columns)
    return out.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame, atol: float = 0.0) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    pd.testing.assert_frame_equal(
        _normalise(got), _normalise(expected), check_dtype=False, check_exact=False, atol=atol, rtol=0
    )
