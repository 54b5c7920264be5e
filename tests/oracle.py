"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["packets", "frames", "capture_files", "packet_lines", "limit_rules", "stat_archive"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Multiset equality of rows, with a relative tolerance on doubles."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert set(expected.columns) >= set(columns), (expected.columns, columns)
    got, exp = _normalise(got, columns), _normalise(expected, columns)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs expected {len(exp)}"
    key = [c for c in columns if not pd.api.types.is_float_dtype(got[c])]
    got = got.sort_values(key, na_position="first", kind="stable").reset_index(drop=True)
    exp = exp.sort_values(key, na_position="first", kind="stable").reset_index(drop=True)
    for c in columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            ga, ea = g.astype(float).to_numpy(), e.astype(float).to_numpy()
            both_nan = np.isnan(ga) & np.isnan(ea)
            close = np.isclose(ga, ea, rtol=float_tol, atol=0.0)
            assert (both_nan | close).all(), f"column {c} differs"
        else:
            same = (g.isna() & e.isna()) | (g.astype(object) == e.astype(object))
            if not same.all():
                bad = (~same).to_numpy().nonzero()[0][:5]
                raise AssertionError(f"column {c} differs at rows {bad}:\n"
                                     f"{got.iloc[bad]}\nvs\n{exp.iloc[bad]}")
