"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["tx_train_file", "tx_test_file", "model_scores", "model_artifacts", "what_if_cases"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.CategoricalDtype):
            s = s.astype("object")
            out[c] = s
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
            out[c] = s.astype("object").where(s.notna(), None)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
        else:
            out[c] = s.astype("object").where(s.notna(), None)
            out[c] = out[c].map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
    return out


def _sort(df: pd.DataFrame, keys) -> pd.DataFrame:
    cols = list(keys or df.columns)
    tmp = df.copy()
    helpers = []
    for i, c in enumerate(cols):
        tmp[f"__n{i}"] = tmp[c].isna()
        if tmp[c].dtype == object:
            tmp[f"__v{i}"] = tmp[c].map(lambda v: "" if v is None else str(v))
        elif pd.api.types.is_datetime64_any_dtype(tmp[c]):
            tmp[f"__v{i}"] = tmp[c].map(lambda v: v.value if pd.notna(v) else 0)
        else:
            tmp[f"__v{i}"] = tmp[c].fillna(0)
        helpers += [f"__n{i}", f"__v{i}"]
    tmp = tmp.sort_values(helpers, kind="mergesort").reset_index(drop=True)
    return tmp[df.columns]


def assert_frames_match(spark_df, expected: pd.DataFrame, keys=None, rel=1e-9, abs_=1e-9, ordered=False):
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = _sort(got, keys), _sort(exp, keys)
    problems = []
    for c in got.columns:
        a, b = got[c], exp[c]
        if a.dtype == "float64" and b.dtype == "float64":
            both_nan = a.isna() & b.isna()
            close = np.isclose(a.fillna(0), b.fillna(0), rtol=rel, atol=abs_) & (a.isna() == b.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((a.isna() & b.isna()) | (a == b))
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            problems.append((c, int(bad.sum()), a.iloc[i], b.iloc[i]))
    assert not problems, problems
