"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            first = s.dropna().head(1).tolist()
            if first and isinstance(first[0], datetime.date):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            else:
                out[c] = s.map(_plain)
    return out


def _plain(v):
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def _sort_text(v) -> str:
    if _missing(v):
        return ""
    if isinstance(v, float) and v == int(v):
        return str(int(v))
    if isinstance(v, float):
        return repr(round(v, 6))
    return str(v)


def _missing(v) -> bool:
    if isinstance(v, (tuple, list)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _equal(a, b, tol: float) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, keys=None, tol: float = 1e-9) -> int:
    """Assert the Spark result equals the DuckDB one, as multisets of rows."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duckdb_frame(data_dir, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    cols = list(keys) if keys else list(got.columns)
    def sort(df):
        key = df[cols].apply(lambda col: col.map(_sort_text))
        order = key.apply(lambda r: "\x00".join(r), axis=1).argsort(kind="stable")
        return df.iloc[order.values].reset_index(drop=True)
    g, w = sort(got), sort(want)
    bad = []
    for i in range(len(g)):
        for c in g.columns:
            if not _equal(_py(g.at[i, c]), _py(w.at[i, c]), tol):
                bad.append((i, c, g.at[i, c], w.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, got, expected): {bad}"
    return len(g)


def _py(v):
    if hasattr(v, "item") and not isinstance(v, (tuple, list)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v
