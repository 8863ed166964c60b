"""Order-insensitive comparison of result tables, with rounding of doubles."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), digits)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo else v).isoformat()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):  # some readers return dates as timestamps at midnight
        return datetime.datetime.combine(v, datetime.time()).isoformat()
    return v


def rows(df: pd.DataFrame, digits: int = 6) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def differences(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    if list(got.columns) != list(expected.columns):
        return f"columns {list(got.columns)} != {list(expected.columns)}"
    a, b = rows(got, digits), rows(expected, digits)
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    return f"{len(bad)} rows differ, e.g. {bad[:2]}" if bad else None


def duckdb_views(con, tables_dir: str) -> None:
    for t in ("text_files", "label_lines", "point_lines", "point_vectors", "reference_centers"):
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    con.execute("SET TimeZone='UTC'")
