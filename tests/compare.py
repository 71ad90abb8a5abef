"""Compare a Spark result with a reference result, as multisets of rows.

Non-floating columns are compared exactly; floating columns with a relative
tolerance, after both sides are sorted on every non-floating column.
"""

from __future__ import annotations

import math

import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype("string")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return out


def frame_differences(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    float_columns: list[str] | None = None,
    rel: float = 1e-9,
    abs_: float = 1e-9,
) -> list[str]:
    """Human-readable differences; empty when the results agree.

    ``float_columns`` names the approximate columns; by default every column
    that pandas holds as floating point (which includes integer columns with
    nulls, so pass the list when such columns exist).
    """
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
        return problems
    a, e = _normalise(actual), _normalise(expected)
    if float_columns is None:
        floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    else:
        floats = list(float_columns)
    for c in a.columns:
        if c not in floats and (pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])):
            a[c] = a[c].astype("Float64").round(0).astype("Int64").astype("string")
            e[c] = e[c].astype("Float64").round(0).astype("Int64").astype("string")
    keys = [c for c in a.columns if c not in floats]
    if keys:
        a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        left, right = a[c].astype("string"), e[c].astype("string")
        bad = ~((left == right).fillna(False) | (left.isna() & right.isna()))
        if bad.any():
            i = int(bad.idxmax())
            problems.append(f"column {c} differs at row {i}: {a.iloc[i].to_dict()} vs {e.iloc[i].to_dict()}")
            return problems
    for c in floats:
        x, y = a[c].astype("float64"), e[c].astype("float64")
        both_null = x.isna() & y.isna()
        close = (x - y).abs() <= (abs_ + rel * y.abs())
        bad = ~(both_null | close.fillna(False))
        if bad.any():
            i = int(bad.idxmax())
            problems.append(f"column {c} differs at row {i}: {x[i]!r} vs {y[i]!r} ({int(bad.sum())} rows)")
    return problems
