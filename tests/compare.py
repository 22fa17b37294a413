"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object or str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype(str).replace({"None": "nan", "NaT": "nan", "<NA>": "nan"})
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same rows (any order), floats equal to `rel`."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = _norm(actual), _norm(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.to_numpy(float), y.to_numpy(float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.abs(xv - yv) <= rel * np.maximum(1.0, np.abs(yv))
            bad = ~(both_nan | close)
            assert not bad.any(), f"{c}: {xv[bad][:5]} vs {yv[bad][:5]}"
        else:
            xs, ys = x.astype(str).to_numpy(), y.astype(str).to_numpy()
            bad = xs != ys
            assert not bad.any(), f"{c}: {xs[bad][:5]} vs {ys[bad][:5]}"
