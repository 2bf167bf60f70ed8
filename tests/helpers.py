"""Comparison helpers for tests."""

from __future__ import annotations

import math

import pandas as pd


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is pd.NaT or b is pd.NaT:
        return a is b
    if a is None or (isinstance(a, float) and math.isnan(a) and not isinstance(b, float)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        if b is None:
            return False
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_by_key(df: pd.DataFrame, key: list[str]) -> dict:
    out = {}
    for rec in df.to_dict("records"):
        rec = {k: _norm(v) for k, v in rec.items()}
        k = tuple(rec[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = rec
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], columns: list[str] | None = None):
    a = rows_by_key(actual, key)
    e = rows_by_key(expected, key)
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing, f"{len(missing)} rows missing, e.g. {sorted(missing, key=str)[:3]}"
    assert not extra, f"{len(extra)} rows extra, e.g. {sorted(extra, key=str)[:3]}"
    cols = columns or [c for c in expected.columns if c in actual.columns]
    bad = []
    for k, row in e.items():
        for c in cols:
            if not same_value(row[c], a[k][c]):
                bad.append((k, c, row[c], a[k][c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"


def to_pandas(df) -> pd.DataFrame:
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            s = pdf[c]
            pdf[c] = s.dt.tz_localize("UTC") if s.dt.tz is None else s.dt.tz_convert("UTC")
    return pdf
