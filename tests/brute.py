"""A slow, obviously-correct model of the telemetry rules in plain Python.

Tests compare the Spark jobs with it on small tables: it parses payloads
with the standard ``json`` module, walks each topic partition in offset order
for the clock, and folds each window's readings one by one in arrival order.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pandas as pd

DEFAULT_KEY = "default-key"
FIELDS = ("temperature", "humidity", "heatIndex", "timestamp")
MINUTE_US = 60_000_000

_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_INFINITY = re.compile(r"^[+-]?Infinity$")


def _reject_constant(name):
    raise ValueError(name)


class _Float(str):
    """JSON number text that had a fraction or exponent."""


_decoder = json.JSONDecoder(
    parse_constant=_reject_constant,
    object_pairs_hook=dict,
    parse_float=_Float,
)


def parse_value(value):
    """(kind, object) where kind is 'null_value', 'not_object' or 'object'."""
    if value is None:
        return "null_value", None
    text = value.lstrip(" \t\n\r")
    try:
        obj, _ = _decoder.raw_decode(text)
    except (ValueError, RecursionError):
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "object", obj


def trim_controls(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def metric(v) -> float:
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, _Float):
        return float(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, str):
        t = trim_controls(v)
        if _DECIMAL.match(t):
            return float(t)
        if t == "NaN":
            return math.nan
        if _INFINITY.match(t):
            return -math.inf if t.startswith("-") else math.inf
        return 0.0
    return 0.0


def time_text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, (list, dict)):
        return ""
    if isinstance(v, _Float):
        number = float(v)
        if number == 0 or 1e-3 <= abs(number) < 1e7:
            return format(Decimal(repr(number)), "f")
        digits, exponent = format(Decimal(repr(number)), "E").split("E")
        digits = digits.rstrip("0") if "." in digits else digits + ".0"
        return f"{digits}0E{int(exponent)}" if digits.endswith(".") else f"{digits}E{int(exponent)}"
    if isinstance(v, int):
        return str(v)
    return v


def reading(value):
    """(valid, temperature, humidity, heat_index, reading_time, reason)."""
    kind, obj = parse_value(value)
    if kind != "object":
        return False, None, None, None, None, kind
    if not all(f in obj for f in FIELDS):
        return False, None, None, None, None, "missing_field"
    return (
        True,
        metric(obj["temperature"]),
        metric(obj["humidity"]),
        metric(obj["heatIndex"]),
        time_text(obj["timestamp"]),
        None,
    )


def micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def distinct_records(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(subset=["topic", "partition", "offset"]).reset_index(drop=True)


def clocks(recs: pd.DataFrame) -> dict:
    """(topic, partition, offset) -> clock in micros."""
    out = {}
    for (topic, part), g in recs.groupby(["topic", "partition"], dropna=False):
        best = None
        for off, ts in sorted(zip(g["offset"], g["timestamp"].map(micros))):
            best = ts if best is None else max(best, ts)
            out[(topic, part, off)] = best
    return out


def window_of(ts_us: int, minutes: int) -> tuple[int, int]:
    step = minutes * MINUTE_US
    start = ts_us - (ts_us % step)
    return start, start + step


def window_stats(raw: pd.DataFrame, sizes=(1, 2), grace_us: int = 0, drop_late: bool = True) -> pd.DataFrame:
    recs = distinct_records(raw)
    clock = clocks(recs)
    rows = []
    ordered = recs.sort_values(["partition", "offset", "topic"])
    state = {}
    for r in ordered.itertuples(index=False):
        valid, t, h, hi, rt, _ = reading(r.value)
        key = r.key if r.key is not None else DEFAULT_KEY
        ts = micros(r.timestamp)
        for n in sizes:
            start, end = window_of(ts, n)
            if drop_late and end + grace_us <= clock[(r.topic, r.partition, r.offset)]:
                continue
            s = state.setdefault(
                (key, n, start, end),
                {"count": 0, "sumTemperature": 0.0, "sumHumidity": 0.0, "sumHeatIndex": 0.0,
                 "startTime": None, "endTime": None, "records": 0},
            )
            s["records"] += 1
            if valid:
                if s["count"] == 0:
                    s["startTime"] = rt
                s["endTime"] = rt
                s["sumTemperature"] += t
                s["sumHumidity"] += h
                s["sumHeatIndex"] += hi
                s["count"] += 1
    for (key, n, start, end), s in state.items():
        c = s["count"]
        rows.append(
            {
                "key": key,
                "window_minutes": n,
                "window_start": pd.Timestamp(start * 1000, tz="UTC"),
                "window_end": pd.Timestamp(end * 1000, tz="UTC"),
                **{k: s[k] for k in ("count", "sumTemperature", "sumHumidity", "sumHeatIndex", "startTime", "endTime")},
                "avgTemperature": s["sumTemperature"] / c if c else 0.0,
                "avgHumidity": s["sumHumidity"] / c if c else 0.0,
                "avgHeatIndex": s["sumHeatIndex"] / c if c else 0.0,
                "records": s["records"],
            }
        )
    return pd.DataFrame(rows)


def lateness(raw: pd.DataFrame, sizes=(1, 2)) -> pd.DataFrame:
    recs = distinct_records(raw)
    clock = clocks(recs)
    rows = []
    for r in recs.itertuples(index=False):
        ts = micros(r.timestamp)
        c = clock[(r.topic, r.partition, r.offset)]
        for n in sizes:
            start, end = window_of(ts, n)
            rows.append((r.topic, r.partition, r.offset, n, start, end, c, end <= c))
    return pd.DataFrame(
        rows, columns=["topic", "partition", "offset", "window_minutes", "start_us", "end_us", "clock_us", "late"]
    )

