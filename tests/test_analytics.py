"""Device and fleet analytics, messages and models against pandas versions."""

import json
import math

import numpy as np
import pandas as pd
import pytest

import brute
from helpers import assert_frames_match, to_pandas
from sensorpane.plans import devices, landing, messages, models, readings, sketches, windows
from sensorpane.sources.records import read_raw

MIN = pd.Timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    raw = to_pandas(read_raw(spark, folder))
    recs = brute.distinct_records(raw)
    parsed = recs["value"].map(brute.reading)
    for i, c in enumerate(["valid", "temperature", "humidity", "heat_index", "reading_time", "reason"]):
        recs[c] = parsed.map(lambda x, i=i: x[i])
    recs["device"] = recs["key"].fillna("default-key")
    recs["valid"] = recs["valid"].astype(bool)
    return folder, raw, recs


def finite(s):
    return s.notna() & np.isfinite(s.astype(float))


def test_device_hourly_stats(spark, data):
    folder, _, recs = data
    r = recs.assign(hour_start=recs["timestamp"].dt.floor("h"))
    rows = []
    for (d, h), g in r.groupby(["device", "hour_start"]):
        row = {"device": d, "hour_start": h, "records": len(g), "valid": int(g["valid"].sum())}
        for m in ["temperature", "humidity", "heat_index"]:
            v = g.loc[g["valid"] & finite(g[m]), m].astype(float)
            row[f"{m}_min"] = v.min() if len(v) else None
            row[f"{m}_max"] = v.max() if len(v) else None
            row[f"{m}_mean"] = v.mean() if len(v) else None
        rows.append(row)
    assert_frames_match(to_pandas(devices.device_hourly_stats(spark, folder)), pd.DataFrame(rows), ["device", "hour_start"])


def test_fleet_minute_and_distinct_devices(spark, data):
    folder, _, recs = data
    r = recs.assign(window_start=recs["timestamp"].dt.floor("min"))
    rows, drows = [], []
    for w, g in r.groupby("window_start"):
        row = {"window_start": w, "records": len(g), "devices": g["device"].nunique(), "valid": int(g["valid"].sum())}
        for m in ["temperature", "humidity", "heat_index"]:
            v = g.loc[g["valid"] & finite(g[m]), m].astype(float)
            row[f"{m}_mean"] = v.mean() if len(v) else None
        rows.append(row)
        drows.append({"window_start": w, "devices": g["device"].nunique(),
                      "valid_devices": g.loc[g["valid"], "device"].nunique()})
    assert_frames_match(to_pandas(devices.fleet_minute_stats(spark, folder)), pd.DataFrame(rows), ["window_start"])
    exact = pd.DataFrame(drows)
    assert_frames_match(to_pandas(devices.distinct_devices_per_minute(spark, folder)), exact, ["window_start"])
    approx = to_pandas(sketches.approx_devices_per_minute(spark, folder)).merge(exact, on="window_start", how="outer")
    assert approx["devices_estimate"].notna().all() and approx["devices"].notna().all()
    assert ((approx["devices_estimate"] - approx["devices"]).abs() <= 0.1 * approx["devices"]).all()


def test_activity_coverage_sessions(spark, data):
    folder, _, recs = data
    act, cov, ses = [], [], []
    for d, g in recs.groupby("device"):
        n, v = len(g), int(g["valid"].sum())
        act.append({"device": d, "records": n, "valid": v, "invalid": n - v, "invalid_share": (n - v) / n,
                    "partitions": g[["topic", "partition"]].drop_duplicates().shape[0],
                    "first_seen": g["timestamp"].min(), "last_seen": g["timestamp"].max()})
        minutes = g["timestamp"].dt.floor("min")
        span = int((minutes.max() - minutes.min()) / MIN) + 1
        covered = minutes[g["valid"]].nunique()
        cov.append({"device": d, "span_minutes": span, "covered_minutes": covered, "coverage": covered / span})
        g = g.sort_values("timestamp")
        gap = g["timestamp"].diff() > pd.Timedelta(minutes=5)
        sid = gap.cumsum()
        for _, s in g.groupby(sid):
            ses.append({"device": d, "session_start": s["timestamp"].min(), "session_end": s["timestamp"].max(),
                        "records": len(s), "valid": int(s["valid"].sum())})
    assert_frames_match(to_pandas(devices.device_activity_summary(spark, folder)), pd.DataFrame(act), ["device"])
    assert_frames_match(to_pandas(devices.device_minute_coverage(spark, folder)), pd.DataFrame(cov), ["device"])
    assert_frames_match(to_pandas(devices.device_sessions(spark, folder)), pd.DataFrame(ses), ["device", "session_start"])


def test_sliding_windows(spark, data):
    folder, _, recs = data
    rows = {}
    for r in recs.itertuples(index=False):
        last = r.timestamp.floor("min")
        for j in range(5):
            s = last - j * MIN
            k = (r.device, s)
            e = rows.setdefault(k, {"device": r.device, "window_start": s, "window_end": s + 5 * MIN, "records": 0,
                                    "count": 0, "t": 0.0, "h": 0.0, "hi": 0.0})
            e["records"] += 1
            if r.valid:
                e["count"] += 1
                e["t"] += r.temperature
                e["h"] += r.humidity
                e["hi"] += r.heat_index
    exp = pd.DataFrame(rows.values())
    for src, dst in [("t", "avgTemperature"), ("h", "avgHumidity"), ("hi", "avgHeatIndex")]:
        exp[dst] = np.where(exp["count"] > 0, exp[src] / exp["count"].clip(lower=1), 0.0)
    actual = to_pandas(devices.sliding_window_stats(spark, folder))
    assert_frames_match(actual, exp, ["device", "window_start"],
                        ["window_end", "records", "count", "avgTemperature", "avgHumidity", "avgHeatIndex"])


def test_histogram_median_quantiles(spark, data):
    folder, _, recs = data
    v = recs[recs["valid"] & finite(recs["temperature"])].copy()
    v["temperature"] = v["temperature"].astype(float)
    v["bin_low"] = np.floor(v["temperature"]).astype("int64")
    hist = v.groupby("bin_low").agg(readings=("device", "size"), devices=("device", "nunique")).reset_index()
    assert_frames_match(to_pandas(devices.temperature_histogram(spark, folder)), hist, ["bin_low"])
    v["hour_start"] = v["timestamp"].dt.floor("h")
    med = v.groupby(["device", "hour_start"])["temperature"].agg(["size", "median"]).reset_index()
    med.columns = ["device", "hour_start", "readings", "median"]
    assert_frames_match(to_pandas(devices.hourly_temperature_median(spark, folder)), med, ["device", "hour_start"])
    q = to_pandas(sketches.approx_temperature_quantiles(spark, folder)).set_index("device")
    for d, g in v.groupby("device"):
        vals = np.sort(g["temperature"].to_numpy())
        n = len(vals)
        assert q.loc[d, "readings"] == n
        tol = max(1, math.ceil(0.01 * n))
        for col, p in [("p50", 0.5), ("p95", 0.95)]:
            target = math.ceil(p * n)
            lo = np.searchsorted(vals, q.loc[d, col], side="left") + 1
            hi = np.searchsorted(vals, q.loc[d, col], side="right")
            assert q.loc[d, col] in vals
            assert lo - tol <= target <= hi + tol, (d, col)


def test_heavy_devices_and_top_keys(spark, data):
    folder, _, recs = data
    counts = recs.groupby("device").size()
    n = counts.sum()
    got = to_pandas(sketches.approx_heavy_devices(spark, folder)).set_index("device")["records_estimate"]
    for d, c in counts.items():
        if c >= 0.02 * n:
            assert d in got.index
        if c < 0.005 * n:
            assert d not in got.index
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.005 * n


def test_clock_offsets(spark, data):
    folder, _, recs = data
    import re

    def millis(t):
        if t is None:
            return None
        for pat, fmt in [(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$", "%Y-%m-%dT%H:%M:%S.%fZ"),
                         (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "%Y-%m-%dT%H:%M:%SZ"),
                         (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S")]:
            if re.match(pat, t):
                try:
                    return int(pd.Timestamp(pd.to_datetime(t, format=fmt, utc=True)).value // 1_000_000)
                except ValueError:
                    return None
        if re.match(r"^\d+$", t) and len(t) < 19:
            return int(t)
        return None

    v = recs[recs["valid"]].copy()
    v["off"] = [None if millis(t) is None else millis(t) - int(ts.value // 1_000_000)
                for t, ts in zip(v["reading_time"], v["timestamp"])]
    rows = []
    for d, g in v.groupby("device"):
        ok = g["off"].dropna().astype("int64")
        if len(ok):
            rows.append({"device": d, "readable": len(ok), "unreadable": len(g) - len(ok),
                         "offset_ms_min": ok.min(), "offset_ms_max": ok.max(), "offset_ms_mean": ok.mean()})
    assert_frames_match(to_pandas(devices.device_clock_offsets(spark, folder)), pd.DataFrame(rows), ["device"])


def test_regression_matches_least_squares(spark, data):
    folder, _, recs = data
    v = recs[recs["valid"] & finite(recs["temperature"]) & finite(recs["humidity"]) & finite(recs["heat_index"])]
    x = np.column_stack([np.ones(len(v)), v["temperature"].astype(float), v["humidity"].astype(float)])
    y = v["heat_index"].astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = to_pandas(models.heat_index_regression(spark, folder)).iloc[0]
    assert got["n"] == len(v)
    assert np.allclose([got["intercept"], got["coef_temperature"], got["coef_humidity"]], beta, rtol=1e-6, atol=1e-6)
    assert math.isclose(got["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)
    per = to_pandas(models.device_heat_index_fit(spark, folder)).set_index("device")
    for d, g in v.groupby("device"):
        if len(g) < 10 or d not in per.index:
            continue
        xd = np.column_stack([np.ones(len(g)), g["temperature"].astype(float), g["humidity"].astype(float)])
        bd, *_ = np.linalg.lstsq(xd, g["heat_index"].astype(float).to_numpy(), rcond=None)
        assert np.allclose(per.loc[d, ["intercept", "coef_temperature", "coef_humidity"]].to_numpy(float), bd,
                           rtol=1e-5, atol=1e-5), d


def test_messages_and_trace(spark, data):
    folder, raw, _ = data
    stats = brute.window_stats(raw)
    msgs = to_pandas(messages.avg_topic_messages(spark, folder))
    assert len(msgs) == len(stats)
    fields = ["count", "sumTemperature", "sumHumidity", "sumHeatIndex", "startTime", "endTime",
              "avgTemperature", "avgHumidity", "avgHeatIndex"]
    for v in msgs["value"].head(500):
        obj = json.loads(v)
        assert list(obj) == fields
    trace = to_pandas(messages.result_trace_log(spark, folder))
    line = trace["line"].iloc[0]
    assert line.startswith("Processing -> key=") and line.endswith("m") and ", window=" in line


def test_upsert_equals_batch_over_both(spark, data, scratch_dir):
    import tempfile

    folder, _, _ = data
    upserted = to_pandas(landing.window_stats_upsert(spark, folder))
    both = tempfile.mkdtemp(dir=scratch_dir)
    union = read_raw(spark, folder).unionByName(
        landing.read_table(spark, f"{folder}/telemetry_increment.parquet"))
    union.write.parquet(f"{both}/telemetry_raw.parquet")
    batch = to_pandas(windows.window_stats_batch(spark, both))
    assert_frames_match(upserted, batch, ["key", "window_minutes", "window_start"])


def test_invalid_only_and_mismatches(spark, data):
    folder, raw, _ = data
    stats = brute.window_stats(raw)
    only = stats[stats["count"] == 0][["key", "window_minutes", "window_start", "records"]]
    assert_frames_match(to_pandas(windows.invalid_only_windows(spark, folder)), only,
                        ["key", "window_minutes", "window_start"])
    s = stats.copy()
    s["s2"] = s["window_start"].map(lambda t: t.floor("2min"))
    rows = []
    for (k, s2), g in s.groupby(["key", "s2"]):
        c2 = int(g.loc[g["window_minutes"] == 2, "count"].sum())
        c1 = int(g.loc[g["window_minutes"] == 1, "count"].sum())
        if c1 != c2:
            rows.append({"key": k, "window_start": s2, "count": c2, "halves_count": c1})
    assert_frames_match(to_pandas(windows.resolution_mismatches(spark, folder)), pd.DataFrame(rows),
                        ["key", "window_start"])


def test_payload_profiles(spark, data):
    folder, _, recs = data
    shapes = recs["value"].map(brute.parse_value)
    rows = []
    req = ["temperature", "humidity", "heatIndex", "timestamp"]
    for d, idx in recs.groupby("device").groups.items():
        objs = [shapes[i][1] for i in idx if shapes[i][0] == "object"]
        row = {"device": d, "records": len(idx), "not_object": len(idx) - len(objs)}
        for name, col in zip(req, ["missing_temperature", "missing_humidity", "missing_heat_index", "missing_timestamp"]):
            row[col] = sum(1 for o in objs if name not in o)
        row["extra_fields"] = sum(1 for o in objs if set(o) - set(req))
        rows.append(row)
    assert_frames_match(to_pandas(readings.payload_field_profile(spark, folder)), pd.DataFrame(rows), ["device"])
