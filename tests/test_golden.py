"""Hand-built records with known answers, plus the remaining jobs."""

import datetime as dt
import json
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from helpers import assert_frames_match, to_pandas
from sensorpane.plans import devices, landing, models, readings, windows
from sensorpane.sources.records import read_raw

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])


def payload(temp):
    if temp is None:
        return "not json"
    return json.dumps({"temperature": temp, "humidity": 2 * temp, "heatIndex": temp + 1, "timestamp": f"t{SEC[temp]}"})


# One partition: (offset, key, second after T0, temperature or None for a bad payload).
ROWS = [(0, "a", 30, 10), (1, "a", 50, 20), (2, "a", 10, 30), (3, None, 40, 5), (4, "default-key", 45, 15),
        (5, "b", 60, None), (6, "a", 55, 40), (7, "a", 120, 50), (8, "b", 119, 60)]
SEC = {t: s for _, _, s, t in ROWS if t is not None}


@pytest.fixture(scope="module")
def golden_dir(scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    table = pa.table({
        "key": [r[1] for r in ROWS],
        "value": [payload(r[3]) for r in ROWS],
        "topic": ["telemetry.raw"] * len(ROWS),
        "partition": [0] * len(ROWS),
        "offset": [r[0] for r in ROWS],
        "timestamp": [T0 + dt.timedelta(seconds=r[2]) for r in ROWS],
    }, schema=SCHEMA)
    pq.write_table(table, f"{folder}/telemetry_raw.parquet")
    return folder


def at(sec):
    return pd.Timestamp(T0 + dt.timedelta(seconds=sec))


EXPECTED = [
    # minutes, key, window second, count, sumTemperature, avgTemperature, startTime, endTime
    (1, "a", 0, 3, 60.0, 20.0, "t30", "t10"),
    (1, "a", 120, 1, 50.0, 50.0, "t120", "t120"),
    (1, "b", 60, 0, 0.0, 0.0, None, None),
    (1, "default-key", 0, 2, 20.0, 10.0, "t40", "t45"),
    (2, "a", 0, 4, 100.0, 25.0, "t30", "t55"),
    (2, "a", 120, 1, 50.0, 50.0, "t120", "t120"),
    (2, "b", 0, 0, 0.0, 0.0, None, None),
    (2, "default-key", 0, 2, 20.0, 10.0, "t40", "t45"),
]


def test_golden_window_stats(spark, golden_dir):
    exp = pd.DataFrame([
        {"window_minutes": m, "key": k, "window_start": at(s), "count": c, "sumTemperature": st,
         "avgTemperature": av, "startTime": a, "endTime": b, "sumHumidity": 2 * st,
         "sumHeatIndex": st + c, "avgHeatIndex": (st + c) / c if c else 0.0}
        for m, k, s, c, st, av, a, b in EXPECTED
    ])
    got = to_pandas(windows.window_stats_batch(spark, golden_dir))
    assert_frames_match(got, exp, ["key", "window_minutes", "window_start"])
    counts = to_pandas(windows.window_record_counts(spark, golden_dir)).set_index(["window_minutes", "key"])
    assert sorted(counts.loc[(1, "a"), "records"]) == [1, 3]
    assert counts.loc[(1, "b"), "records"].tolist() == [1]


def test_golden_changelog(spark, golden_dir):
    run = to_pandas(windows.running_window_stats_job(spark, golden_dir, block_offsets=2))
    assert (run["window_minutes"] == 1).sum() == 7 and (run["window_minutes"] == 2).sum() == 8
    a0 = run[(run["key"] == "a") & (run["window_minutes"] == 2) & (run["window_start"] == at(0))]
    assert a0.sort_values("offset")["avgTemperature"].tolist() == [10.0, 15.0, 20.0, 25.0]


def test_golden_messages(spark, golden_dir):
    from sensorpane.plans import messages

    msgs = to_pandas(messages.avg_topic_messages(spark, golden_dir))
    b = msgs[(msgs["topic"] == "telemetry.avg.1m") & (msgs["key"] == "b")]["value"].map(json.loads).tolist()
    assert b == [{"count": 0, "sumTemperature": 0.0, "sumHumidity": 0.0, "sumHeatIndex": 0.0, "startTime": None,
                  "endTime": None, "avgTemperature": 0.0, "avgHumidity": 0.0, "avgHeatIndex": 0.0}]
    counts = to_pandas(messages.count_topic_messages(spark, golden_dir))
    one = counts[counts["topic"] == "telemetry.counts.1m"]
    assert sorted(one[one["key"] == "a"]["value"]) == ["1", "3"]


def test_nan_is_written_as_string(spark, scratch_dir):
    from sensorpane.plans import messages

    folder = tempfile.mkdtemp(dir=scratch_dir)
    # Made-up reading whose temperature is the string "NaN".
    value = '{"temperature":"NaN","humidity":1,"heatIndex":2,"timestamp":"x"}'
    pq.write_table(pa.table({"key": ["d"], "value": [value], "topic": ["telemetry.raw"], "partition": [0],
                             "offset": [1], "timestamp": [T0]}, schema=SCHEMA), f"{folder}/telemetry_raw.parquet")
    msgs = to_pandas(messages.avg_topic_messages(spark, folder))
    for v in msgs["value"]:
        assert '"sumTemperature":"NaN"' in v
        assert json.loads(v)["count"] == 1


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


def test_key_variants(spark, data):
    folder, _, recs = data
    import re

    k = recs[recs["key"].notna()].groupby("key").size().rename("records").reset_index()

    def norm(s):
        s = re.sub("[​‌‍﻿]", "", s)
        return s.strip().lower().replace("_", "-")

    k["normalized_key"] = k["key"].map(norm)
    shared = k.groupby("normalized_key")["key"].transform("size") >= 2
    exp = k[shared].rename(columns={"key": "raw_key"})
    assert_frames_match(to_pandas(devices.key_variant_groups(spark, folder)), exp, ["raw_key"])


def test_out_of_range_and_last_reading(spark, data):
    folder, _, recs = data
    v = recs[recs["valid"]].copy()
    t = v["temperature"].astype(float)
    h = v["humidity"].astype(float)
    v["bad_temperature"] = ~((t >= -40) & (t <= 80))
    v["bad_humidity"] = ~((h >= 0) & (h <= 100))
    exp = v[v["bad_temperature"] | v["bad_humidity"]]
    assert_frames_match(to_pandas(readings.out_of_range_readings(spark, folder)), exp,
                        ["topic", "partition", "offset"], ["device", "bad_temperature", "bad_humidity", "temperature"])
    last = v.sort_values(["timestamp", "partition", "offset"]).groupby("device").tail(1)
    assert_frames_match(to_pandas(devices.device_last_reading(spark, folder)), last, ["device"],
                        ["timestamp", "partition", "offset", "temperature", "reading_time"])


def test_quality_and_reasons(spark, data):
    folder, raw, recs = data
    rep = to_pandas(landing.raw_quality_report(spark, folder)).set_index(["topic", "partition"])
    for (topic, part), g in recs.groupby(["topic", "partition"]):
        row = rep.loc[(topic, part)]
        assert row["rows"] == ((raw["topic"] == topic) & (raw["partition"] == part)).sum()
        assert row["records"] == len(g)
        assert row["invalid_payloads"] == (~g["valid"]).sum()
        g = g.sort_values("offset")
        prior = g["timestamp"].cummax().shift(1)
        assert row["out_of_order"] == (g["timestamp"] < prior).sum()
        assert row["offset_gaps"] == g["offset"].max() - g["offset"].min() + 1 - len(g)
    r = recs.assign(hour_start=recs["timestamp"].dt.floor("h"))
    rows = []
    for h, g in r.groupby("hour_start"):
        for reason, gg in g[g["reason"].notna()].groupby("reason"):
            rows.append({"hour_start": h, "reason": reason, "invalid": len(gg), "records": len(g),
                         "share": len(gg) / len(g)})
    assert_frames_match(to_pandas(readings.invalid_reasons_by_hour(spark, folder)), pd.DataFrame(rows),
                        ["hour_start", "reason"])


def test_late_by_device_deltas_zscores(spark, data):
    folder, raw, recs = data
    flags = brute.lateness(raw)
    ids = recs[["topic", "partition", "offset", "device", "valid"]]
    f = flags.merge(ids, on=["topic", "partition", "offset"])
    rows = []
    for (d, n), g in f.groupby(["device", "window_minutes"]):
        late = int(g["late"].sum())
        if late:
            rows.append({"device": d, "window_minutes": n, "records": len(g), "late_records": late,
                         "late_valid": int((g["late"] & g["valid"]).sum()), "late_share": late / len(g)})
    assert_frames_match(to_pandas(windows.late_records_by_device(spark, folder)), pd.DataFrame(rows),
                        ["device", "window_minutes"])
    stats = brute.window_stats(raw, sizes=(1,))
    s = stats[stats["count"] > 0].sort_values("window_start")
    drows, zrows = [], []
    for k, g in s.groupby("key"):
        prev = g.shift(1)
        for cur, p in zip(g.itertuples(), prev.itertuples()):
            if pd.isna(p.window_start):
                continue
            drows.append({"key": k, "window_start": cur.window_start, "previous_start": p.window_start,
                          "minutes_apart": int((cur.window_start - p.window_start) / pd.Timedelta(minutes=1)),
                          "avgTemperature": cur.avgTemperature, "delta": cur.avgTemperature - p.avgTemperature})
        fin = g[np.isfinite(g["avgTemperature"].astype(float))]
        mean, std = fin["avgTemperature"].mean(), fin["avgTemperature"].std(ddof=0)
        if std > 0:
            for r in fin.itertuples():
                z = (r.avgTemperature - mean) / std
                if abs(z) > 3:
                    zrows.append({"key": k, "window_start": r.window_start, "zscore": z})
    assert_frames_match(to_pandas(windows.window_avg_deltas(spark, folder)), pd.DataFrame(drows),
                        ["key", "window_start"])
    z = to_pandas(windows.temperature_zscore_anomalies(spark, folder))
    if zrows:
        assert_frames_match(z, pd.DataFrame(zrows), ["key", "window_start"], ["zscore"])
    else:
        assert len(z) == 0


def test_routes_forecast_clusters(spark, sf_small):
    routed = to_pandas(windows.routed_window_stats(spark, sf_small))
    batch = to_pandas(windows.window_stats_batch(spark, sf_small))
    assert set(routed["topic"]) == {"telemetry.avg.1m", "telemetry.avg.2m"}
    assert_frames_match(routed, batch, ["key", "window_minutes", "window_start"])
    fc = to_pandas(models.temperature_forecast(spark, sf_small))
    test = fc[fc["split"] == "test"]
    assert len(test) > 0
    rmse = float(np.sqrt(((test["forecast"] - test["actual"]) ** 2).mean()))
    baseline = float(np.sqrt(((test["actual"] - fc[fc["split"] == "train"]["actual"].mean()) ** 2).mean()))
    assert rmse < baseline
    cl = to_pandas(models.device_profile_clusters(spark, sf_small))
    assert cl["device"].is_unique and cl["cluster"].between(0, 3).all()


def test_late_records_by_hour(spark, data):
    folder, raw, _ = data
    flags = brute.lateness(raw)
    ts = brute.distinct_records(raw)[["topic", "partition", "offset", "timestamp"]]
    f = flags.merge(ts, on=["topic", "partition", "offset"])
    f["hour_start"] = f["timestamp"].dt.floor("h")
    f["lateness"] = (f["clock_us"] - f["timestamp"].map(brute.micros)) / 1e6
    rows = []
    for (h, n), g in f.groupby(["hour_start", "window_minutes"]):
        late = g[g["late"]]
        rows.append({"hour_start": h, "window_minutes": n, "records": len(g), "late_records": len(late),
                     "max_lateness_seconds": late["lateness"].max() if len(late) else None,
                     "late_share": len(late) / len(g)})
    assert_frames_match(to_pandas(windows.late_records_by_hour(spark, folder)), pd.DataFrame(rows),
                        ["hour_start", "window_minutes"])


def test_clusters_are_a_kmeans_fixed_point(spark, sf_small):
    cl = to_pandas(models.device_profile_clusters(spark, sf_small))
    feats = ["level", "spread", "rate", "invalid_share"]
    x = cl[feats].to_numpy(float)
    sd = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    labels = cl["cluster"].to_numpy()
    centers = {c: z[labels == c].mean(axis=0) for c in np.unique(labels)}
    for row, c in zip(z, labels):
        dist = {k: float(((row - v) ** 2).sum()) for k, v in centers.items()}
        assert dist[c] <= min(dist.values()) + 1e-6
