"""Alert, correction and clock jobs against pandas; lateness in streams."""

import json
import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd

from helpers import to_pandas
from sensorpane.functions.payload import with_readings
from sensorpane.plans import alerts, windows

KEY = ["key", "window_minutes", "window_start"]


def test_heat_alert_episodes(spark, sf_small):
    stats = to_pandas(windows.window_stats_by_size(spark, sf_small, 1))
    hot = stats[(stats["count"] > 0) & (stats["avgHeatIndex"] >= 27)].sort_values(["key", "window_start"])
    fresh = (hot["key"] != hot["key"].shift()) | (hot["window_start"].diff() != pd.Timedelta(minutes=1))
    spells = hot.groupby(fresh.cumsum()).agg(key=("key", "first"), start=("window_start", "min"), n=("key", "size"), peak=("avgHeatIndex", "max"))
    want = {(r.key, r.start): (r.n, r.peak) for r in spells[spells["n"] >= 5].itertuples()}
    found = to_pandas(alerts.heat_alert_episodes(spark, sf_small))
    assert {(r.key, r.episode_start): (r.minutes, r.peakHeatIndex) for r in found.itertuples()} == want and want


def test_late_window_corrections(spark, sf_small, scratch_dir):
    changed = to_pandas(alerts.late_window_corrections(spark, sf_small, table_dir=f"{scratch_dir}/corrected")).set_index(KEY)
    complete = to_pandas(windows.window_stats_all_records(spark, sf_small)).set_index(KEY)
    published = to_pandas(windows.window_stats_batch(spark, sf_small)).set_index(KEY)["count"].reindex(complete.index).fillna(0)
    assert set(changed.index) == set(complete.index[complete["count"] > published]) and len(changed)
    table = to_pandas(alerts.published_statistics(spark, f"{scratch_dir}/corrected")).set_index(KEY)
    filled = complete[complete["count"] > 0]
    assert table.index.is_unique and (table["count"].reindex(filled.index) == filled["count"]).all()
    assert alerts.late_window_corrections(spark, sf_small, table_dir=f"{scratch_dir}/corrected").count() == 0
    assert np.allclose(table["sumTemperature"].reindex(filled.index), filled["sumTemperature"], equal_nan=True)


def test_partition_clock_skew(spark, sf_small):
    rows = to_pandas(spark.read.parquet(f"{sf_small}/telemetry_arrivals.parquet")).drop_duplicates(["topic", "partition", "offset"])
    rows["minute"] = rows["received_at"].dt.floor("min")
    found = to_pandas(alerts.partition_clock_skew(spark, sf_small)).set_index(["topic", "partition", "minute_start"])
    count = 0
    for minute in rows["minute"].unique():
        clocks = rows[rows["minute"] <= minute].groupby(["topic", "partition"])["timestamp"].max()
        count += len(clocks)
        for (topic, partition), clock in clocks.items():
            assert abs(found.loc[(topic, partition, minute), "behind_seconds"] - (clocks.max() - clock).total_seconds()) < 1e-6
    assert len(found) == count


def test_odd_line_ends_in_numbers_do_not_fail(spark):
    """Made-up payloads whose numbers end in a line terminator."""
    values = ['{"temperature":"21.5%s","humidity":"Infinity%s","heatIndex":1,"timestamp":"t"}' % (e, e) for e in ("\\u0085", "\\u2028", "x")]
    rows = with_readings(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [(r.valid, r.temperature, r.humidity) for r in rows] == [(True, 0.0, 0.0)] * 3


def made_records(partition, offsets, start):
    """Made-up readings, one each half minute."""
    value = json.dumps({"temperature": 1, "humidity": 2, "heatIndex": 3, "timestamp": "t"})
    return [("a", value, "t", partition, k, start + timedelta(seconds=30 * k)) for k in offsets]


def test_counts_do_not_read_payloads(spark, sf_small):
    plan = windows.window_record_counts(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan
