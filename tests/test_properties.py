"""Property tests on random record sequences, and plan-shape checks."""

import datetime as dt
import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from helpers import assert_frames_match, to_pandas
from sensorpane.plans import devices, windows
from sensorpane.plans import landing as landing_jobs

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
KEY = ["key", "window_minutes", "window_start"]

# Made-up records: partition, key, seconds after T0, payload kind and value,
# and whether the row is delivered twice.
record = st.tuples(
    st.integers(0, 2),
    st.sampled_from([None, "a", "b", "default-key", ""]),
    st.integers(0, 400),
    st.sampled_from(["ok", "ok", "ok", "bad", "nan", "missing"]),
    st.integers(-80, 160),
    st.booleans(),
)


def payload(kind, quarter, sec):
    t = quarter / 4
    if kind == "bad":
        return "{not json"
    if kind == "missing":
        return json.dumps({"temperature": t, "humidity": 1})
    temp = "NaN" if kind == "nan" else t
    return json.dumps({"temperature": temp, "humidity": t * 2, "heatIndex": t + 1, "timestamp": f"s{sec}"})


def write(rows, folder):
    next_offset = {}
    cols = {k: [] for k in SCHEMA.names}
    for part, key, sec, kind, quarter, twice in rows:
        off = next_offset.get(part, 100 * part)
        next_offset[part] = off + 1
        for _ in range(2 if twice else 1):
            cols["key"].append(key)
            cols["value"].append(payload(kind, quarter, sec))
            cols["topic"].append("telemetry.raw")
            cols["partition"].append(part)
            cols["offset"].append(off)
            cols["timestamp"].append(T0 + dt.timedelta(seconds=sec))
    pq.write_table(pa.table(cols, schema=SCHEMA), f"{folder}/telemetry_raw.parquet")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_random_sequences_match_model(spark, scratch_dir, rows):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    write(rows, folder)
    raw = to_pandas(landing_jobs.read_table(spark, f"{folder}/telemetry_raw.parquet"))
    expected = brute.window_stats(raw)
    got = {}
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got[parts] = to_pandas(windows.window_stats_batch(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_frames_match(got["1"], expected, KEY)
    assert_frames_match(got["7"], got["1"], KEY)
    # Every distinct record is either admitted or late, for each size.
    flags = to_pandas(windows.strict_lateness_flags(spark, folder, block_offsets=4))
    counts = to_pandas(windows.window_record_counts(spark, folder))
    n = len(brute.distinct_records(raw))
    for size in (1, 2):
        admitted = counts.loc[counts["window_minutes"] == size, "records"].sum()
        late = flags.loc[(flags["window_minutes"] == size) & flags["late"]].shape[0]
        assert admitted + late == n
    # The last changelog row of each window equals the window's statistics.
    run = to_pandas(windows.running_window_stats_job(spark, folder, block_offsets=3))
    last = run.sort_values(["partition", "offset"]).groupby(KEY, as_index=False).tail(1)
    assert_frames_match(last, expected, KEY)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [windows.window_stats_batch, windows.strict_lateness_flags, windows.running_window_stats_job,
     windows.window_record_counts, devices.device_sessions, devices.hourly_temperature_median,
     devices.fleet_minute_stats, landing_jobs.raw_quality_report],
)
def test_core_plans_stay_in_the_jvm_and_partitioned(spark, sf_small, job):
    plan = executed_plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = windows.strict_lateness_flags(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "value:string" not in plan and "key:string" not in plan
