import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from helpers import assert_frames_match, to_pandas
from sensorpane.operators.lateness import reach_table
from sensorpane.plans import windows as W
from sensorpane.sources.records import read_raw

KEY = ["key", "window_minutes", "window_start"]
STATS = ["count", "sumTemperature", "sumHumidity", "sumHeatIndex", "startTime", "endTime",
         "avgTemperature", "avgHumidity", "avgHeatIndex", "window_end"]

RECORDS = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()), ("partition", pa.int32()),
                     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    raw = to_pandas(read_raw(spark, folder))
    return folder, raw


def test_window_stats_batch_matches_model(spark, data):
    folder, raw = data
    expected = brute.window_stats(raw)
    actual = to_pandas(W.window_stats_batch(spark, folder))
    assert_frames_match(actual, expected, KEY, STATS)


def test_window_stats_all_records(spark, data):
    folder, raw = data
    assert_frames_match(
        to_pandas(W.window_stats_all_records(spark, folder)), brute.window_stats(raw, drop_late=False), KEY, STATS
    )


@pytest.mark.parametrize("grace", [60, 37.25, 0.001])
def test_window_stats_with_grace(spark, data, grace):
    folder, raw = data
    expected = brute.window_stats(raw, grace_us=round(grace * 1_000_000))
    assert_frames_match(to_pandas(W.window_stats_with_grace(spark, folder, grace)), expected, KEY, STATS)


def test_lateness_buckets_do_not_depend_on_the_grace(spark, data):
    records = read_raw(spark, data[0])
    assert reach_table(records, (1, 2), 0.001).count() <= 2 * reach_table(records, (1, 2)).count()


def test_record_counts_match_model(spark, data):
    folder, raw = data
    expected = brute.window_stats(raw)
    actual = to_pandas(W.window_record_counts(spark, folder))
    assert_frames_match(actual, expected, KEY, ["records"])


def test_lateness_flags_match_model(spark, data):
    folder, raw = data
    exp = brute.lateness(raw)
    act = to_pandas(W.strict_lateness_flags(spark, folder, block_offsets=64))
    act["clock_us"] = act["clock"].map(brute.micros)
    act["end_us"] = act["window_end"].map(brute.micros)
    assert_frames_match(act, exp, ["topic", "partition", "offset", "window_minutes"], ["late", "clock_us", "end_us"])


def test_running_stats_last_row_equals_batch(spark, data):
    folder, _ = data
    running = to_pandas(W.running_window_stats_job(spark, folder, block_offsets=16))
    last = running.sort_values(["partition", "offset"]).groupby(KEY, as_index=False).tail(1)
    batch = to_pandas(W.window_stats_batch(spark, folder))
    assert_frames_match(last, batch, KEY, STATS)
    assert len(running) == len(running.drop_duplicates(["partition", "offset", "window_minutes"]))


def test_by_size_matches_model(spark, sf_small):
    raw = to_pandas(read_raw(spark, sf_small))
    expected = brute.window_stats(raw, sizes=(5,))
    actual = to_pandas(W.window_stats_by_size(spark, sf_small, 5))
    assert_frames_match(actual, expected, KEY, STATS)
    assert set(actual["window_minutes"]) == {5}


def test_files_that_land_between_two_runs_of_a_session_are_judged(spark, sf_small, scratch_dir):
    """The second file's clock closes windows of records that it also brings."""
    folder, raw = f"{scratch_dir}/landing_between", to_pandas(read_raw(spark, sf_small)).sort_values(["partition", "offset"])
    os.makedirs(f"{folder}/telemetry_raw.parquet")
    late = raw["offset"] >= raw.groupby("partition")["offset"].transform("median")
    for number, part in enumerate((raw[~late], raw[late])):
        table = pa.Table.from_pandas(part, schema=RECORDS, preserve_index=False)
        pq.write_table(table, f"{folder}/telemetry_raw.parquet/{number}.parquet")
        found = to_pandas(W.window_stats_batch(spark, folder))
    assert_frames_match(found, to_pandas(W.window_stats_batch(spark, sf_small)), KEY)
