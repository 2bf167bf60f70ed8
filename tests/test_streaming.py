"""Streaming jobs against their batch forms, including restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_frames_match, to_pandas
from sensorpane import streaming
from sensorpane.sources.records import RECORD_COLUMNS, read_raw

KEY = ["key", "window_minutes", "window_start"]
STATS = ["count", "sumTemperature", "sumHumidity", "sumHeatIndex", "startTime", "endTime",
         "avgTemperature", "avgHumidity", "avgHeatIndex", "window_end"]
ID = ["topic", "partition", "offset"]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def part_files(spark, sf_small, scratch_dir):
    """The landed tables as folders of part files."""
    folder = tempfile.mkdtemp(dir=scratch_dir)
    for name in ("telemetry_raw", "telemetry_increment", "window_routes"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_publication_of_part_files(spark, part_files, sf_small):
    window = ["topic", "key", "window_minutes", "window_start"]
    published = to_pandas(streaming.topic_publication_service(spark, part_files))
    assert len(published) > 0
    assert_frames_match(published, to_pandas(streaming.topic_publication_service(spark, sf_small)), window, window)


def _split_by_offset(spark, folder, out_dir, parts):
    """Write the raw records as ``parts`` files, each holding the next offset
    range of every partition, with rising modification times."""
    raw = to_pandas(read_raw(spark, folder)).sort_values(["partition", "offset"])
    raw["__rank"] = raw.groupby("partition").cumcount()
    raw["__n"] = raw.groupby("partition")["offset"].transform("size")
    raw["__part"] = (raw["__rank"] * parts // raw["__n"]).astype(int)
    schema = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    paths = []
    for i in range(parts):
        chunk = raw[raw["__part"] == i][RECORD_COLUMNS]
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def _write_one_per_file(rows, folder):
    """Made-up records (offset, key, second, temperature or None), one file
    each, with rising modification times."""
    import datetime as dt
    import json

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    schema = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    for i, (off, key, sec, temp) in enumerate(rows):
        value = "not json" if temp is None else json.dumps(
            {"temperature": temp, "humidity": 2 * temp, "heatIndex": temp + 1, "timestamp": f"t{sec}"})
        table = pa.table({"key": [key], "value": [value], "topic": ["telemetry.raw"], "partition": [0],
                          "offset": [off], "timestamp": [t0 + dt.timedelta(seconds=sec)]}, schema=schema)
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


GOLDEN = [(0, "a", 30, 10), (1, "a", 50, 20), (2, "a", 10, 30), (3, None, 40, 5), (4, "default-key", 45, 15),
          (5, "b", 60, None), (6, "a", 55, 40), (7, "a", 120, 50), (8, "b", 119, 60)]
