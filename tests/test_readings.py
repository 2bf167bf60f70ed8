"""Payload parsing: hand-built edge cases and the whole tables against the model."""

import math
from datetime import datetime

import pytest

import brute
from helpers import assert_frames_match, same_value, to_pandas
from sensorpane.functions.payload import REQUIRED_FIELDS, with_readings
from sensorpane.operators.window_stats import parsed_records
from sensorpane.plans import readings
from sensorpane.sources.records import RECORD_SCHEMA, read_raw

BASE = '{"temperature":%s,"humidity":50,"heatIndex":21,"timestamp":%s}'

# (payload, valid, temperature, reading_time); payloads are made up for the test.
CASES = [
    (BASE % ("20", '"a"'), True, 20.0, "a"),
    ('{"temperature":20,"humidity":50,"heatIndex":21,"timestamp":"a","battery":7}', True, 20.0, "a"),
    (BASE % ('"21.5"', '"a"'), True, 21.5, "a"),
    (BASE % ('" 21.5 "', '"a"'), True, 21.5, "a"),
    (BASE % ("1e2", '"a"'), True, 100.0, "a"),
    (BASE % ("true", '"a"'), True, 1.0, "a"),
    (BASE % ("null", '"a"'), True, 0.0, "a"),
    (BASE % ("false", '"a"'), True, 0.0, "a"),
    (BASE % ('"warm"', '"a"'), True, 0.0, "a"),
    (BASE % ('"true"', '"a"'), True, 0.0, "a"),
    (BASE % ("[1]", '"a"'), True, 0.0, "a"),
    (BASE % ('{"c":1}', '"a"'), True, 0.0, "a"),
    (BASE % ('"NaN"', '"a"'), True, math.nan, "a"),
    (BASE % ('"nan"', '"a"'), True, 0.0, "a"),
    (BASE % ('"inf"', '"a"'), True, 0.0, "a"),
    (BASE % ('"Infinity"', '"a"'), True, math.inf, "a"),
    (BASE % ('"-Infinity"', '"a"'), True, -math.inf, "a"),
    ('{"temperature":1,"temperature":20,"humidity":50,"heatIndex":21,"timestamp":"a"}', True, 20.0, "a"),
    (BASE % ("20", '"a"') + " junk", True, 20.0, "a"),
    ("  " + BASE % ("20", '"a"') + "\n", True, 20.0, "a"),
    (BASE % ("20", "null"), True, 20.0, "null"),
    (BASE % ("20", "1700000000"), True, 20.0, "1700000000"),
    (BASE % ("20", "12345678901234567890"), True, 20.0, "12345678901234567890"),
    (BASE % ("20", "1.0"), True, 20.0, "1.0"),
    (BASE % ("20", "1.50"), True, 20.0, "1.5"),
    (BASE % ("20", "1e2"), True, 20.0, "100.0"),
    (BASE % ("20", "12345678.5"), True, 20.0, "1.23456785E7"),
    (BASE % ("20", "10000000.0"), True, 20.0, "1.0E7"),
    (BASE % ("20", "0.0005"), True, 20.0, "5.0E-4"),
    (BASE % ("20", "-0.0"), True, 20.0, "-0.0"),
    (BASE % ("20", "0.0"), True, 20.0, "0.0"),
    (BASE % ("20", "-7"), True, 20.0, "-7"),
    (BASE % ("20", '{"a":1}'), True, 20.0, ""),
    (BASE % ("20", "[1,2]"), True, 20.0, ""),
    (BASE % ("20", "true"), True, 20.0, "true"),
    ('{"Temperature":20,"humidity":50,"heatIndex":21,"timestamp":"a"}', False, None, None),
    ('{"humidity":50,"heatIndex":21,"timestamp":"a"}', False, None, None),
    (BASE % ("NaN", '"a"'), False, None, None),
    (BASE % ("020", '"a"'), False, None, None),
    ("{'temperature':20,'humidity':50,'heatIndex':21,'timestamp':'a'}", False, None, None),
    ((BASE % ("20", '"a"'))[:-1], False, None, None),
    ("[" + BASE % ("20", '"a"') + "]", False, None, None),
    ("not json", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ("null", False, None, None),
    ("42", False, None, None),
]


def test_payload_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, value string")
    got = {r["id"]: r for r in with_readings(df).collect()}
    for i, (payload, valid, temperature, reading_time) in enumerate(CASES):
        r = got[i]
        assert r["valid"] == valid, payload
        assert same_value(temperature, r["temperature"]), (payload, r["temperature"])
        assert r["reading_time"] == reading_time, (payload, r["reading_time"])
        if valid:
            assert r["humidity"] == 50.0 and r["heat_index"] == 21.0
        else:
            assert r["humidity"] is None and r["heat_index"] is None


def test_model_agrees_on_cases():
    for payload, valid, temperature, reading_time in CASES:
        v, t, _, _, rt, _ = brute.reading(payload)
        assert v == valid, payload
        assert same_value(temperature, t), payload
        assert rt == reading_time, payload


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_parsed_readings_match_model(spark, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    raw = to_pandas(read_raw(spark, folder))
    actual = to_pandas(readings.parsed_readings(spark, folder))
    assert len(actual) == len(raw)
    model = raw.copy()
    parsed = model["value"].map(brute.reading)
    for i, c in enumerate(["valid", "temperature", "humidity", "heat_index", "reading_time"]):
        model[c] = parsed.map(lambda x, i=i: x[i])
    a = actual.drop_duplicates(["partition", "offset"])
    e = model.drop_duplicates(["partition", "offset"])
    assert_frames_match(a, e, ["partition", "offset"], ["valid", "temperature", "humidity", "heat_index", "reading_time"])


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_invalid_payloads_match_model(spark, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    raw = brute.distinct_records(to_pandas(read_raw(spark, folder)))
    raw["reason"] = raw["value"].map(lambda v: brute.reading(v)[5])
    expected = raw[raw["reason"].notna()]
    actual = to_pandas(readings.invalid_payloads(spark, folder))
    assert_frames_match(actual, expected, ["topic", "partition", "offset"], ["reason", "value", "key", "timestamp"])


def test_rejected_payloads_are_kept_by_the_first_parse(spark):
    good = "{" + ", ".join(f'"{name}": 1' for name in REQUIRED_FIELDS) + "}"
    rows = [(" A ", good), (" B ", "{}"), (None, None)]  # made up for this test
    records = spark.createDataFrame([(k, v, "t", 0, n, datetime(2025, 6, 1)) for n, (k, v) in enumerate(rows)], RECORD_SCHEMA)
    found = parsed_records(records, unique=True, rejects=True).orderBy("offset")
    assert [(r.valid, r.raw_key, r.raw_value) for r in found.collect()] == [(True, None, None), (False, " B ", "{}"), (False, None, None)]
