"""The command line writes one table per window size."""

import tempfile

from sensorpane.__main__ import jobs, main


def test_cli_writes_one_table_per_size(spark, sf_small, scratch_dir):
    out = tempfile.mkdtemp(dir=scratch_dir)
    main(["window_stats_batch", "--data", sf_small, "--output", f"{out}/stats", "--sizes", "1", "2"])
    one = spark.read.parquet(f"{out}/stats/1m")
    two = spark.read.parquet(f"{out}/stats/2m")
    assert one.count() > 0 and two.count() > 0
    assert {r[0] for r in one.select("window_minutes").distinct().collect()} == {1}


def test_cli_lists_jobs():
    names = jobs()
    assert "window_stats_batch" in names and "consumer_lag" in names
    assert not any(n.startswith("read_") for n in names)
