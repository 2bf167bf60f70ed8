"""Command line: run one job over a landing folder and write its result.

    python -m sensorpane window_stats_batch --data /landing/2025-06-02 \
        --output /results/window_stats --sizes 1 2 --topic telemetry.raw

Jobs that publish per window size (``window_stats_batch``) or per topic
(``avg_topic_messages``, ``count_topic_messages``, ``routed_window_stats``)
write one table per destination below ``--output``; every other job writes
its result table to ``--output``.  Stream checkpoints and intermediate
tables go below ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sensorpane.plans import alerts, backfill, devices, landing, messages, models, offsets, readings, sketches, windows
from sensorpane import streaming

JOB_MODULES = [alerts, backfill, readings, windows, landing, messages, offsets, devices, sketches, models, streaming]
PER_DESTINATION = {"window_stats_batch", "routed_window_stats", "avg_topic_messages", "count_topic_messages"}


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and not name.startswith(("_", "read_")):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="sensorpane", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--data", required=True, help="folder holding the landed tables")
    parser.add_argument("--output", required=True, help="where the result is written")
    parser.add_argument("--sizes", type=int, nargs="+", help="window sizes in minutes")
    parser.add_argument("--topic", help="only records of this topic")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sensorpane-{args.job}").getOrCreate()
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.sizes and "sizes" in accepted:
        kwargs["sizes"] = args.sizes
    if args.topic and "topic" in accepted:
        kwargs["topic"] = args.topic
    if args.job in PER_DESTINATION:
        fn(spark, args.data, output_dir=args.output, **kwargs)
    else:
        fn(spark, args.data, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
