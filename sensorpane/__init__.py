"""sensorpane: windowed statistics over keyed sensor telemetry, on Spark.

Devices publish JSON readings (temperature, humidity, heat index and their
own clock) keyed by device id to a message topic.  This package turns the
landed topic records into per-device tumbling-window statistics with exact
no-grace lateness, publishes them as keyed messages, and runs the same logic
as restartable Structured Streaming jobs.  Around that core it offers the
data-quality, consumer-offset and fleet analytics jobs that a team operating
such a topic needs.

Layout:

* ``sources``   -- fixed-schema readers for the landed topic, offset commits
  and window routes, plus stream readers and Kafka option builders.
* ``functions`` -- column expressions: payload parsing, key repair, window
  bounds, reading-time parsing.
* ``operators`` -- DataFrame -> DataFrame building blocks: de-duplication,
  lateness, window statistics, running statistics, messages, offsets,
  device analytics, sketches and models.
* ``plans``     -- one function per job, ``job(spark, data_dir, ...)``,
  reading the landed tables and returning the result DataFrame.
* ``streaming`` -- Structured Streaming forms of the jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
