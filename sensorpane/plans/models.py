"""Models over the readings: heat-index regressions, device profiles, forecasts.

Least-squares fits are solved from per-group moments (``covar_pop`` and
``var_pop``, which Spark merges in a numerically stable way), so a fit over
the whole fleet or per device is one distributed aggregation with a
closed-form 2x2 solve in column expressions -- no data reaches the driver.
Clustering and forecasting use Spark ML estimators on per-device and
per-window tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorpane.functions.time import MICROS_PER_MINUTE, micros
from sensorpane.operators.window_stats import admitted_readings, window_stats
from sensorpane.plans.devices import _finite, device_records
from sensorpane.sources.records import read_raw
from sensorpane.storage import written

# Relative tolerance below which temperature and humidity count as collinear.
COLLINEAR_TOLERANCE = 1e-9


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid readings whose three metrics are finite."""
    recs = device_records(spark, data_dir)
    return recs.where(_finite("temperature") & _finite("humidity") & _finite("heat_index")).select(
        "device", "temperature", "humidity", "heat_index"
    )


def _moments() -> list[Column]:
    t, h, y = F.col("temperature"), F.col("humidity"), F.col("heat_index")
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(t).alias("mt"),
        F.avg(h).alias("mh"),
        F.avg(y).alias("my"),
        F.var_pop(t).alias("vtt"),
        F.var_pop(h).alias("vhh"),
        F.var_pop(y).alias("vyy"),
        F.covar_pop(t, h).alias("cth"),
        F.covar_pop(t, y).alias("cty"),
        F.covar_pop(h, y).alias("chy"),
    ]


def _solve(m: DataFrame, keys: list[str]) -> DataFrame:
    det = F.col("vtt") * F.col("vhh") - F.col("cth") * F.col("cth")
    ok = (F.col("vtt") > 0) & (F.col("vhh") > 0) & (det > F.lit(COLLINEAR_TOLERANCE) * F.col("vtt") * F.col("vhh"))
    bt = F.when(ok, (F.col("cty") * F.col("vhh") - F.col("chy") * F.col("cth")) / det)
    bh = F.when(ok, (F.col("chy") * F.col("vtt") - F.col("cty") * F.col("cth")) / det)
    solved = m.select(*keys, "n", "mt", "mh", "my", "vyy", "cty", "chy", ok.alias("unique"), bt.alias("bt"), bh.alias("bh"))
    r2 = F.when(F.col("vyy") > 0, (F.col("bt") * F.col("cty") + F.col("bh") * F.col("chy")) / F.col("vyy"))
    return solved.select(
        *keys,
        (F.col("my") - F.col("bt") * F.col("mt") - F.col("bh") * F.col("mh")).alias("intercept"),
        F.col("bt").alias("coef_temperature"),
        F.col("bh").alias("coef_humidity"),
        r2.alias("r2"),
        F.col("n").cast("long").alias("n"),
        "unique",
    )


def heat_index_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide least squares: heat_index ~ temperature + humidity."""
    fit = _solve(training_rows(spark, data_dir).agg(*_moments()), [])
    return fit.drop("unique")


def device_heat_index_fit(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """The heat-index fit per device, for devices with at least ``min_rows``
    training rows and a unique solution."""
    fit = _solve(training_rows(spark, data_dir).groupBy("device").agg(*_moments()), ["device"])
    return fit.where(F.col("unique") & (F.col("n") >= min_rows)).drop("unique")


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: level and spread of temperature, records per active
    minute and share of invalid payloads."""
    recs = device_records(spark, data_dir)
    t = F.when(_finite("temperature"), F.col("temperature"))
    prof = recs.groupBy("device").agg(
        F.avg(t).alias("level"),
        F.stddev_pop(t).alias("spread"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    minutes = (micros("last") - micros("first")) / F.lit(float(MICROS_PER_MINUTE)) + 1.0
    return prof.select(
        "device",
        F.coalesce("level", F.lit(0.0)).alias("level"),
        F.coalesce("spread", F.lit(0.0)).alias("spread"),
        (F.col("records") / minutes).alias("rate"),
        (F.col("invalid") / F.col("records")).alias("invalid_share"),
        "records",
    )


def device_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Devices grouped by reading profile with k-means on standardized
    (level, spread, rate, invalid share)."""
    prof = written(device_profiles(spark, data_dir), "device_profiles")  # each fitting step reads it again
    features = ["level", "spread", "rate", "invalid_share"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            KMeans(k=int(k), seed=seed, featuresCol="__features", predictionCol="cluster", maxIter=50),
        ]
    ).fit(prof)
    return model.transform(prof).select("device", F.col("cluster").cast("int").alias("cluster"), *features, "records")


def forecast_table(spark: SparkSession, data_dir: str, lags: int = 3) -> DataFrame:
    """Per device and non-empty 1-minute window: the average temperature and
    the averages of the ``lags`` previous non-empty windows."""
    stats = window_stats(admitted_readings(read_raw(spark, data_dir), (1,)), times=False)
    finite = ~F.isnan("avgTemperature") & (F.abs(F.col("avgTemperature")) < F.lit(float("inf")))
    rows = stats.where((F.col("count") > 0) & finite).select("key", "window_start", "avgTemperature")
    w = Window.partitionBy("key").orderBy("window_start")
    out = rows
    for i in range(1, lags + 1):
        out = out.withColumn(f"lag{i}", F.lag("avgTemperature", i).over(w))
    out = out.withColumn(
        "minutes_since",
        ((micros("window_start") - micros(F.lag("window_start", 1).over(w))) / F.lit(MICROS_PER_MINUTE)).cast("double"),
    )
    return out.dropna()


def temperature_forecast(spark: SparkSession, data_dir: str, lags: int = 3, train_share: float = 0.8) -> DataFrame:
    """Forecast each device's next 1-minute average temperature from its
    previous windows with a linear model trained on the earlier part of the
    time span; returns predictions for every window, marked train or test."""
    table = written(forecast_table(spark, data_dir, lags), "forecast")  # read by each fitting step
    span = table.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    if span["lo"] is None:
        return table.select(
            "key", "window_start", F.col("avgTemperature").alias("actual"),
            F.lit(None).cast("double").alias("forecast"), F.lit(None).cast("string").alias("split"),
        )
    cut = span["lo"] + (span["hi"] - span["lo"]) * train_share
    table = table.withColumn("split", F.when(F.col("window_start") <= F.lit(cut), "train").otherwise("test"))
    inputs = [f"lag{i}" for i in range(1, lags + 1)] + ["minutes_since"]
    assembled = VectorAssembler(inputCols=inputs, outputCol="__x").transform(table)
    model = LinearRegression(featuresCol="__x", labelCol="avgTemperature", predictionCol="forecast").fit(
        assembled.where(F.col("split") == "train")
    )
    return model.transform(assembled).select(
        "key", "window_start", F.col("avgTemperature").alias("actual"), "forecast", "split"
    )
