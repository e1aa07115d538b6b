"""Per-machine failure forecasts from the sensor readings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineqa.functions.expr import parse_reading_time
from lineqa.operators import forecast as fc
from lineqa.operators import readings as rd
from lineqa.operators.store import output_dir, store_latest
from lineqa.sources.tables import read_table


def failure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with a parsed time and a known failure flag: (sensor_id, ts, reading_id, y)."""
    df = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings"))
    return (df.select("sensor_id", parse_reading_time("reading_time").alias("ts"), "reading_id",
                      F.col("machine_failure").cast("double").alias("y"))
            .where(F.col("ts").isNotNull() & F.col("y").isNotNull()))


def next_failure_forecast(spark: SparkSession, data_dir: str, steps: int = 100, threshold: float = 0.5,
                          step_minutes: int = 1) -> DataFrame:
    """ARIMA(1,1,1) forecast of each machine's failure signal; the first
    0-based step reaching the threshold gives the predicted failure time."""
    out = fc.fit_forecast(failure_series(spark, data_dir), "sensor_id", "ts", "reading_id", "y", 1, 1, steps)
    hits = F.filter(F.transform(F.col("forecast"), lambda v, i: F.when(v >= threshold, i)), lambda x: x.isNotNull())
    first = F.when(F.size(hits) > 0, F.array_min(hits)).otherwise(F.lit(steps)).cast("int")
    return out.select("sensor_id", "n_points", "last_ts", first.alias("steps_to_failure"),
                      (F.size(hits) > 0).alias("crossed"),
                      F.timestamp_add("MINUTE", first * step_minutes, F.col("last_ts")).alias("predicted_ts"))


def retrain_interval(spark: SparkSession, data_dir: str, steps: int = 10, min_points: int = 20,
                     run_date: _dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """ARIMA(2,1,2) forecast of 10 steps; the first 1-based step above the
    series' own 90th percentile is the retraining interval (10 if none, or
    under 20 points). Intervals are appended to ``batch_cycle_log``; the last
    run of a day counts for each machine."""
    series = failure_series(spark, data_dir)
    q90 = series.groupBy("sensor_id").agg(F.percentile("y", 0.9).alias("q90"))
    out = fc.fit_forecast(series, "sensor_id", "ts", "reading_id", "y", 2, 2, steps, min_points=min_points).join(q90, "sensor_id")
    hits = F.filter(F.transform(F.col("forecast"), lambda v, i: F.when(v > F.col("q90"), i + 1)), lambda x: x.isNotNull())
    interval = F.when((F.col("n_points") >= min_points) & (F.size(hits) > 0), F.array_min(hits)).otherwise(F.lit(steps))
    day = (run_date or _dt.date.today()).strftime("%Y%m%d")
    rows = out.select("sensor_id", "n_points", "q90", interval.cast("int").alias("interval_minutes"),
                      F.lit(day).alias("log_date"))
    log = store_latest(rows, f"{output_dir(spark, out_dir)}/batch_cycle_log", ["sensor_id", "log_date"])
    return log.where(F.col("log_date") == day)
