"""Plant KPIs: repair records, MTTR, MTBF, first-pass rate, backlog and the
per-machine dashboard row."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineqa.functions.expr import finite_or_null, minutes_between
from lineqa.operators.readings import distinct_readings

DEFAULT_AS_OF = _dt.datetime(2025, 7, 1)
# Cost charged per alarm, and the MTBF reported when a machine has under two failures.
ALARM_COST = 5.5
DEFAULT_MTBF_MINUTES = 180.0


def repair_records(repairs: DataFrame) -> DataFrame:
    """Distinct repair rows with a normalised source, a derived duration and a status."""
    df = repairs.distinct()
    duration = F.when(F.col("resolved_timestamp").isNotNull(),
                      minutes_between("failure_timestamp", "resolved_timestamp"))
    status = (F.when(F.col("resolved_timestamp").isNull(), "open")
              .when(F.col("resolved_timestamp") < F.col("failure_timestamp"), "invalid").otherwise("closed"))
    return df.select("sensor_id", "failure_timestamp", "resolved_timestamp",
                     F.upper(F.trim("source")).alias("source"),
                     duration.alias("repair_duration_minutes"), status.alias("status"))


def mttr(repairs: DataFrame, by=("sensor_id", "source")) -> DataFrame:
    """Mean repair minutes per group over closed repairs; open and negative ones are counted apart."""
    recs = repair_records(repairs)
    agg = recs.groupBy(*by).agg(
        F.count_if(F.col("status") == "closed").alias("n_repairs"),
        F.avg(F.when(F.col("status") == "closed", F.col("repair_duration_minutes"))).alias("mttr_minutes"),
        F.count_if(F.col("status") != "closed").alias("n_excluded"))
    return agg.where(F.col("n_repairs") > 0)


def mtbf(repairs: DataFrame) -> DataFrame:
    """Mean gap between consecutive distinct failure times per machine, which
    telescopes to (last - first) / (n - 1); no window or sort is needed."""
    agg = repairs.groupBy("sensor_id").agg(
        F.count_distinct("failure_timestamp").alias("n_failures"),
        F.min("failure_timestamp").alias("_first"), F.max("failure_timestamp").alias("_last"))
    value = F.when(F.col("n_failures") >= 2,
                   minutes_between("_first", "_last") / (F.col("n_failures") - 1)).otherwise(F.lit(DEFAULT_MTBF_MINUTES))
    return agg.select("sensor_id", "n_failures", value.alias("mtbf_minutes"))


def first_pass_rate(readings: DataFrame, by: str = "upload_id", flag: str = "machine_failure") -> DataFrame:
    """Share of products without an anomaly; NULL flags count only in the denominator."""
    agg = distinct_readings(readings).groupBy(by).agg(
        F.count(F.lit(1)).alias("n_products"), F.count_if(F.col(flag) == 0).alias("n_passed"))
    return agg.withColumn("first_pass_rate",
                          F.coalesce(F.try_divide(F.col("n_passed"), F.col("n_products")).cast("double"), F.lit(0.0)))


def repair_backlog(repairs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Repairs open at ``as_of`` per machine with the oldest open failure and its age."""
    t = F.lit(as_of).cast("timestamp_ntz")
    open_ = repairs.distinct().where((F.col("failure_timestamp") <= t)
                                     & (F.col("resolved_timestamp").isNull() | (F.col("resolved_timestamp") > t)))
    agg = open_.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_open"),
                                         F.min("failure_timestamp").alias("oldest_failure"))
    return agg.withColumn("oldest_age_hours", minutes_between(F.col("oldest_failure"), t) / 60.0)


def dashboard(readings: DataFrame, repairs: DataFrame, as_of=DEFAULT_AS_OF, value_col: str = "torque_nm",
              flag: str = "machine_failure") -> DataFrame:
    """The plant dashboard row per machine.

    Readings are reduced to one row per machine (partial aggregation before
    the shuffle absorbs a busy machine); the repair log is reduced the same
    way; the two small results are joined on sensor_id.
    """
    per_machine = distinct_readings(readings).groupBy("sensor_id").agg(
        F.avg(finite_or_null(value_col)).alias("_avg"),
        F.count_if(F.col(flag) == 1).alias("alarm_count"),
        F.count(F.lit(1)).alias("prod_count"),
        F.count_if(F.col(flag) == 0).alias("_passed"),
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    repair_time = mttr(repairs, by=("sensor_id",)).select("sensor_id", "mttr_minutes")
    failures = mtbf(repairs).select("sensor_id", "mtbf_minutes")
    hours = minutes_between("_first", "_last") / 60.0
    out = (per_machine.join(repair_time, "sensor_id", "left").join(failures, "sensor_id", "left"))
    return out.select(
        F.lit(as_of).cast("timestamp_ntz").alias("metric_time"), "sensor_id",
        F.coalesce("_avg", F.lit(0.0)).alias("avg_value"), "alarm_count",
        (F.col("_passed") / F.col("prod_count")).alias("first_time_pass_rate"),
        F.coalesce("mtbf_minutes", F.lit(DEFAULT_MTBF_MINUTES)).alias("mtbf_minutes"),
        F.coalesce("mttr_minutes", F.lit(0.0)).alias("mttr_minutes"),
        (F.col("alarm_count") * F.lit(ALARM_COST)).alias("q_cost"), "prod_count",
        F.when(hours > 0, F.col("prod_count") / hours).alias("prod_per_hour"),
        F.lit(1.0).alias("automation_rate"))


def availability(repairs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly share of time each machine was not waiting for or under repair.

    Repairs are cut at midnight and overlaps are merged within one machine and
    day, so a machine with most of the repairs still spreads over many tasks.
    Open repairs last until ``as_of``; repairs that end before they start or
    start at or after ``as_of`` do not count.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    start, resolved = F.col("failure_timestamp"), F.col("resolved_timestamp")
    used = repairs.where((start < t) & (resolved.isNull() | (resolved >= start)))
    used = used.select("sensor_id", start.alias("_from"), F.least(F.coalesce(resolved, t), t).alias("_to"))
    days = F.sequence(F.to_date("_from"), F.to_date(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND")))
    pieces = used.where("_from < _to").select("sensor_id", "_from", "_to", F.explode(days).alias("_day"))
    midnight = F.col("_day").cast("timestamp_ntz")
    pieces = pieces.select("sensor_id", "_day", F.greatest("_from", midnight).alias("_from"),
                           F.least(F.col("_to"), midnight + F.expr("INTERVAL 1 DAY")).alias("_to"))
    pieces = pieces.groupBy("sensor_id", "_day", "_from").agg(F.max("_to").alias("_to"))
    earlier = Window.partitionBy("sensor_id", "_day").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    covered = pieces.withColumn("_from", F.greatest("_from", F.max("_to").over(earlier))).where("_from < _to")
    down = covered.groupBy("sensor_id", F.trunc("_day", "month").alias("month")).agg(
        F.sum(minutes_between("_from", "_to")).alias("downtime_minutes"))
    failures = used.groupBy("sensor_id", F.trunc(F.to_date("_from"), "month").alias("month")).agg(
        F.count_distinct("_from").alias("n_failures"))
    month_end = F.least(F.add_months("month", 1).cast("timestamp_ntz"), t)
    length = minutes_between(F.col("month").cast("timestamp_ntz"), month_end)
    return down.join(failures, ["sensor_id", "month"], "left").select(
        "sensor_id", "month", "downtime_minutes", F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"),
        F.greatest(F.lit(0.0), 1 - F.col("downtime_minutes") / length).alias("availability"))
