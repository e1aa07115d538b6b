"""Sensor reading streams: de-duplicated ingest and event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineqa.functions.expr import finite_or_null, parse_reading_time
from lineqa.operators.store import read_stored
from lineqa.sources.tables import READING_SCHEMA


def reading_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    return spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _keyed(batch: DataFrame) -> DataFrame:
    """Distinct rows with ``row_key``, a digest of all columns. Adding 0.0 makes -0.0 and 0.0 equal."""
    texts = [(F.col(c) + F.lit(0.0) if t == "double" else F.col(c)).cast("string").alias(c) for c, t in batch.dtypes]
    return batch.distinct().withColumn("row_key", F.sha2(F.to_json(F.struct(*texts)), 256))


def _write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Store one micro-batch's rows; replaying the batch replaces them."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partition_by).parquet(path))


INGESTED = ("reading_id bigint, upload_id string, sensor_id string, udi int, reading_ts timestamp_ntz, "
            "received_at timestamp_ntz, torque_nm double, machine_failure int")


def process_ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the rows of one micro-batch that no earlier batch had.

    A copy equals its original in every column, received_at included, so only
    the keys of the batch's own receipt days are looked up. Rows may arrive
    however late: none is dropped for its age.
    """
    out = out_dir.rstrip("/")
    day = F.to_date("received_at")
    first, last = batch.agg(F.min(day), F.max(day)).first()
    if first is None and batch.isEmpty():
        return
    earlier = read_stored(batch.sparkSession, f"{out}/row_keys", "row_key string, batch_id bigint, received_on date")
    earlier = earlier.where((F.col("batch_id") != batch_id)
                            & (F.col("received_on").between(F.lit(first), F.lit(last)) | F.col("received_on").isNull()))
    fresh = _keyed(batch).join(earlier.select("row_key"), "row_key", "left_anti").persist()
    try:
        rows = fresh.select("reading_id", "upload_id", "sensor_id", "udi",
                            parse_reading_time("reading_time").alias("reading_ts"), "received_at", "torque_nm",
                            "machine_failure")
        # Rows of an upload lie together, without a folder each: uploads grow with the readings.
        _write_batch(rows.hint("rebalance", "upload_id").sortWithinPartitions("upload_id"), f"{out}/readings", batch_id)
        keys = fresh.select("row_key", day.alias("received_on"))
        _write_batch(keys.hint("rebalance", "received_on"), f"{out}/row_keys", batch_id, "received_on")
    finally:
        fresh.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = False,
                 interval: str = "10 seconds", files_per_batch: int = 1000) -> StreamingQuery:
    """Ingest readings, dropping re-sent copies, into ``readings``, partitioned by batch."""
    writer = reading_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(
        lambda df, bid: process_ingest_batch(df, bid, out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings stored so far."""
    schema = f"{INGESTED}, batch_id bigint"
    return read_stored(spark, f"{out_dir.rstrip('/')}/readings", schema).drop("batch_id")


WINDOW_MINUTES = 10
LATE_AFTER = "2 hours"


def _window_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with a parsed event time, their 10-minute window, and the
    per-row lateness rule: received more than 2 hours after the window end."""
    ts = parse_reading_time("reading_time")
    w = F.window(ts.cast("timestamp"), f"{WINDOW_MINUTES} minutes")
    rows = df.withColumn("_w", w).where(F.col("_w").isNotNull())
    rows = rows.withColumn("window_start", F.col("_w.start").cast("timestamp_ntz")).withColumn(
        "window_end", F.col("_w.end").cast("timestamp_ntz"))
    return rows.where(~(F.col("received_at") > F.col("window_end") + F.expr(f"INTERVAL {LATE_AFTER}")))


WINDOWS = ("sensor_id string, window_start timestamp_ntz, window_end timestamp_ntz, n_readings bigint, "
           "n_failures bigint, max_torque double")


def _last_batch(spark: SparkSession, out: str, before: int | None = None):
    """Id and latest receipt time of the last finished batch (before a given one), or None."""
    progress = read_stored(spark, f"{out}/progress", "high timestamp_ntz, batch_id bigint")
    if before is not None:
        progress = progress.where(F.col("batch_id") < before)
    return progress.orderBy(F.col("batch_id").desc()).first()


def process_window_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Fold one micro-batch into the open windows and emit those that can no longer change.

    Rows arrive in received_at order and a late row is decided by its own
    received_at, so once the stream's received_at passes a window's end plus
    2 hours the window is final. Open windows and output are stored by
    batch_id, so a replayed batch replaces its own rows; the progress row comes
    last. Re-sent copies share every column, received_at included, so a copy
    can only straddle a batch boundary at the latest receipt time; only those
    rows' keys are carried on.
    """
    spark = batch.sparkSession
    out = out_dir.rstrip("/")
    last = _last_batch(spark, out, before=batch_id)
    times = [t for t in (batch.agg(F.max("received_at")).first()[0], last and last["high"]) if t is not None]
    if not times:
        return
    high = F.lit(max(times)).cast("timestamp_ntz")
    previous = F.col("batch_id") == F.lit(last["batch_id"] if last else -1)
    seen = read_stored(spark, f"{out}/seen", "row_key string, received_at timestamp_ntz, batch_id bigint")
    seen = seen.where(previous).drop("batch_id")
    state = read_stored(spark, f"{out}/state", f"{WINDOWS}, batch_id bigint").where(previous).drop("batch_id")
    # Kept, as the windows are worked out again after the state that they read from has grown.
    keyed = _keyed(batch).select("row_key", "sensor_id", "reading_time", "received_at", "torque_nm", "machine_failure").persist()
    rows = _window_rows(keyed.join(seen.select("row_key"), "row_key", "left_anti"))
    partial = rows.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("machine_failure") == 1).alias("n_failures"),
        F.max(finite_or_null("torque_nm")).alias("max_torque"))
    merged = state.unionByName(partial).groupBy("sensor_id", "window_start", "window_end").agg(
        F.sum("n_readings").alias("n_readings"), F.sum("n_failures").alias("n_failures"),
        F.max("max_torque").alias("max_torque")).persist()
    try:
        final = F.col("window_end") + F.expr(f"INTERVAL {LATE_AFTER}") < high
        boundary = keyed.select("row_key", "received_at").unionByName(seen).where(F.col("received_at") == high)
        _write_batch(boundary.distinct(), f"{out}/seen", batch_id)
        _write_batch(merged.where(~final), f"{out}/state", batch_id)
        _write_batch(merged.where(final), f"{out}/windows", batch_id)
        _write_batch(spark.range(1).select(high.alias("high")), f"{out}/progress", batch_id)
    finally:
        merged.unpersist()
        keyed.unpersist()


def batch_windows(readings: DataFrame) -> DataFrame:
    """The same windows computed over a whole table at once (the batch form)."""
    rows = _window_rows(readings.distinct())
    return rows.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("machine_failure") == 1).alias("n_failures"),
        F.max(finite_or_null("torque_nm")).alias("max_torque")).withColumn("alert", F.col("n_failures") >= 1)


def start_windows(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = False,
                  interval: str = "10 seconds", files_per_batch: int = 1000) -> StreamingQuery:
    stream = reading_stream(spark, source_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_window_batch(df, bid, out_dir)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def windows(spark: SparkSession, out_dir: str, include_open: bool = True) -> DataFrame:
    """Emitted windows, plus (optionally) those still open after the last batch."""
    out = out_dir.rstrip("/")
    schema = f"{WINDOWS}, batch_id bigint"
    found = read_stored(spark, f"{out}/windows", schema)
    last = _last_batch(spark, out)
    if include_open and last:
        found = found.unionByName(read_stored(spark, f"{out}/state", schema).where(F.col("batch_id") == last["batch_id"]))
    return found.drop("batch_id").withColumn("alert", F.col("n_failures") >= 1)
