"""Image inbox stream: register each new file, score and explain decodable
images, route originals and overlays, log predictions, dead-letter failures
and report each batch's error rate."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineqa.operators import images as im
from lineqa.operators.store import read_stored
from lineqa.sources import files as fs

FILE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
# Share of failed files per batch above which the batch is flagged.
ERROR_RATE_GOAL = 0.01


def _write(df: DataFrame, path: str, partition_by=("batch_id",)) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, root: str = fs.DEFAULT_ROOT) -> None:
    """One micro-batch: every output is keyed by batch_id and overwritten as a
    whole, so replaying the batch after a failure leaves one copy."""
    out = out_dir.rstrip("/")
    inbox = fs.inbox_images(batch, root).withColumn("_info", im.image_info(F.col("content")))
    inbox = inbox.withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if inbox.isEmpty():
            return
        upload_id = f"stream_b{batch_id}"
        registered = inbox.select(F.col("path").alias("image_path"), F.lit(upload_id).alias("upload_id"),
                                  F.col("_info.width").alias("width"), F.col("_info.height").alias("height"),
                                  F.col("_info.format").alias("format"), "modification_time", "batch_id")
        errors = inbox.where(~F.col("_info.readable")).select(
            F.col("path").alias("image_path"), F.when(F.col("length") == 0, "empty").otherwise("undecodable").alias("error"),
            "length", "modification_time", "batch_id")
        good = inbox.where(F.col("_info.readable"))
        p_ok = im.stand_in_p_ok(F.col("_info.dark"))
        scored = (good.withColumn("p_ok", p_ok)
                  .withColumn("prediction", F.when(F.col("p_ok") >= 0.5, "ok").otherwise("defect")))
        predictions = scored.select(F.col("path").alias("image_path"), "prediction",
                                    F.round("p_ok", 4).alias("probability"),
                                    (F.lit(1.0) - F.col("p_ok")).alias("defect_probability"), "modification_time",
                                    "batch_id")
        routed = im.route(good).withColumn("batch_id", F.lit(batch_id))
        counts = inbox.agg(F.count(F.lit(1)).alias("n_files"), F.count_if(~F.col("_info.readable")).alias("n_errors"))
        rate = counts.select(F.lit(batch_id).alias("batch_id"), "n_files", "n_errors",
                             (F.col("n_errors") / F.col("n_files")).alias("error_rate"))
        rate = rate.withColumn("above_goal", F.col("error_rate") > ERROR_RATE_GOAL)
        upload_row = batch.sparkSession.createDataFrame(
            [(upload_id, "image", batch_id)], "upload_id string, file_type string, batch_id long")
        _write(registered, f"{out}/image_catalog")
        _write(predictions, f"{out}/predictions")
        _write(routed, f"{out}/routed", ("batch_id", "prediction", "kind"))
        _write(errors, f"{out}/dead_letter")
        _write(rate, f"{out}/error_rates")
        # The upload row is written last: it marks the batch as complete.
        _write(upload_row, f"{out}/uploads")
    finally:
        inbox.unpersist()


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = False,
          interval: str = "10 seconds", files_per_batch: int = 1000) -> StreamingQuery:
    """Start the inbox stream over a landing folder of file-listing batches.

    ``available_now`` drains what has arrived and stops (for scheduled
    runs); otherwise the folder is polled every ``interval``.
    """
    stream = (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def registered(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_stored(spark, f"{out_dir}/image_catalog", "image_path string, upload_id string, width int, height int, "
                 "format string, modification_time timestamp_ntz, batch_id long")


def predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_stored(spark, f"{out_dir}/predictions", "image_path string, prediction string, probability double, "
                 "defect_probability double, modification_time timestamp_ntz, batch_id long")


def dead_letter(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_stored(spark, f"{out_dir}/dead_letter", "image_path string, error string, length bigint, "
                 "modification_time timestamp_ntz, batch_id long")


def error_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_stored(spark, f"{out_dir}/error_rates", "batch_id long, n_files long, n_errors long, error_rate double, "
                 "above_goal boolean")
