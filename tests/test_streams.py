"""Reading streams: restarts, late and re-sent rows, empty batches and open windows."""

import datetime as dt

from lineqa.sources.tables import READING_SCHEMA
from lineqa.streaming import readings as rs

DAY = dt.datetime(2025, 5, 1, 8, 0)


def reading(spark, *rows):
    """Readings of (id, minutes after 8:00, torque); everything else is made up for the test."""
    names = [c.split()[0] for c in READING_SCHEMA.split(", ")]
    out = []
    for key, minutes, torque in rows:
        at = DAY + dt.timedelta(minutes=minutes)
        known = {"reading_id": key, "upload_id": "s1", "sensor_id": "m1", "udi": key, "torque_nm": torque,
                 "reading_time": f"{at:%Y-%m-%d %H:%M:%S}", "received_at": at, "machine_failure": key % 2}
        out.append(tuple(known.get(n) for n in names))
    return spark.createDataFrame(out, READING_SCHEMA)


def test_late_rows_are_kept_and_copies_dropped(spark, scratch):
    rs.process_ingest_batch(reading(spark, (1, 600, 5.0), (2, 601, -0.0)), 0, scratch)
    late = reading(spark, (3, 0, 1.0), (1, 600, 5.0), (2, 601, 0.0), (3, 0, 1.0))
    for _ in range(2):
        rs.process_ingest_batch(late, 1, scratch)
    rs.process_ingest_batch(late.limit(0), 2, scratch)
    assert sorted(r["reading_id"] for r in rs.ingested(spark, scratch).collect()) == [1, 2, 3]


def test_windows_survive_empty_and_replayed_batches(spark, scratch):
    batches = [reading(spark, (1, 0, 5.0), (2, 5, float("nan"))), reading(spark, (9, 0, 1.0)).limit(0),
               reading(spark, (2, 5, float("nan")), (3, 9, 7.0)), reading(spark, (4, 300, 2.0))]
    for i, batch in enumerate(batches):
        rs.process_window_batch(batch, i, scratch)
        rs.process_window_batch(batch, i, scratch)
    found = {(r["window_start"], r["n_readings"], r["n_failures"], r["max_torque"]) for r in rs.windows(spark, scratch).collect()}
    assert found == {(DAY, 3, 2, 7.0), (DAY + dt.timedelta(minutes=300), 1, 0, 2.0)}
    assert rs.windows(spark, scratch, include_open=False).count() == 1


def test_restart_reads_nothing_twice(spark, sf0001, scratch):
    source = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    source.orderBy("received_at").write.parquet(f"{scratch}/in")
    for _ in range(2):
        rs.start_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", available_now=True,
                        files_per_batch=2).awaitTermination()
    assert rs.ingested(spark, f"{scratch}/out").count() == source.distinct().count()


def test_ingest_writes_no_folder_per_upload(spark, scratch):
    from pyspark.sql import functions as F
    many = reading(spark, *[(i, i, 1.0) for i in range(200)]).withColumn("upload_id", F.col("udi").cast("string"))
    rs.process_ingest_batch(many, 0, scratch)
    stored = rs.ingested(spark, scratch)
    assert stored.select("upload_id").distinct().count() == 200 and len(stored.inputFiles()) < 30
