"""Feature selection per upload reads the cleaned readings of an upload from one place."""

import datetime as dt

from pyspark.sql import functions as F

from lineqa.operators import features as ft
from lineqa.plans import features
from lineqa.sources.tables import READING_SCHEMA


def test_an_uploads_readings_are_stored_together(spark, scratch, monkeypatch):
    """Forty uploads of twenty readings each, all made up for the test; the torque tells the failures."""
    names = [c.split()[0] for c in READING_SCHEMA.split(", ")]
    rows = []
    for i in range(800):
        known = {"reading_id": i, "upload_id": f"s{i % 40}", "sensor_id": "m1", "udi": i, "received_at": dt.datetime(2025, 5, 1),
                 "air_temperature_k": 300.0 + i % 7, "process_temperature_k": 310.0, "rotational_speed_rpm": 1500,
                 "torque_nm": 40.0 + 20 * (i // 40 % 2), "tool_wear_min": 5, "machine_failure": i // 40 % 2}
        rows.append(tuple(known.get(n) for n in names))
    spark.createDataFrame(rows, READING_SCHEMA).repartition(4).write.parquet(f"{scratch}/sensor_readings.parquet")
    scored, score = [], ft.score_candidates
    monkeypatch.setattr(ft, "score_candidates", lambda df, *args, **how: scored.append(df) or score(df, *args, **how))
    found = features.upload_feature_selection(spark, scratch)
    assert found.where("rank = 1").select("upload_id").distinct().count() == 40
    places = scored[0].select("upload_id", F.input_file_name().alias("file")).distinct().collect()
    assert len(places) == 40 and all(r["file"] for r in places)
