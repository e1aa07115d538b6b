"""Forecast laws on small series built here: constant series repeat their last value."""

import datetime as dt

from pyspark.sql import functions as F

from lineqa.operators import forecast as fc


def test_constant_series_repeat_last_value(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [("up", start + dt.timedelta(minutes=i), i, 1.0) for i in range(30)]
    rows += [("down", start + dt.timedelta(minutes=i), 100 + i, 0.0) for i in range(30)]
    rows += [("short", start, 500, 1.0), ("short", start + dt.timedelta(minutes=1), 501, 0.0)]
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz, id long, y double")
    out = {r["g"]: r for r in fc.fit_forecast(df, "g", "ts", "id", "y", 1, 1, 5).collect()}
    assert out["up"]["forecast"] == [1.0] * 5
    assert out["down"]["forecast"] == [0.0] * 5
    assert out["short"]["n_points"] == 2 and out["short"]["forecast"] == [0.0] * 5
    assert out["up"]["last_ts"] == start + dt.timedelta(minutes=29)


def test_ar_signal_is_followed(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    y = np.cumsum(0.6 * np.sin(np.arange(400) / 3.0) + rng.normal(scale=0.05, size=400))
    start = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("m", start + dt.timedelta(minutes=i), i, float(v)) for i, v in enumerate(y)],
                               "g string, ts timestamp_ntz, id long, y double")
    row = fc.fit_forecast(df, "g", "ts", "id", "y", 1, 1, 3).first()
    assert row["n_points"] == 400
    assert all(np.isfinite(row["forecast"]))
    assert abs(row["forecast"][0] - y[-1]) < 2.0
