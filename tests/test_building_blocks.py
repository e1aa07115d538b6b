"""Boundary rules of the operators on small rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineqa.functions import png
from lineqa.functions.expr import hash_key, json_number, parse_reading_time
from lineqa.operators import features as ft
from lineqa.operators import images as im
from lineqa.operators import kpi, readings


def test_png_round_trip_and_damage():
    rgb = (np.arange(5 * 7 * 3) % 256).astype(np.uint8).reshape(5, 7, 3)
    data = png.encode_png(rgb)
    assert np.array_equal(png.decode_png(data), rgb)
    assert png.sniff_format(data) == "png"
    assert png.decode_png(data[: len(data) // 2]) is None
    assert png.decode_png(b"") is None
    assert png.decode_png(b"not an image at all") is None


def test_resize_keeps_constant_image():
    img = np.full((4, 6, 3), 200, np.uint8)
    out = png.resize_bilinear(img, 9)
    assert out.shape == (9, 9, 3) and np.allclose(out, 200)


def test_reading_time_formats(spark):
    df = spark.createDataFrame([(" 2025-03-07 20:19:59 ",), ("2025-03-07T20:19:59.450658",), ("3/7/2025 20:19",),
                                ("2025-02-30 10:00:00",), ("N/A",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_reading_time("s")).collect()]
    assert got[:3] == [dt.datetime(2025, 3, 7, 20, 19, 59), dt.datetime(2025, 3, 7, 20, 19, 59, 450658),
                       dt.datetime(2025, 3, 7, 20, 19)]
    assert got[3:] == [None] * 4


def test_hash_key_matches_md5_prefix(spark):
    import hashlib
    got = spark.range(1).select(hash_key(F.lit(7))).first()[0]
    assert got == int(hashlib.md5(b"42:7").hexdigest()[:8], 16)


def test_json_number_rejects_non_numbers(spark):
    df = spark.createDataFrame([('{"a": 1.5}',), ('{"a": "x"}',), ('{"a": 1',), (None,), ('{}',)], "j string")
    assert [r[0] for r in df.select(json_number("j", "a")).collect()] == [1.5, None, None, None, None]


def test_pair_division_by_zero_and_boundary(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (2, 1.0, -1e-6), (3, float("inf"), 1.0)], "reading_id long, a double, b double")
    long = {(r["reading_id"], r["feature_name"]): r["value"] for r in ft.long_candidates(df, ft.pair_candidates(["a", "b"])).collect()}
    assert long[(1, "a_div_b")] == pytest.approx(1e6)
    assert long[(2, "a_div_b")] is None
    assert long[(3, "a_x_b")] is None


def test_constant_feature_scores_zero(spark):
    df = spark.createDataFrame([(i, 5.0, float(i), i % 2) for i in range(10)], "reading_id long, a double, b double, y int")
    scores = {r["feature_name"]: r["score"] for r in ft.score_candidates(df, [ft.Candidate("a", 0, "a", F.col("a"))], ["y"]).collect()}
    assert scores == {"a": 0.0}


def test_collinear_rule_drops_both_in_chain(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=400)
    c = rng.normal(size=400)
    b = a + c
    df = spark.createDataFrame([(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)], "a double, b double, c double")
    dropped = ft.collinear_drops(df, [("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))], 0.6)
    assert dropped == {"b", "c"}


def test_formula_features_skip_and_name(spark):
    df = spark.createDataFrame([(1, 2.0, 0.0)], "reading_id long, x double, y double")
    out, skipped, lineage = ft.formula_features(df, ["$0 / $1", "$0 * 2", "$5 + 1", "$0 +"], ["x", "y"])
    got = {r["feature_name"]: r["value"] for r in out.collect()}
    assert got == {"$0_div_$1": None, "$0_mul_2": 4.0}
    assert [s for s, _ in skipped] == ["$5 + 1", "$0 +"]
    assert ("$0_div_$1", "$0 / $1") in lineage


def test_task_type_twenty_vs_twentyone(spark):
    df = spark.createDataFrame([(float(i), float(i % 21)) for i in range(40)], "a double, b double")
    df = df.withColumn("a", F.col("a") % 20)
    got = {r["column_name"]: r["task"] for r in readings.infer_task_type(df, ["a", "b"]).collect()}
    assert got == {"a": "classification", "b": "regression"}


def test_first_pass_rate_empty_and_nulls(spark):
    df = spark.createDataFrame([("u", 0), ("u", None), ("u", 1), ("u", 0)], "upload_id string, machine_failure int")
    r = kpi.first_pass_rate(df).first()
    # The repeated (u, 0) row counts once; the NULL flag counts only in the denominator.
    assert (r["n_products"], r["n_passed"]) == (3, 1)
    assert r["first_pass_rate"] == pytest.approx(1 / 3)


def test_stand_in_label_decided_before_rounding(spark):
    df = spark.createDataFrame([(0.025,), (0.0250020,)], "dark double")
    out = df.select(im.stand_in_p_ok(F.col("dark")).alias("p")).collect()
    assert out[0]["p"] >= 0.5
    p = out[1]["p"]
    assert p < 0.5 and round(p, 4) == 0.5


def test_mtbf_default_under_two_failures(spark):
    df = spark.createDataFrame([("m", dt.datetime(2025, 1, 1), None, None)],
                               "sensor_id string, failure_timestamp timestamp_ntz, resolved_timestamp timestamp_ntz, source string")
    assert kpi.mtbf(df).first()["mtbf_minutes"] == 180.0
