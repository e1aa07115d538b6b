"""Jobs that store their results: a second run adds nothing, and the stored tables read back."""

import pytest

from lineqa.operators.store import append_new, read_stored, store_latest, write_groups
from lineqa.plans import  kpi, readings


def rows(df):
    return sorted(map(str, df.collect()))


def test_append_new_keeps_null_keys_once(spark, scratch):
    first = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    more = spark.createDataFrame([(1, None), (None, "c")], "k int, v string")
    append_new(first, f"{scratch}/t", ["k", "v"])
    assert append_new(more, f"{scratch}/t", ["k", "v"]).count() == 3
    assert append_new(more, f"{scratch}/t", ["k", "v"]).count() == 3


def test_newest_version_of_a_group_replaces_the_older_one(spark, scratch):
    schema = "upload_id string, x int"
    write_groups(spark.createDataFrame([("007", 1), ("007", 1), ("b", 2), (None, 5)], schema), f"{scratch}/g", "upload_id")
    out = write_groups(spark.createDataFrame([("007", 3)], schema), f"{scratch}/g", "upload_id")
    assert {tuple(r) for r in out.collect()} == {("007", 3), ("b", 2), (None, 5)}


def test_uncommitted_rows_are_not_seen(spark, scratch):
    schema = "upload_id string, x int"
    write_groups(spark.createDataFrame([("a", 1)], schema), f"{scratch}/g", "upload_id")
    # Made up for the test: what a run that died before its commit leaves behind.
    (spark.createDataFrame([("a", 9, "99990101-dead")], f"{schema}, run_id string")
     .write.mode("append").partitionBy("run_id", "upload_id").parquet(f"{scratch}/g"))
    out = write_groups(spark.createDataFrame([("b", 2)], schema), f"{scratch}/g", "upload_id")
    assert {tuple(r) for r in out.collect()} == {("a", 1), ("b", 2)}


def test_files_follow_the_rows_and_not_the_groups(spark, scratch):
    many = spark.range(300).selectExpr("cast(id as string) upload_id", "cast(id as int) x")
    out = write_groups(many, f"{scratch}/g", "upload_id")
    assert out.count() == 300 and len(out.inputFiles()) < 30


def test_other_read_errors_are_raised(spark, scratch):
    with open(f"{scratch}/broken.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_stored(spark, f"{scratch}/broken.parquet", "x int").collect()


def test_store_latest_shows_changed_rows_and_adds_no_copies(spark, scratch):
    schema, path = "k int, v double", f"{scratch}/latest"
    store_latest(spark.createDataFrame([(1, 1.0), (None, 2.0), (3, None)], schema), path, ["k"])
    changed = spark.createDataFrame([(1, 5.0), (None, 2.0), (3, None)], schema)
    for _ in range(2):
        assert {tuple(r) for r in store_latest(changed, path, ["k"]).collect()} == {(1, 5.0), (None, 2.0), (3, None)}
    assert spark.read.parquet(path).count() == 4


def test_dashboard_follows_new_readings(spark, sf0001, scratch):
    """The first run sees only some of the readings, as before later ones came in."""
    for name in ("sensor_readings", "repair_log"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.where("udi % 3 = 0") if name == "sensor_readings" else table).write.parquet(f"{scratch}/early/{name}.parquet")
    kpi.kpi_dashboard(spark, f"{scratch}/early", out_dir=f"{scratch}/out")
    assert rows(kpi.kpi_dashboard(spark, sf0001, out_dir=f"{scratch}/out")) == rows(kpi.kpi_dashboard(spark, sf0001))
