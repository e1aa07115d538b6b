"""Stored tables that jobs only ever add to.

Nothing here overwrites or deletes. A job that is run again, or that died half
way, leaves the readable content as one complete run would have: rows with a
key are appended only when the key is new, and groups (uploads) are written as
a new version that readers see once its commit row exists.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineqa.session import scratch_path


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """``out_dir``, or a new folder below the session's shared folder when none is given."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, f"out-{uuid.uuid4().hex}")


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table, empty when nothing has been written yet. Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def save_once(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new shared folder and read it from there,
    so that several uses see the same rows and compute them once."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the rows whose key is not stored yet and return the stored table.
    NULL keys equal each other. ``df`` must not repeat a key."""
    spark = df.sparkSession
    old = read_stored(spark, path, df.schema).select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys]
    df.join(old, same, "left_anti").write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_stored(spark, path, df.schema).select(*df.columns)


def store_latest(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Store rows by key and return the newest row of every key.

    Rows that differ from what is stored are added as a new version, so a rerun
    over changed input shows the new values, and one over equal input adds
    nothing. NULL keys equal each other. ``df`` must not repeat a key.
    """
    spark, schema = df.sparkSession, StructType([*df.schema.fields]).add("stored_in", "string")
    others = [c for c in df.columns if c not in keys]

    def newest() -> DataFrame:
        rows = read_stored(spark, path, schema).groupBy(*keys).agg(F.max_by(F.struct(*others), "stored_in").alias("_row"))
        return rows.select(*keys, "_row.*").select(*df.columns)

    run = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    old = newest().select(*[F.col(c).alias(f"_old_{c}") for c in df.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in df.columns]
    df.join(old, same, "left_anti").withColumn("stored_in", F.lit(run)).write.mode("append").parquet(path)
    return newest()


def write_groups(df: DataFrame, path: str, by: str) -> DataFrame:
    """Store every group of ``df`` as its newest version and return the stored table.

    A rerun replaces what readers see of a group instead of adding copies, and
    other groups stay as they are. The commit rows are written last, so groups
    of a run that failed are never seen. Each run has one folder, in which the
    rows of a group lie together: the number of files follows the rows, not the
    groups, and a filter on ``by`` still skips most of them.
    """
    spark = df.sparkSession
    run = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.hint("rebalance", by).sortWithinPartitions(by).write.parquet(f"{path}/run_id={run}")
    written = spark.read.schema(df.schema).parquet(f"{path}/run_id={run}")
    written.select(by).distinct().withColumn("run_id", F.lit(run)).write.mode("append").parquet(f"{path}_commits")
    return read_groups(spark, path, by, df.schema)


def read_groups(spark: SparkSession, path: str, by: str, schema: StructType) -> DataFrame:
    """The newest committed version of every group written by :func:`write_groups`."""
    commits = read_stored(spark, f"{path}_commits", f"`{by}` string, run_id string")
    newest = commits.groupBy(F.col(by).alias("_by")).agg(F.max("run_id").alias("_run"))
    runs = [r["_run"] for r in newest.select("_run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], schema)
    rows = (spark.read.schema(StructType([*schema.fields]).add("run_id", "string")).option("basePath", path)
            .parquet(*[f"{path}/run_id={run}" for run in runs]))
    if len(runs) > 1:
        rows = rows.join(newest, (F.col("run_id") == F.col("_run")) & F.col(by).eqNullSafe(F.col("_by")), "left_semi")
    return rows.select(*schema.names)
