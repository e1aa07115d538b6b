"""Shared steps of the corpus operators: stored intermediates and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from lineqa.session import scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, in the session's shared checkpoint folder."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then read files that outlive any executor, instead of repeating the work.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, component) per linked node.

    A component is named by its smallest node. Each pass takes the smallest
    name among a node's neighbours and then that name's own name, so the number
    of passes grows with the logarithm of a component's width. Names are
    pre-aggregated before each shuffle, hence a node may have any number of links.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    names = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                   .withColumnRenamed("a", "node"), "names")
    while True:
        near = (both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = names.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        of_name = names.select(F.col("node").alias("lower"), F.col("component").alias("lowest"))
        new = stored(lower.join(of_name, "lower", "left")
                     .select("node", F.coalesce("lowest", "lower").alias("component"),
                             (F.coalesce("lowest", "lower") != F.col("component")).alias("moved")), "names")
        names = new.select("node", "component")
        if not new.where("moved").limit(1).count():
            return names
