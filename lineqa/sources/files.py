"""Stored-file listings.

A listing has the ``binaryFile`` shape: path, modification_time, length,
content. On a cluster it comes from ``spark.read.format("binaryFile")`` over
an object-store prefix (see :func:`list_files`); a saved listing table has
the same columns. Helpers here derive keys, folders and labels from paths
with built-in string functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineqa.functions.columns import IMAGE_SUFFIXES

# Default store layout: upload images under <root>uploads/<company>/<upload>/<folder>/<file>,
# camera images under <root>input/<file>.
DEFAULT_ROOT = "s3a://plant-inbox/"


def list_files(spark: SparkSession, prefix: str, with_content: bool = True) -> DataFrame:
    """List every file below a prefix as a binaryFile table."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix))
    return df if with_content else df.drop("content")


def has_image_suffix(path: Column) -> Column:
    lowered = F.lower(path)
    cond = F.lit(False)
    for suffix in IMAGE_SUFFIXES:
        cond = cond | lowered.endswith(suffix)
    return cond


def key_of(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """The path without the store root."""
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def segment(key: Column, i: int) -> Column:
    """1-based '/'-separated segment of a key, NULL when absent."""
    parts = F.split(key, "/")
    return F.when(F.size(parts) >= i, F.element_at(parts, i))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def upload_image_parts(df: DataFrame, root: str = DEFAULT_ROOT, path_col: str = "path") -> DataFrame:
    """Add company, upload_id, folder and file (last segment) of paths shaped
    <root>uploads/<company>/<upload>/<folder>/.../<file>. Other paths get NULLs."""
    key = key_of(F.col(path_col), root)
    parts = F.split(key, "/")
    shaped = F.col(path_col).startswith(root + "uploads/") & (F.size(parts) >= 5)
    return (df.withColumn("company", F.when(shaped, parts[1]))
              .withColumn("upload_id", F.when(shaped, parts[2]))
              .withColumn("folder", F.when(shaped, parts[3]))
              .withColumn("file", F.when(shaped, F.element_at(parts, -1))))


def labelled_images(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Images filed under an 'ok' or 'defect' folder of an upload. The folder
    name, lower-cased, is the label."""
    df = upload_image_parts(files, root)
    label = F.lower(F.col("folder"))
    return (df.where(label.isin("ok", "defect") & has_image_suffix(F.col("path"))
                     & (F.length("file") > 0))
              .withColumn("label", label))


def inbox_images(files: DataFrame, root: str = DEFAULT_ROOT, inbox: str = "input/") -> DataFrame:
    """Camera images dropped in the inbox prefix."""
    return files.where(F.col("path").startswith(root + inbox) & has_image_suffix(F.col("path")))
