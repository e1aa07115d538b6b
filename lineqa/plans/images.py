"""Image jobs over the stored-file listing: catalog, labels, samples and
splits, scoring, logging, routing and explanations."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineqa.functions.expr import hash_key, lower_trim
from lineqa.operators import images as im
from lineqa.operators.sequence import number_rows
from lineqa.operators.store import append_new, output_dir, save_once, store_latest
from lineqa.plans.sqlparts import hash_key as sql_hash
from lineqa.sources import files as fs
from lineqa.sources.tables import read_table

ROOT = fs.DEFAULT_ROOT


def _files(spark, data_dir):
    return read_table(spark, data_dir, "image_files")


def _labelled(spark, data_dir):
    return fs.labelled_images(_files(spark, data_dir))


def _decodable_labelled(spark, data_dir):
    df = im.with_info(_labelled(spark, data_dir))
    return df.where(F.col("_info.readable"))


# SQL fragments: path split into key segments.
_KEY = f"substr(path, {len(ROOT) + 1})"
_IMG = "(lower(path) LIKE '%.png' OR lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg')"
_LABELLED_SQL = f"""SELECT path, modification_time, split_part({_KEY}, '/', 3) AS upload_id,
  lower(split_part({_KEY}, '/', 4)) AS label FROM image_files
  WHERE path LIKE '{ROOT}uploads/%' AND len(string_split({_KEY}, '/')) >= 5
    AND lower(split_part({_KEY}, '/', 4)) IN ('ok', 'defect') AND {_IMG}"""


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files with their top-level folder, upload id and kind."""
    df = _files(spark, data_dir).where(~F.col("path").endswith("/"))
    key = fs.key_of(F.col("path"), ROOT)
    top = F.split(key, "/")[0]
    lowered = F.lower(key)
    kind = (F.when(fs.has_image_suffix(key), "image").when(lowered.endswith(".csv"), "csv").otherwise("other"))
    return df.select(key.alias("key"), top.alias("top_folder"),
                     F.when(top == "uploads", fs.segment(key, 3)).alias("upload_id"), kind.alias("kind"), "length")


FILE_MANIFEST_SQL = f"""
SELECT {_KEY} AS key, split_part({_KEY}, '/', 1) AS top_folder,
  CASE WHEN split_part({_KEY}, '/', 1) = 'uploads' THEN nullif(split_part({_KEY}, '/', 3), '') END AS upload_id,
  CASE WHEN {_IMG} THEN 'image' WHEN lower(path) LIKE '%.csv' THEN 'csv' ELSE 'other' END AS kind, length
FROM image_files WHERE path NOT LIKE '%/'
"""


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel width, height and format of each stored file, from its bytes."""
    return im.metadata(_files(spark, data_dir))


def labelled_image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable labelled images with their class index: 0 for defect, 1 for ok, whichever classes are there."""
    return _decodable_labelled(spark, data_dir).select("path", "label", (F.col("label") == "ok").cast("int").alias("label_index"))


def image_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable file scored ok/defect by the stand-in scorer."""
    return im.score(_files(spark, data_dir)).select(
        "path", F.col("probability").alias("p_ok_rounded"), "defect_probability", F.col("prediction").alias("label"))


def _inbox(spark, data_dir):
    return fs.inbox_images(_files(spark, data_dir))


def prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One log record per decodable inbox image, appended once to
    ``prediction_log``; each run also exports the whole log as CSV."""
    out = output_dir(spark, out_dir)
    records = save_once(im.prediction_log(_inbox(spark, data_dir)), "predictions")
    log = append_new(records, f"{out}/prediction_log", ["saved_filename"])
    log.write.csv(f"{out}/prediction_log_csv/{uuid.uuid4().hex}", header=True)
    return log


def latest_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most recent prediction log records, newest first."""
    log = im.prediction_log(_inbox(spark, data_dir))
    w = Window.orderBy(F.col("ts").desc(), F.col("filename"))
    return (log.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
            .select("position", "ts", "filename", "prediction", "probability"))


def route_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inbox images filed by predicted class, originals and overlays apart, in
    ``routed`` (partitioned by prediction and kind)."""
    return append_new(im.route(_inbox(spark, data_dir)), f"{output_dir(spark, out_dir)}/routed", ["path", "kind"],
                      ("prediction", "kind"))


def activation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grad-CAM style map of the scorer for every decodable image."""
    return im.heatmaps(_files(spark, data_dir)).select("path", "height", "width", "heatmap")


def heatmap_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable image blended with its coloured heat map, as PNG bytes."""
    return im.heatmaps(_files(spark, data_dir)).select("path", "overlay")


def background_sample(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first n decodable labelled images by path."""
    df = _decodable_labelled(spark, data_dir).select("path")
    w = Window.orderBy("path")
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n).select("position", "path")


def attributions(spark: SparkSession, data_dir: str, size: int = 16) -> DataFrame:
    """Where each image's defect probability comes from, against the background sample."""
    files = _files(spark, data_dir)
    cells = save_once(im.dark_cells(files, size), "dark-cells")
    return im.score_attributions(cells, cells.join(background_sample(spark, data_dir), "path", "left_semi"), size)


def gallery_per_label(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n newest labelled images of each label."""
    w = Window.partitionBy("label").orderBy(F.col("modification_time").desc(), F.col("path"))
    df = _labelled(spark, data_dir).withColumn("gallery_no", F.row_number().over(w).cast("int"))
    return df.where(F.col("gallery_no") <= n).select("label", "gallery_no", "path", "modification_time")


GALLERY_PER_LABEL_SQL = f"""
SELECT label, CAST(gallery_no AS INTEGER) AS gallery_no, path, modification_time FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY modification_time DESC, path) AS gallery_no
  FROM ({_LABELLED_SQL})) WHERE gallery_no <= 5
"""


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 15, seed: int = 42) -> DataFrame:
    """At most n labelled images per upload, chosen by a hash of seed and path."""
    w = Window.partitionBy("upload_id").orderBy(hash_key("path", seed), F.col("path"))
    df = _labelled(spark, data_dir).withColumn("_rn", F.row_number().over(w))
    return df.where(F.col("_rn") <= n).select("upload_id", "path", "label")


SEEDED_SAMPLE_SQL = f"""
SELECT upload_id, path, label FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY {sql_hash('path')}, path) AS rn FROM ({_LABELLED_SQL}))
WHERE rn <= 15
"""


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split within each label by a hash of seed and path."""
    df = _labelled(spark, data_dir).withColumn("_k", hash_key("path", seed))
    numbered = number_rows(df, ["label"], ["_k", "path"], name="_rn")
    sizes = df.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    out = numbered.join(sizes, "label")
    test = F.col("_rn") <= F.ceil(F.lit(test_share) * F.col("_n"))
    return out.select("path", "label", F.when(test, "test").otherwise("train").alias("split"))


STRATIFIED_SPLIT_SQL = f"""
SELECT path, label, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY {sql_hash('path')}, path) AS rn,
         count(*) OVER (PARTITION BY label) AS n FROM ({_LABELLED_SQL}))
"""


def class_top_up(spark: SparkSession, data_dir: str, n: int = 5, block: int = 100_000) -> DataFrame:
    """Single-label uploads topped up with n images of the other label from other uploads.

    The key of a candidate depends on the receiving upload, so every receiver
    scores every candidate of the label it lacks. Receivers are broadcast in
    blocks of about ``block``, however many there are; each task keeps its n
    best per receiver before the shuffle.
    """
    lab = _labelled(spark, data_dir).select("upload_id", "path", "label")
    per = lab.groupBy("upload_id").agg(F.count_distinct("label").alias("_k"), F.first("label").alias("_has"))
    single = per.where(F.col("_k") == 1).select(
        F.col("upload_id").alias("receiver"), F.when(F.col("_has") == "ok", "defect").otherwise("ok").alias("need"))
    single = save_once(single, "receivers")
    blocks = max(1, -(-single.count() // block))
    own = lab.join(single.select(F.col("receiver").alias("upload_id")), "upload_id").select(
        "upload_id", "path", "label", F.lit(False).alias("added"))
    key = hash_key(F.concat(F.col("receiver"), F.lit(":"), F.col("path")), seed=None)
    w = Window.partitionBy("receiver").orderBy(key, F.col("path"))
    result = own
    for i in range(blocks):
        part = single.where(F.pmod(F.xxhash64("receiver"), F.lit(blocks)) == i)
        cands = lab.join(F.broadcast(part), (F.col("label") == F.col("need")) & (F.col("upload_id") != F.col("receiver")))
        best = cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
        result = result.unionByName(best.select(F.col("receiver").alias("upload_id"), "path", "label",
                                                F.lit(True).alias("added")))
    return result


CLASS_TOP_UP_SQL = f"""
WITH lab AS ({_LABELLED_SQL}),
s AS (SELECT upload_id AS receiver, CASE WHEN min(label) = 'ok' THEN 'defect' ELSE 'ok' END AS need
      FROM lab GROUP BY upload_id HAVING count(DISTINCT label) = 1),
c AS (SELECT s.receiver, lab.path, lab.label,
        row_number() OVER (PARTITION BY s.receiver ORDER BY
          CAST(('0x' || left(md5(s.receiver || ':' || lab.path), 8)) AS UBIGINT), lab.path) AS rn
      FROM s JOIN lab ON lab.label = s.need AND lab.upload_id <> s.receiver)
SELECT upload_id, path, label, FALSE AS added FROM lab WHERE upload_id IN (SELECT receiver FROM s)
UNION ALL SELECT receiver, path, label, TRUE FROM c WHERE rn <= 5
"""


def unseen_files(spark: SparkSession, data_dir: str, seen_until=_dt.datetime(2025, 4, 1)) -> DataFrame:
    """Inbox images not yet processed by a run that saw everything before ``seen_until``."""
    inbox = _inbox(spark, data_dir).select("path", "modification_time")
    seen = inbox.where(F.col("modification_time") < F.lit(seen_until).cast("timestamp_ntz")).select("path")
    return inbox.join(seen, "path", "left_anti")


UNSEEN_FILES_SQL = f"""
SELECT path, modification_time FROM image_files
WHERE path LIKE '{ROOT}input/%' AND {_IMG} AND NOT modification_time < TIMESTAMP '2025-04-01 00:00:00'
"""


def _latest_folder_labels(spark, data_dir):
    w = Window.partitionBy("upload_id", "folder").orderBy(F.col("labelled_at").desc())
    fl = read_table(spark, data_dir, "folder_labels")
    latest = fl.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    label = lower_trim("label")
    return latest.select("upload_id", "folder", F.when(label.isin("ok", "defect"), label).alias("_label"))


def image_folder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every image folder per upload (default ok) and whether it applies."""
    files = fs.upload_image_parts(_files(spark, data_dir)).where(F.col("upload_id").isNotNull())
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", (lower_trim("label_type") == "binary").alias("applies"))
    folders = files.groupBy("upload_id", "folder").agg(F.count_if(~F.col("path").endswith("/")).alias("n_files"))
    out = folders.join(uploads, "upload_id").join(_latest_folder_labels(spark, data_dir), ["upload_id", "folder"], "left")
    return out.select("upload_id", "folder", F.coalesce("_label", F.lit("ok")).alias("label"),
                      F.coalesce("applies", F.lit(False)).alias("applies"), "n_files")


_LATEST_LABEL_SQL = """SELECT upload_id, folder, CASE WHEN lower(trim(label)) IN ('ok', 'defect') THEN lower(trim(label)) END AS lbl
  FROM folder_labels QUALIFY row_number() OVER (PARTITION BY upload_id, folder ORDER BY labelled_at DESC) = 1"""
IMAGE_FOLDER_LABELS_SQL = f"""
WITH f AS (SELECT split_part({_KEY}, '/', 3) AS upload_id, split_part({_KEY}, '/', 4) AS folder, path FROM image_files
           WHERE path LIKE '{ROOT}uploads/%' AND len(string_split({_KEY}, '/')) >= 5),
g AS (SELECT upload_id, folder, count(*) FILTER (WHERE path NOT LIKE '%/') AS n_files FROM f GROUP BY ALL)
SELECT g.upload_id, g.folder, coalesce(l.lbl, 'ok') AS label, coalesce(lower(trim(u.label_type)) = 'binary', FALSE) AS applies,
       g.n_files
FROM g JOIN uploads u ON u.upload_id = g.upload_id LEFT JOIN ({_LATEST_LABEL_SQL}) l
  ON l.upload_id = g.upload_id AND l.folder = g.folder
"""


def image_upload_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decodable images of image uploads with size, format, label and defect
    flag, kept in ``image_catalog`` with the latest flag; the others go to ``image_errors``."""
    files = fs.upload_image_parts(_files(spark, data_dir)).where(
        F.col("upload_id").isNotNull() & ~F.col("path").endswith("/") & fs.has_image_suffix(F.col("path")))
    uploads = read_table(spark, data_dir, "uploads").where(lower_trim("file_type") == "image").select(
        "upload_id", (lower_trim("label_type") == "binary").alias("_binary"))
    seen = save_once(im.with_info(files.join(uploads, "upload_id")).select(
        "path", "upload_id", "folder", "length", "modification_time", "_binary", "_info"), "image-info")
    out = output_dir(spark, out_dir)
    append_new(im.errors(seen.where(~F.col("_info.readable"))), f"{out}/image_errors", ["image_path"])
    df = seen.where(F.col("_info.readable")).join(_latest_folder_labels(spark, data_dir), ["upload_id", "folder"], "left")
    label = F.coalesce("_label", F.lit("ok"))
    rows = df.select(F.col("path").alias("image_path"), "upload_id", F.col("_info.width").alias("width"),
                     F.col("_info.height").alias("height"), F.col("_info.format").alias("format"),
                     F.when(F.coalesce("_binary", F.lit(False)), label == "defect").alias("is_defect"))
    return store_latest(rows, f"{out}/image_catalog", ["image_path"])


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions joined to the image catalog by path; uncatalogued paths drop out."""
    parts = fs.upload_image_parts(_files(spark, data_dir))
    catalog = (parts.where(F.col("upload_id").isNotNull() & fs.has_image_suffix(F.col("path")))
               .join(read_table(spark, data_dir, "uploads").where(lower_trim("file_type") == "image").select("upload_id"),
                     "upload_id", "left_semi"))
    return im.score(catalog).select(
        F.col("path").alias("image_path"), "upload_id", F.lit(None).cast("bigint").alias("model_id"),
        (F.col("prediction") == "defect").alias("is_defect"), "defect_probability")


def image_preprocess(spark: SparkSession, data_dir: str, size: int = 300, out_dir: str | None = None) -> DataFrame:
    """Decodable images resized to size x size RGB in [0, 1]; the others go to ``image_errors``.

    Pixels take hundreds of times the space of their file, so they are made when
    the result is read and never stored; finding the others decodes files once before.
    """
    files = _files(spark, data_dir)
    unreadable = im.with_info(files).where(~F.col("_info.readable"))
    append_new(im.errors(unreadable), f"{output_dir(spark, out_dir)}/image_errors", ["image_path"])
    return im.preprocess(files, size).where(F.col("pixels").isNotNull()).select("path", "height", "width", "pixels")
