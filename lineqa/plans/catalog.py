"""Catalog summaries across companies, uploads, readings, images and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineqa.functions.expr import lower_trim
from lineqa.operators import readings as rd
from lineqa.operators.store import output_dir, write_groups
from lineqa.sources import files as fs
from lineqa.sources.tables import read_table


def company_upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: uploads by kind, distinct readings, catalogued images and models.

    Each fact table is reduced to one row per upload or company before the
    joins, so the joins only touch small aggregates.
    """
    companies = read_table(spark, data_dir, "companies").select("company_id", F.trim("company_name").alias("company_name"))
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "company_id", lower_trim("file_type").alias("ft"))
    per_upload_readings = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings")).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_r"))
    images = fs.upload_image_parts(read_table(spark, data_dir, "image_files").drop("content"))
    per_upload_images = (images.where(F.col("upload_id").isNotNull() & fs.has_image_suffix(F.col("path")))
                         .groupBy("upload_id").agg(F.count(F.lit(1)).alias("_i")))
    per_company = (uploads.join(per_upload_readings, "upload_id", "left").join(per_upload_images, "upload_id", "left")
                   .groupBy("company_id").agg(F.count_if(F.col("ft") == "sensor_csv").alias("n_sensor_uploads"),
                                              F.count_if(F.col("ft") == "image").alias("n_image_uploads"),
                                              F.sum("_r").alias("n_readings"), F.sum("_i").alias("n_images")))
    models = read_table(spark, data_dir, "model_runs").groupBy("company_id").agg(F.count(F.lit(1)).alias("n_models"))
    out = companies.join(per_company, "company_id", "left").join(models, "company_id", "left")
    return out.select("company_id", "company_name",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["n_sensor_uploads", "n_image_uploads", "n_readings", "n_images", "n_models"]])


COMPANY_UPLOAD_SUMMARY_SQL = """
WITH u AS (SELECT upload_id, company_id, lower(trim(file_type)) AS ft FROM uploads),
r AS (SELECT upload_id, count(*) AS n FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY upload_id),
i AS (SELECT split_part(substr(path, 19), '/', 3) AS upload_id, count(*) AS n FROM image_files
      WHERE path LIKE 's3a://plant-inbox/uploads/%' AND len(string_split(substr(path, 19), '/')) >= 5
        AND (lower(path) LIKE '%.png' OR lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg') GROUP BY 1),
c AS (SELECT u.company_id, count(*) FILTER (WHERE ft = 'sensor_csv') AS s, count(*) FILTER (WHERE ft = 'image') AS im,
        sum(r.n) AS nr, sum(i.n) AS ni FROM u LEFT JOIN r USING (upload_id) LEFT JOIN i USING (upload_id) GROUP BY u.company_id),
m AS (SELECT company_id, count(*) AS n FROM model_runs GROUP BY company_id)
SELECT co.company_id, trim(co.company_name) AS company_name, coalesce(c.s, 0) AS n_sensor_uploads,
  coalesce(c.im, 0) AS n_image_uploads, coalesce(c.nr, 0) AS n_readings, coalesce(c.ni, 0) AS n_images,
  coalesce(m.n, 0) AS n_models
FROM companies co LEFT JOIN c USING (company_id) LEFT JOIN m USING (company_id)
"""


def upload_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uploads that were only half written: per upload id found anywhere, what
    the catalog and each data table hold, and a state. Data without a catalog
    row is copied to ``quarantine_*`` tables for a later decision."""
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", lower_trim("file_type").alias("file_type"))
    readings = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings"))
    lines = read_table(spark, data_dir, "line_measurements").distinct()
    listing = read_table(spark, data_dir, "image_files").drop("content")
    parts = F.split(fs.key_of(F.col("path")), "/")
    files = listing.where(F.col("path").startswith(fs.DEFAULT_ROOT + "uploads/") & (F.size(parts) >= 4)).withColumn(
        "upload_id", parts[2])
    out = output_dir(spark, out_dir)
    for name, data in [("readings", readings), ("line_rows", lines), ("files", files)]:
        write_groups(data.join(uploads, "upload_id", "left_anti"), f"{out}/quarantine_{name}", "upload_id")

    known = uploads.groupBy("upload_id").agg(F.max("file_type").alias("file_type"), F.lit(True).alias("in_catalog"))
    found = known
    for name, data, counts in [("n_readings", readings, F.lit(True)), ("n_line_rows", lines, F.lit(True)),
                               ("n_files", files, ~F.col("path").endswith("/"))]:
        found = found.join(data.groupBy("upload_id").agg(F.count_if(counts).alias(name)), "upload_id", "full")
    numbers = ["n_readings", "n_line_rows", "n_files"]
    found = found.fillna(0, numbers).fillna(False, ["in_catalog"])
    tabular = F.col("n_readings") + F.col("n_line_rows")
    fits = (((F.col("file_type") == "image") & (tabular == 0)) | ((F.col("file_type") == "sensor_csv") & (F.col("n_files") == 0)))
    state = (F.when(~F.col("in_catalog"), "orphaned").when(tabular + F.col("n_files") == 0, "empty")
             .when(fits, "complete").otherwise("mismatched"))
    return found.select("upload_id", "in_catalog", "file_type", *numbers, state.alias("state"))


UPLOAD_RECONCILIATION_SQL = """
WITH f AS (SELECT split_part(path, '/', 6) AS upload_id, count(*) FILTER (WHERE path NOT LIKE '%/') AS n FROM image_files
           WHERE path LIKE 's3a://plant-inbox/uploads/%/%/%' GROUP BY 1),
r AS (SELECT upload_id, count(*) AS n FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY 1),
l AS (SELECT upload_id, count(*) AS n FROM (SELECT DISTINCT * FROM line_measurements) GROUP BY 1),
ids AS (SELECT upload_id FROM uploads UNION SELECT upload_id FROM f UNION SELECT upload_id FROM r UNION SELECT upload_id FROM l),
c AS (SELECT ids.upload_id, u.upload_id IS NOT NULL AS in_catalog, u.file_type, coalesce(r.n, 0) AS n_readings,
        coalesce(l.n, 0) AS n_line_rows, coalesce(f.n, 0) AS n_files
      FROM ids LEFT JOIN (SELECT upload_id, max(lower(trim(file_type))) AS file_type FROM uploads GROUP BY 1) u USING (upload_id)
      LEFT JOIN r USING (upload_id) LEFT JOIN l USING (upload_id) LEFT JOIN f USING (upload_id))
SELECT *, CASE WHEN NOT in_catalog THEN 'orphaned' WHEN n_readings + n_line_rows + n_files = 0 THEN 'empty'
  WHEN file_type = 'image' AND n_readings + n_line_rows > 0 THEN 'mismatched'
  WHEN file_type = 'sensor_csv' AND n_files > 0 THEN 'mismatched'
  WHEN file_type IS NULL OR file_type NOT IN ('image', 'sensor_csv') THEN 'mismatched' ELSE 'complete' END AS state
FROM c
"""
