"""Jobs over raw sensor readings: copies, projections, audits, ingest and
per-upload summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineqa.functions.columns import SENSOR_COLUMNS
from lineqa.functions.expr import hash_key, parse_reading_time
from lineqa.operators import catalog, readings as rd
from lineqa.operators.sequence import number_rows
from lineqa.operators.store import append_new, output_dir, write_groups
from lineqa.plans.sqlparts import READING_TS, finite, hash_key as sql_hash
from lineqa.sources import csv as csv_source
from lineqa.sources.tables import READING_SCHEMA, read_table, table_path


def _readings(spark, data_dir):
    return read_table(spark, data_dir, "sensor_readings")


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct whole reading row with how many times it was received."""
    return rd.reading_copies(_readings(spark, data_dir))


READING_DEDUP_SQL = """
SELECT reading_id, upload_id, udi, count(*) AS n_copies FROM sensor_readings
GROUP BY reading_id, upload_id, sensor_id, udi, product_id, product_type, reading_time, received_at,
  air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, tool_wear_min, coolant_flow_lpm,
  extra_features, machine_failure, twf, hdf, pwf, osf, rnf
"""


def split_features_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric predictors (NaN as NULL) and targets of each distinct reading."""
    return rd.split_features_targets(_readings(spark, data_dir))


SPLIT_FEATURES_TARGETS_SQL = """
SELECT reading_id,
  CASE WHEN isnan(air_temperature_k) THEN NULL ELSE air_temperature_k END AS air_temperature_k,
  CASE WHEN isnan(process_temperature_k) THEN NULL ELSE process_temperature_k END AS process_temperature_k,
  rotational_speed_rpm, CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm, tool_wear_min,
  CASE WHEN isnan(coolant_flow_lpm) THEN NULL ELSE coolant_flow_lpm END AS coolant_flow_lpm,
  machine_failure, twf, hdf, pwf, osf, rnf
FROM (SELECT DISTINCT * FROM sensor_readings)
"""


def drop_id_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading frame without text and identifier-like columns; targets kept."""
    return rd.drop_id_categorical(_readings(spark, data_dir))


DROP_ID_CATEGORICAL_SQL = """
SELECT received_at, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, tool_wear_min,
  coolant_flow_lpm, machine_failure, twf, hdf, pwf, osf, rnf FROM sensor_readings
"""


def infinity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative infinity counts per numeric sensor column."""
    return rd.infinity_audit(_readings(spark, data_dir))


INFINITY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE CAST({c} AS DOUBLE) = 'inf'::DOUBLE) AS n_pos_inf, "
    f"count(*) FILTER (WHERE CAST({c} AS DOUBLE) = '-inf'::DOUBLE) AS n_neg_inf FROM sensor_readings"
    for c in SENSOR_COLUMNS)


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per sensor upload."""
    return rd.upload_quality_report(_readings(spark, data_dir))


_MISSING = " + ".join(f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 1 ELSE 0 END" for c in SENSOR_COLUMNS)
_INFINITE = " + ".join(f"CASE WHEN abs(CAST({c} AS DOUBLE)) = 'inf'::DOUBLE THEN 1 ELSE 0 END" for c in SENSOR_COLUMNS)
UPLOAD_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT upload_id, count(*) n_rows, min(received_at) first_r FROM sensor_readings GROUP BY upload_id),
d AS (SELECT DISTINCT * FROM sensor_readings)
SELECT d.upload_id, t.n_rows, t.n_rows - count(*) AS n_repeated, sum({_MISSING}) AS n_missing,
  sum({_INFINITE}) AS n_infinite, count(*) FILTER (WHERE {READING_TS} IS NULL) AS n_bad_time,
  count(*) FILTER (WHERE d.received_at > t.first_r + INTERVAL 24 HOUR) AS n_late
FROM d JOIN t USING (upload_id) GROUP BY d.upload_id, t.n_rows
"""


def sensor_upload_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct readings of sensor uploads in the catalog shape (feature maps, parsed time).

    Readings are stored by upload in ``readings``; the rows of ``uploads`` follow
    only after them, so an upload in the catalog always has its readings.
    """
    out = output_dir(spark, out_dir)
    raw = spark.read.schema(READING_SCHEMA).parquet(table_path(data_dir, "sensor_readings"))
    uploads = read_table(spark, data_dir, "uploads")
    stored = write_groups(rd.to_reading_catalog(raw, uploads), f"{out}/readings", "upload_id")
    ingested = catalog.normalise_uploads(uploads).where("valid and file_type = 'sensor_csv'").drop("valid")
    append_new(ingested, f"{out}/uploads", ["upload_id"])
    return stored


_FEATURE_MAP = "MAP {" + ", ".join(
    f"'{c}': CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END" for c in SENSOR_COLUMNS) + "}"
SENSOR_UPLOAD_INGEST_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings
           WHERE upload_id IN (SELECT upload_id FROM uploads WHERE lower(trim(file_type)) = 'sensor_csv'))
SELECT reading_id, upload_id, sensor_id, {READING_TS} AS reading_ts, {_FEATURE_MAP} AS features,
  CASE WHEN json_valid(extra_features) AND json_type(extra_features) = 'OBJECT' THEN
    map_from_entries(list_filter(list_transform(json_keys(extra_features), lambda k: {{'k': k,
      'v': CASE WHEN json_type(extra_features, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(extra_features, '$."' || k || '"') AS DOUBLE) END}}), lambda e: e.v IS NOT NULL))
  ELSE MAP {{}} END AS extra, received_at
FROM r
"""


def ingest_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Binary target and failure-mode map per reading, per the upload's task type, stored by upload in ``targets``."""
    rows = rd.target_rows(_readings(spark, data_dir), read_table(spark, data_dir, "uploads"))
    return write_groups(rows, f"{output_dir(spark, out_dir)}/targets", "upload_id")


INGEST_TARGETS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
u AS (SELECT upload_id, lower(trim(task_type)) AS task FROM uploads WHERE task_type IS NOT NULL)
SELECT reading_id, r.upload_id,
  CASE WHEN task = 'multi_label' THEN NULL ELSE CAST(machine_failure AS BOOLEAN) END AS machine_failure,
  CASE WHEN task = 'binary_classification' OR coalesce(twf, hdf, pwf, osf, rnf) IS NULL THEN NULL
       ELSE MAP {'TWF': twf, 'HDF': hdf, 'PWF': pwf, 'OSF': osf, 'RNF': rnf} END AS failure_modes
FROM r JOIN u ON r.upload_id = u.upload_id
"""


def preview_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five readings of each upload with extra features flattened."""
    return rd.preview_upload(_readings(spark, data_dir))


def _extra_sql(key):
    return (f"CASE WHEN json_valid(extra_features) AND json_type(extra_features, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(extra_features, '$.{key}') AS DOUBLE) END AS {key}")


PREVIEW_UPLOAD_SQL = f"""
SELECT upload_id, preview_no, reading_id, udi, torque_nm, machine_failure,
  {_extra_sql('vibration_mm_s')}, {_extra_sql('humidity_pct')}, {_extra_sql('spindle_load_pct')}
FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY udi, reading_id, received_at) AS preview_no
      FROM sensor_readings) WHERE preview_no <= 5
"""


def batch_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time per upload and the span in whole minutes."""
    return rd.batch_duration(_readings(spark, data_dir))


BATCH_DURATION_SQL = f"""
SELECT upload_id, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(trunc((epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0) AS BIGINT) AS duration_minutes
FROM (SELECT upload_id, {READING_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL GROUP BY upload_id
"""


def class_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure classes present per upload and whether a binary model can train."""
    return rd.class_presence(_readings(spark, data_dir))


CLASS_PRESENCE_SQL = """
WITH c AS (SELECT upload_id, machine_failure, count(*) AS n_rows FROM (SELECT DISTINCT * FROM sensor_readings)
           WHERE machine_failure IS NOT NULL GROUP BY ALL)
SELECT upload_id, machine_failure, n_rows,
  (count(*) FILTER (WHERE machine_failure = 0) OVER (PARTITION BY upload_id) > 0
   AND count(*) FILTER (WHERE machine_failure = 1) OVER (PARTITION BY upload_id) > 0) AS trainable
FROM c
"""


def detect_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Router task type per upload and target column."""
    return rd.detect_task_type(_readings(spark, data_dir))


DETECT_TASK_TYPE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
l AS (UNPIVOT (SELECT upload_id, CAST(machine_failure AS DOUBLE) machine_failure, CAST(twf AS DOUBLE) twf,
        CAST(hdf AS DOUBLE) hdf, CAST(pwf AS DOUBLE) pwf, CAST(osf AS DOUBLE) osf, CAST(rnf AS DOUBLE) rnf FROM r)
      ON machine_failure, twf, hdf, pwf, osf, rnf INTO NAME target VALUE y),
s AS (SELECT upload_id, target, count(DISTINCT y) AS n_distinct, bool_and(y = floor(y)) AS integral
      FROM l WHERE y IS NOT NULL GROUP BY ALL)
SELECT upload_id, target, n_distinct,
  CASE WHEN n_distinct = 2 THEN 'binary' WHEN n_distinct BETWEEN 3 AND 20 AND integral THEN 'multiclass'
       WHEN n_distinct >= 2 THEN 'regression' ELSE 'unknown' END AS task
FROM s
"""


def quality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily defect rate and sensor trend per product type."""
    return rd.quality_trends(_readings(spark, data_dir))


QUALITY_TRENDS_SQL = f"""
SELECT CAST({READING_TS} AS DATE) AS day, coalesce(upper(trim(product_type)), 'UNKNOWN') AS product_type,
  count(*) AS n_readings,
  CASE WHEN count(machine_failure) > 0 THEN (count(*) FILTER (WHERE machine_failure = 1)) / count(machine_failure) END AS defect_rate,
  avg(CASE WHEN {finite('torque_nm')} THEN torque_nm END) AS avg_torque, avg(tool_wear_min) AS avg_tool_wear
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE {READING_TS} IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per machine and month (HyperLogLog++)."""
    return rd.approx_distinct_products(_readings(spark, data_dir))


def approx_sensor_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/95th percentile limits per machine and sensor column."""
    return rd.approx_sensor_limits(_readings(spark, data_dir))


def csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the stored sensor file in stored order."""
    return csv_source.table_columns(spark, _readings(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, test_pct: int = 20) -> DataFrame:
    """Reproducible 80/20 split of reading ids by a hash of seed and id."""
    ids = _readings(spark, data_dir).select("reading_id").distinct()
    return ids.withColumn("split", F.when(F.pmod(hash_key("reading_id", seed), F.lit(100)) < test_pct, "test")
                          .otherwise("train"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT reading_id, CASE WHEN {sql_hash('reading_id')} % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT reading_id FROM sensor_readings)
"""


def register_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upload rows with normalised enumerations and a validity flag. Valid rows
    are appended to ``uploads``, the others to ``uploads_quarantine``."""
    out = output_dir(spark, out_dir)
    rows = catalog.normalise_uploads(read_table(spark, data_dir, "uploads"))
    append_new(rows.where("valid").drop("valid"), f"{out}/uploads", ["upload_id"])
    append_new(rows.where("not valid").drop("valid"), f"{out}/uploads_quarantine", ["upload_id"])
    return rows


REGISTER_UPLOAD_SQL = """
WITH u AS (SELECT upload_id, company_id, uploader_id, file_key, lower(trim(file_type)) file_type, has_target,
             lower(trim(label_type)) label_type, lower(trim(task_type)) task_type, created_at FROM uploads)
SELECT *, coalesce(file_type IN ('sensor_csv', 'image')
  AND (label_type IS NULL OR (label_type IN ('binary', 'bbox', 'mask') AND file_type = 'image'))
  AND (task_type IS NULL OR (task_type IN ('binary_classification', 'multi_label', 'binary_and_multi_label')
       AND file_type = 'sensor_csv'))
  AND has_target IS NOT DISTINCT FROM (task_type IS NOT NULL OR coalesce(label_type = 'binary', FALSE)), FALSE) AS valid
FROM u
"""


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings and line measurements stacked by column name."""
    return catalog.append_batches([_readings(spark, data_dir), read_table(spark, data_dir, "line_measurements")])


def validate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with a parsed time, numbered per upload in time order."""
    timed = _readings(spark, data_dir).withColumn("reading_ts", parse_reading_time("reading_time"))
    timed = timed.where(F.col("reading_ts").isNotNull())
    numbered = number_rows(rd.distinct_readings(timed), ["upload_id"], ["reading_ts", "udi", "reading_id", "received_at"],
                           sized_from=timed)
    return numbered.select("reading_id", "upload_id", "reading_ts", "row_no")


def generate_timestamps(spark: SparkSession, data_dir: str, start=_dt.datetime(2025, 5, 20, 9, 0, 0),
                        interval_minutes: int = 3) -> DataFrame:
    """Regular synthetic times start + i x interval per upload, in udi order."""
    raw = _readings(spark, data_dir)
    numbered = number_rows(rd.distinct_readings(raw), ["upload_id"], ["udi", "reading_id", "received_at"], name="_i",
                           sized_from=raw)
    ts = F.timestamp_add("MINUTE", (F.col("_i") - 1) * interval_minutes, F.lit(start).cast("timestamp_ntz"))
    return numbered.select("reading_id", "upload_id", ts.alias("generated_ts"))


SCAN_COLUMNS = ("reading_id", "sensor_id", "udi", "received_at", "torque_nm", "machine_failure")


def upload_scan(spark: SparkSession, data_dir: str, upload_id: str = "s1", columns=SCAN_COLUMNS) -> DataFrame:
    """Chosen columns of one upload's readings, re-sent copies once. An unknown column is an error."""
    return rd.distinct_readings(_readings(spark, data_dir).where(F.col("upload_id") == upload_id)).select(*columns)


UPLOAD_SCAN_SQL = """
SELECT reading_id, sensor_id, udi, received_at, torque_nm, machine_failure
FROM (SELECT DISTINCT * FROM sensor_readings WHERE upload_id = 's1')
"""
