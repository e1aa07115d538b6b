"""Evaluation jobs: exact binary and regression metrics of fixed scores, and
the model registry's active flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineqa.functions.columns import SENSOR_COLUMNS
from lineqa.functions.expr import finite_or_null, is_finite, upper_trim_or
from lineqa.operators import metrics as mt
from lineqa.operators import readings as rd
from lineqa.operators.sequence import totals_before
from lineqa.operators.store import output_dir, save_once, store_latest
from lineqa.plans.sqlparts import finite
from lineqa.sources.tables import read_table

# Wear x torque at which the fixed failure score reaches 1.
WEAR_TORQUE_SCALE = 13000.0


def _scored(spark, data_dir):
    df = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings"))
    return (df.where(F.col("machine_failure").isNotNull() & is_finite("tool_wear_min") & is_finite("torque_nm"))
              .withColumn("_score", F.col("tool_wear_min").cast("double") * F.col("torque_nm")))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, F1 and AUC of the fixed failure probability per product type."""
    df = (_scored(spark, data_dir).withColumn("_p", F.least(F.lit(1.0), F.col("_score") / WEAR_TORQUE_SCALE))
          .withColumn("product_type", upper_trim_or("product_type", "UNKNOWN")))
    return mt.binary_metrics(df, "machine_failure", "_p", ["product_type"])


_AUC_CTE = """sc AS (SELECT {by}, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM base GROUP BY ALL),
cu AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {by} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb,
              coalesce(sum(pos) OVER (PARTITION BY {by} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pb FROM sc),
au AS (SELECT {by}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
       FROM cu GROUP BY {by})"""

_BASE = f"""SELECT * FROM (SELECT DISTINCT * FROM sensor_readings)
  WHERE machine_failure IS NOT NULL AND {finite('tool_wear_min')} AND {finite('torque_nm')}"""

BINARY_METRICS_SQL = f"""
WITH base AS (SELECT coalesce(upper(trim(product_type)), 'UNKNOWN') AS product_type, machine_failure AS y,
                     least(1.0, CAST(tool_wear_min AS DOUBLE) * torque_nm / 13000.0) AS s FROM ({_BASE})),
{_AUC_CTE.format(by='product_type')},
cf AS (SELECT product_type, count(*) AS n, count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp,
         count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp, count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn,
         count(*) FILTER (WHERE y = 0 AND s < 0.5) AS tn FROM base GROUP BY product_type)
SELECT product_type, n, (tp + tn) / n AS accuracy, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, auc
FROM cf JOIN au USING (product_type)
"""


def best_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: accuracy and F1 maximised over score thresholds, and AUC."""
    return mt.best_threshold_metrics(_scored(spark, data_dir), "machine_failure", "_score", ["upload_id"])


BEST_THRESHOLD_METRICS_SQL = f"""
WITH base AS (SELECT upload_id, machine_failure AS y, CAST(tool_wear_min AS DOUBLE) * torque_nm AS s FROM ({_BASE})),
{_AUC_CTE.format(by='upload_id')},
tot AS (SELECT upload_id, sum(pos) AS P, sum(neg) AS N FROM sc GROUP BY upload_id),
pts AS (SELECT upload_id, s, pb, nb FROM cu UNION ALL SELECT upload_id, 'inf'::DOUBLE, P, N FROM tot),
m AS (SELECT p.upload_id, p.s, t.P + t.N AS n, ((t.P - p.pb) + p.nb) / (t.P + t.N) AS acc,
        CASE WHEN 2 * (t.P - p.pb) + (t.N - p.nb) + p.pb > 0
             THEN 2 * (t.P - p.pb) / (2 * (t.P - p.pb) + (t.N - p.nb) + p.pb) ELSE 0.0 END AS f1
      FROM pts p JOIN tot t USING (upload_id)),
b AS (SELECT upload_id, max(n) AS n, max(acc) AS best_accuracy, max(f1) AS best_f1 FROM m GROUP BY upload_id)
SELECT b.upload_id, b.n, b.best_accuracy, b.best_f1,
  (SELECT min(s) FROM m WHERE m.upload_id = b.upload_id AND m.f1 = b.best_f1) AS best_f1_threshold, au.auc
FROM b JOIN au USING (upload_id)
"""


def regression_metrics(spark: SparkSession, data_dir: str, offset: float = 10.0) -> DataFrame:
    """Error of the estimate process temperature = air temperature + 10, per machine."""
    df = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings"))
    df = (df.where(is_finite("air_temperature_k") & is_finite("process_temperature_k"))
            .withColumn("_yhat", F.col("air_temperature_k") + offset))
    return mt.regression_metrics(df, "process_temperature_k", "_yhat", ["sensor_id"])


REGRESSION_METRICS_SQL = f"""
WITH b AS (SELECT sensor_id, process_temperature_k AS y, air_temperature_k + 10 AS yh FROM (SELECT DISTINCT * FROM sensor_readings)
           WHERE {finite('air_temperature_k')} AND {finite('process_temperature_k')}),
m AS (SELECT sensor_id, avg(y) AS ybar FROM b GROUP BY sensor_id)
SELECT sensor_id, count(*) AS n, avg((yh - y) ^ 2) AS mse, sqrt(avg((yh - y) ^ 2)) AS rmse, avg(abs(yh - y)) AS mae,
  CASE WHEN sum((y - ybar) ^ 2) > 0 THEN 1 - sum((yh - y) ^ 2) / sum((y - ybar) ^ 2) END AS r2,
  CASE WHEN bool_or(y <= -1 OR yh <= -1) THEN NULL ELSE sqrt(avg((ln(1 + yh) - ln(1 + y)) ^ 2)) END AS rmsle
FROM b JOIN m USING (sensor_id) GROUP BY sensor_id
"""


def model_registry_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registry rows with the latest model per company and process type marked
    active. The marks are kept in ``model_states``, one per model."""
    w = Window.partitionBy("company_id", "process_type").orderBy(F.col("created_at").desc(), F.col("model_id").desc())
    runs = read_table(spark, data_dir, "model_runs")
    states = runs.select("model_id", "company_id", "process_type", "version", "created_at",
                         (F.row_number().over(w) == 1).alias("is_active"))
    return store_latest(states, f"{output_dir(spark, out_dir)}/model_states", ["model_id"])


MODEL_REGISTRY_LATEST_SQL = """
SELECT model_id, company_id, process_type, version, created_at,
  row_number() OVER (PARTITION BY company_id, process_type ORDER BY created_at DESC, model_id DESC) = 1 AS is_active
FROM model_runs
"""


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active sensor model and sensor column, the largest gap between the
    cumulative shares of its training values and of the company's newer values
    (the two-sample Kolmogorov-Smirnov distance).

    Readings are reduced to counts per model, column and value before anything is ordered.
    """
    latest = Window.partitionBy("company_id").orderBy(F.col("created_at").desc(), F.col("model_id").desc())
    models = (read_table(spark, data_dir, "model_runs")
              .where((F.col("process_type") == "sensor_csv") & F.col("company_id").isNotNull())
              .withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
              .select("model_id", "company_id", "trained_on_upload_id", F.col("created_at").alias("_made")))
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "company_id", "created_at")
    train = models.where("trained_on_upload_id is not null").select(
        "model_id", F.col("trained_on_upload_id").alias("upload_id"), F.lit(True).alias("_train"))
    new = (uploads.join(models, "company_id")
           .where((F.col("created_at") > F.col("_made")) & ~F.col("upload_id").eqNullSafe(F.col("trained_on_upload_id")))
           .select("model_id", "upload_id", F.lit(False).alias("_train")))
    readings = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings"))
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in SENSOR_COLUMNS)
    values = (readings.join(train.unionByName(new), "upload_id")
              .selectExpr("model_id", "_train", f"stack({len(SENSOR_COLUMNS)}, {stack}) as (column_name, x)")
              .where(is_finite(F.col("x"))))
    counts = save_once(values.groupBy("model_id", "column_name", "x").agg(
        F.count_if("_train").alias("_t"), F.count_if(~F.col("_train")).alias("_w")), "value-counts")
    by = ["model_id", "column_name"]
    sizes = counts.groupBy(*by).agg(F.sum("_t").alias("n_train"), F.sum("_w").alias("n_new"))
    curve = totals_before(counts, by, ["x"], ["_t", "_w"]).join(sizes, by).where("n_train > 0 and n_new > 0")
    gap = F.abs((F.col("_t_before") + F.col("_t")) / F.col("n_train") - (F.col("_w_before") + F.col("_w")) / F.col("n_new"))
    drift = curve.groupBy(*by).agg(F.max(gap).alias("drift"))
    columns = F.explode(F.array(*[F.lit(c) for c in SENSOR_COLUMNS])).alias("column_name")
    return (models.select("model_id", "company_id", columns).join(sizes, by, "left").join(drift, by, "left")
            .fillna(0, ["n_train", "n_new"]).select("model_id", "company_id", "column_name", "n_train", "n_new", "drift"))


_VALUES = " UNION ALL ".join(
    f"SELECT model_id, train, '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM j WHERE {finite(c)}" for c in SENSOR_COLUMNS)
MODEL_INPUT_DRIFT_SQL = f"""
WITH m AS (SELECT * FROM model_runs WHERE process_type = 'sensor_csv' AND company_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY created_at DESC, model_id DESC) = 1),
s AS (SELECT model_id, trained_on_upload_id AS upload_id, TRUE AS train FROM m
      UNION ALL SELECT m.model_id, u.upload_id, FALSE FROM m JOIN uploads u ON u.company_id = m.company_id
        AND u.created_at > m.created_at AND u.upload_id IS DISTINCT FROM m.trained_on_upload_id),
j AS (SELECT s.model_id, s.train, r.* FROM (SELECT DISTINCT * FROM sensor_readings) r JOIN s ON s.upload_id = r.upload_id),
v AS ({_VALUES}),
g AS (SELECT model_id, column_name, x, count(*) FILTER (WHERE train) AS t, count(*) FILTER (WHERE NOT train) AS w FROM v GROUP BY ALL),
c AS (SELECT model_id, column_name, sum(t) OVER o AS ct, sum(w) OVER o AS cw, sum(t) OVER p AS nt, sum(w) OVER p AS nw FROM g
      WINDOW o AS (PARTITION BY model_id, column_name ORDER BY x), p AS (PARTITION BY model_id, column_name)),
d AS (SELECT model_id, column_name, any_value(nt) AS nt, any_value(nw) AS nw,
        CASE WHEN any_value(nt) > 0 AND any_value(nw) > 0 THEN max(abs(ct / nt - cw / nw)) END AS drift FROM c GROUP BY ALL)
SELECT m.model_id, m.company_id, k.column_name, CAST(coalesce(nt, 0) AS BIGINT) AS n_train, CAST(coalesce(nw, 0) AS BIGINT) AS n_new, drift
FROM m, (SELECT unnest({SENSOR_COLUMNS!r}) AS column_name) k
LEFT JOIN d ON d.model_id = m.model_id AND d.column_name = k.column_name
"""
