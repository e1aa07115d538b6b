"""Plant KPI jobs over readings and the repair log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lineqa.operators import kpi, readings as rd
from lineqa.operators.store import append_new, output_dir, store_latest, write_groups
from lineqa.plans.sqlparts import READING_TS, finite, minutes
from lineqa.sources.tables import read_table


def kpi_dashboard(spark: SparkSession, data_dir: str, as_of=kpi.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Dashboard row per machine: mean torque, alarms, first-pass rate, output,
    automation, MTTR, MTBF and quality cost. The rows join the metrics history
    in ``dashboard_metrics``; a second run for the same time replaces those that changed."""
    rows = kpi.dashboard(read_table(spark, data_dir, "sensor_readings"), read_table(spark, data_dir, "repair_log"), as_of)
    history = store_latest(rows, f"{output_dir(spark, out_dir)}/dashboard_metrics", ["metric_time", "sensor_id"])
    return history.where(F.col("metric_time") == F.lit(as_of).cast("timestamp_ntz"))


KPI_DASHBOARD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
m AS (SELECT sensor_id, avg(CASE WHEN {finite('torque_nm')} THEN torque_nm END) a,
        count(*) FILTER (WHERE machine_failure = 1) alarms, count(*) n,
        count(*) FILTER (WHERE machine_failure = 0) passed,
        min(received_at) f, max(received_at) l FROM r GROUP BY sensor_id),
rp AS (SELECT DISTINCT * FROM repair_log),
tt AS (SELECT sensor_id, avg({minutes('failure_timestamp', 'resolved_timestamp')}) mttr FROM rp
       WHERE resolved_timestamp IS NOT NULL AND resolved_timestamp >= failure_timestamp GROUP BY sensor_id),
bf AS (SELECT sensor_id, count(DISTINCT failure_timestamp) k, min(failure_timestamp) f, max(failure_timestamp) l
       FROM repair_log GROUP BY sensor_id)
SELECT TIMESTAMP '2025-07-01 00:00:00' AS metric_time, m.sensor_id, coalesce(a, 0.0) AS avg_value,
  alarms AS alarm_count, passed / n AS first_time_pass_rate,
  CASE WHEN bf.k >= 2 THEN {minutes('bf.f', 'bf.l')} / (bf.k - 1) ELSE 180.0 END AS mtbf_minutes,
  coalesce(tt.mttr, 0.0) AS mttr_minutes, alarms * 5.5 AS q_cost, n AS prod_count,
  CASE WHEN m.l > m.f THEN n / ({minutes('m.f', 'm.l')} / 60.0) END AS prod_per_hour, 1.0 AS automation_rate
FROM m LEFT JOIN tt USING (sensor_id) LEFT JOIN bf USING (sensor_id)
"""


def kpi_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time to repair per machine and source, open and negative repairs left out."""
    return kpi.mttr(read_table(spark, data_dir, "repair_log"))


KPI_MTTR_SQL = f"""
WITH rp AS (SELECT DISTINCT sensor_id, failure_timestamp, resolved_timestamp, source FROM repair_log),
x AS (SELECT sensor_id, upper(trim(source)) AS source,
        resolved_timestamp IS NOT NULL AND resolved_timestamp >= failure_timestamp AS ok,
        {minutes('failure_timestamp', 'resolved_timestamp')} AS d FROM rp)
SELECT sensor_id, source, count(*) FILTER (WHERE ok) AS n_repairs, avg(d) FILTER (WHERE ok) AS mttr_minutes,
       count(*) FILTER (WHERE NOT ok) AS n_excluded
FROM x GROUP BY sensor_id, source HAVING count(*) FILTER (WHERE ok) > 0
"""


def kpi_mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time between failures per machine from failure start times."""
    return kpi.mtbf(read_table(spark, data_dir, "repair_log"))


KPI_MTBF_SQL = f"""
SELECT sensor_id, count(DISTINCT failure_timestamp) AS n_failures,
  CASE WHEN count(DISTINCT failure_timestamp) >= 2
       THEN {minutes('min(failure_timestamp)', 'max(failure_timestamp)')} / (count(DISTINCT failure_timestamp) - 1)
       ELSE 180.0 END AS mtbf_minutes
FROM repair_log GROUP BY sensor_id
"""


def kpi_first_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of products per upload that passed without an anomaly."""
    return kpi.first_pass_rate(read_table(spark, data_dir, "sensor_readings"))


KPI_FIRST_PASS_RATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT upload_id, count(*) AS n_products, count(*) FILTER (WHERE machine_failure = 0) AS n_passed,
       coalesce(count(*) FILTER (WHERE machine_failure = 0) / count(*), 0.0) AS first_pass_rate
FROM r GROUP BY upload_id
"""


def repair_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair records with derived duration and status, appended to ``repairs`` once each."""
    records = kpi.repair_records(read_table(spark, data_dir, "repair_log")).distinct()
    return append_new(records, f"{output_dir(spark, out_dir)}/repairs",
                      ["sensor_id", "failure_timestamp", "resolved_timestamp", "source"])


REPAIR_LOG_INGEST_SQL = f"""
SELECT sensor_id, failure_timestamp, resolved_timestamp, upper(trim(source)) AS source,
  CASE WHEN resolved_timestamp IS NOT NULL THEN {minutes('failure_timestamp', 'resolved_timestamp')} END AS repair_duration_minutes,
  CASE WHEN resolved_timestamp IS NULL THEN 'open' WHEN resolved_timestamp < failure_timestamp THEN 'invalid' ELSE 'closed' END AS status
FROM (SELECT DISTINCT * FROM repair_log)
"""


def repair_backlog(spark: SparkSession, data_dir: str, as_of=kpi.DEFAULT_AS_OF) -> DataFrame:
    """Open repairs per machine as of a time, with the oldest one and its age."""
    return kpi.repair_backlog(read_table(spark, data_dir, "repair_log"), as_of)


REPAIR_BACKLOG_SQL = f"""
SELECT sensor_id, count(*) AS n_open, min(failure_timestamp) AS oldest_failure,
  {minutes('min(failure_timestamp)', "TIMESTAMP '2025-07-01 00:00:00'")} / 60.0 AS oldest_age_hours
FROM (SELECT DISTINCT * FROM repair_log)
WHERE failure_timestamp <= TIMESTAMP '2025-07-01 00:00:00'
  AND (resolved_timestamp IS NULL OR resolved_timestamp > TIMESTAMP '2025-07-01 00:00:00')
GROUP BY sensor_id
"""


def kpi_sensor_average(spark: SparkSession, data_dir: str, field: str = "vibration_mm_s") -> DataFrame:
    """Average of one packed extra-feature field per upload."""
    return rd.extra_feature_average(read_table(spark, data_dir, "sensor_readings"), field)


KPI_SENSOR_AVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
v AS (SELECT upload_id, CASE WHEN json_valid(extra_features)
        AND json_type(extra_features, '$.vibration_mm_s') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(json_extract(extra_features, '$.vibration_mm_s') AS DOUBLE) END AS x FROM r)
SELECT upload_id, count(x) AS n_values, coalesce(avg(x), 0.0) AS avg_value FROM v GROUP BY upload_id
"""


def production_log_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One product record per distinct reading for plant KPIs, stored by upload in ``production_log``."""
    log = rd.production_log(read_table(spark, data_dir, "sensor_readings"))
    return write_groups(log, f"{output_dir(spark, out_dir)}/production_log", "upload_id").drop("upload_id")


PRODUCTION_LOG_BUILD_SQL = f"""
SELECT upload_id || '_P' || CAST(udi AS VARCHAR) AS product_id, coalesce({READING_TS}, received_at) AS ts,
       sensor_id, CAST(machine_failure AS BOOLEAN) AS anomaly_detected, TRUE AS is_automated
FROM (SELECT DISTINCT * FROM sensor_readings)
"""


def machine_availability(spark: SparkSession, data_dir: str, as_of=kpi.DEFAULT_AS_OF) -> DataFrame:
    """Monthly availability of each machine, overlapping repairs counted once."""
    return kpi.availability(read_table(spark, data_dir, "repair_log"), as_of)


MACHINE_AVAILABILITY_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, failure_timestamp AS f,
             least(coalesce(resolved_timestamp, TIMESTAMP '2025-07-01'), TIMESTAMP '2025-07-01') AS t
           FROM repair_log WHERE failure_timestamp < TIMESTAMP '2025-07-01'
             AND (resolved_timestamp IS NULL OR resolved_timestamp >= failure_timestamp)),
e AS (SELECT sensor_id, f AS ts, 1 AS d FROM r UNION ALL SELECT sensor_id, t, -1 FROM r
      UNION ALL SELECT s.sensor_id, m.ts, 0 FROM (SELECT DISTINCT sensor_id FROM r) s,
        (SELECT unnest(generate_series(date_trunc('month', min(f)), TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS ts FROM r) m),
g AS (SELECT sensor_id, ts, sum(d) AS d FROM e GROUP BY ALL),
o AS (SELECT sensor_id, ts, lead(ts) OVER w AS next_ts, sum(d) OVER w AS n_open FROM g WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
dn AS (SELECT sensor_id, CAST(date_trunc('month', ts) AS DATE) AS month, sum(epoch_us(next_ts) - epoch_us(ts)) / 60000000.0 AS down
       FROM o WHERE n_open > 0 AND next_ts > ts GROUP BY ALL),
fl AS (SELECT sensor_id, CAST(date_trunc('month', f) AS DATE) AS month, count(DISTINCT f) AS n FROM r GROUP BY ALL)
SELECT dn.sensor_id, dn.month, down AS downtime_minutes, coalesce(n, 0) AS n_failures,
  1 - down / ((epoch_us(least(CAST(dn.month + INTERVAL 1 MONTH AS TIMESTAMP), TIMESTAMP '2025-07-01'))
               - epoch_us(CAST(dn.month AS TIMESTAMP))) / 60000000.0) AS availability
FROM dn LEFT JOIN fl ON fl.sensor_id = dn.sensor_id AND fl.month = dn.month
"""
