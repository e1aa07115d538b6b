"""Operators over raw sensor readings: de-duplication, projections, audits and
per-upload summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lineqa.functions.columns import CORE_SENSORS, MODE_KEYS, MODE_TARGETS, SENSOR_COLUMNS, TARGETS
from lineqa.functions.expr import (
    finite_or_null, is_finite, is_missing, json_number, lower_trim, nan_to_null, parse_reading_time,
    upper_trim_or,
)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Collapse re-sent copies: rows equal in every column count once.

    Spark normalises NaN and -0.0 in grouping keys, so NaN equals NaN here.
    The shuffle is hash-partitioned on the whole row, so no machine or upload
    can make a hot partition.
    """
    return readings.distinct()


def reading_copies(readings: DataFrame) -> DataFrame:
    """One row per distinct whole row with the number of times it was received."""
    cols = [F.col(c) for c in readings.columns]
    return (readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
            .select("reading_id", "upload_id", "udi", "n_copies"))


def split_features_targets(readings: DataFrame, predictors=SENSOR_COLUMNS, targets=TARGETS,
                           key: str = "reading_id") -> DataFrame:
    """Key, numeric predictors (NaN as NULL) and targets of distinct readings."""
    df = distinct_readings(readings)
    present = set(df.columns)
    out = [F.col(key)]
    out += [nan_to_null(F.col(c)).alias(c) if dict(df.dtypes)[c] in ("double", "float") else F.col(c)
            for c in predictors if c in present]
    out += [F.col(t) for t in targets if t in present]
    return df.select(*out)


def id_like(name: str, tokens=("id", "udi")) -> bool:
    """True when a '_'-separated token of the name is an identifier token.
    Token matching keeps names such as 'humidity_pct' that merely contain 'id'."""
    return any(t in tokens for t in name.lower().split("_"))


def drop_id_categorical(df: DataFrame, targets=TARGETS, drop: list[str] | None = None) -> DataFrame:
    """Drop text columns and identifier-like columns, keeping the targets.

    ``drop`` replaces the proposed list when given. The rule reads only the
    schema, so this is a projection with no job of its own.
    """
    if drop is None:
        drop = [f.name for f in df.schema.fields
                if f.name not in targets and (isinstance(f.dataType, StringType) or id_like(f.name))]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(drop)])


def infinity_audit(readings: DataFrame, columns=SENSOR_COLUMNS) -> DataFrame:
    """Counts of +inf and -inf cells per numeric column, in one pass."""
    inf = float("inf")
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count_if(x == F.lit(inf)).alias(f"{c}__pos"), F.count_if(x == F.lit(-inf)).alias(f"{c}__neg")]
    wide = readings.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__pos`, `{c}__neg`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n_pos_inf, n_neg_inf)")


def upload_quality_report(readings: DataFrame, columns=SENSOR_COLUMNS, late_hours: int = 24) -> DataFrame:
    """One data-quality line per upload.

    The whole-row counts and the distinct-row counts are two aggregates by
    upload; each is partially aggregated before its shuffle, so a large upload
    does not concentrate rows in one task.
    """
    totals = readings.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.min("received_at").alias("_first_received"))
    distinct = distinct_readings(readings)
    missing = sum((F.when(is_missing(F.col(c).cast("double")), 1).otherwise(0) for c in columns), F.lit(0))
    infinite = sum((F.when(F.abs(F.col(c).cast("double")) == F.lit(float("inf")), 1).otherwise(0)
                    for c in columns), F.lit(0))
    per_row = distinct.select(
        "upload_id", "received_at",
        missing.alias("_missing"), infinite.alias("_infinite"),
        parse_reading_time("reading_time").isNull().alias("_bad_time"))
    joined = per_row.join(totals, "upload_id")
    late = F.col("received_at") > F.col("_first_received") + F.expr(f"INTERVAL {late_hours} HOURS")
    dist = joined.groupBy("upload_id", "n_rows").agg(
        F.count(F.lit(1)).alias("_n_distinct"),
        F.sum("_missing").cast("bigint").alias("n_missing"),
        F.sum("_infinite").cast("bigint").alias("n_infinite"),
        F.count_if("_bad_time").alias("n_bad_time"),
        F.count_if(late).alias("n_late"))
    return dist.select("upload_id", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeated"),
                       "n_missing", "n_infinite", "n_bad_time", "n_late")


def pack_features(readings: DataFrame, columns=SENSOR_COLUMNS) -> DataFrame:
    """Sensor values as a map column; NULL/NaN map to NULL, the key stays present."""
    entries = []
    for c in columns:
        entries += [F.lit(c), nan_to_null(F.col(c).cast("double"))]
    return readings.withColumn("features", F.create_map(*entries))


def numeric_json_map(c) -> F.Column:
    """Parse a JSON object text into map<string,double>, keeping numeric values
    only. NULL, unparseable or non-object text gives an empty map."""
    v = F.try_parse_json(c)
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
    as_map = F.try_variant_get(obj, "$", "map<string,variant>")
    numeric = F.map_filter(as_map, lambda k, val: F.schema_of_variant(val).rlike("^(BIGINT|DOUBLE|DECIMAL|FLOAT|INT|SMALLINT|TINYINT)"))
    typed = F.transform_values(numeric, lambda k, val: F.try_variant_get(val, "$", "double"))
    return F.coalesce(typed, F.create_map().cast("map<string,double>"))


def extra_number(c, key: str) -> F.Column:
    """One key of the packed extra-features JSON as a double, NULL unless it is a JSON number."""
    v = F.try_variant_get(F.try_parse_json(c), f"$['{key}']", "variant")
    return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|DECIMAL|FLOAT|INT|SMALLINT|TINYINT)"),
                  F.try_variant_get(v, "$", "double"))


def to_reading_catalog(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Distinct readings of sensor uploads in the catalog shape: parsed reading
    time, sensor values as a map, numeric extra features as a map."""
    sensor_uploads = uploads.where(lower_trim("file_type") == "sensor_csv").select("upload_id")
    df = distinct_readings(readings).join(sensor_uploads, "upload_id", "left_semi")
    df = pack_features(df)
    return df.select("reading_id", "upload_id", "sensor_id",
                     parse_reading_time("reading_time").alias("reading_ts"), "features",
                     numeric_json_map(F.col("extra_features")).alias("extra"), "received_at")


def target_rows(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Binary target and failure-mode map per distinct reading, per the upload's task type."""
    tasks = uploads.select("upload_id", lower_trim("task_type").alias("_task")).where(F.col("_task").isNotNull())
    df = distinct_readings(readings).join(tasks, "upload_id")
    mf = F.when(F.col("_task") == "multi_label", F.lit(None).cast("boolean")).otherwise(
        F.col("machine_failure").cast("boolean"))
    entries = []
    for k, c in zip(MODE_KEYS, MODE_TARGETS):
        entries += [F.lit(k), F.col(c)]
    all_null = F.coalesce(*[F.col(c) for c in MODE_TARGETS]).isNull()
    modes = F.when((F.col("_task") == "binary_classification") | all_null,
                   F.lit(None).cast("map<string,int>")).otherwise(F.create_map(*entries))
    return df.select("reading_id", "upload_id", mf.alias("machine_failure"), modes.alias("failure_modes"))


def production_log(readings: DataFrame, anomaly_col: str = "machine_failure") -> DataFrame:
    """One product record per distinct reading, for plant KPIs, with its upload."""
    df = distinct_readings(readings)
    ts = F.coalesce(parse_reading_time("reading_time"), F.col("received_at").cast("timestamp_ntz"))
    return df.select(F.concat(F.col("upload_id"), F.lit("_P"), F.col("udi").cast("string")).alias("product_id"),
                     ts.alias("ts"), "sensor_id",
                     F.col(anomaly_col).cast("boolean").alias("anomaly_detected"),
                     F.lit(True).alias("is_automated"), "upload_id")


def extra_feature_average(readings: DataFrame, field: str = "vibration_mm_s") -> DataFrame:
    """Average of one packed extra-feature field per upload over distinct readings."""
    df = distinct_readings(readings).select("upload_id", extra_number(F.col("extra_features"), field).alias("_v"))
    return df.groupBy("upload_id").agg(F.count("_v").alias("n_values"),
                                       F.coalesce(F.avg("_v"), F.lit(0.0)).alias("avg_value"))


def preview_upload(readings: DataFrame, n: int = 5, extra_keys=("vibration_mm_s", "humidity_pct", "spindle_load_pct")) -> DataFrame:
    """First n readings of each upload by udi, with extra features flattened.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so each task ships at most n rows per upload.
    """
    from pyspark.sql.window import Window
    w = Window.partitionBy("upload_id").orderBy("udi", "reading_id", "received_at")
    top = readings.withColumn("preview_no", F.row_number().over(w)).where(F.col("preview_no") <= n)
    return top.select("upload_id", F.col("preview_no").cast("int"), "reading_id", "udi", "torque_nm", "machine_failure",
                      *[extra_number(F.col("extra_features"), k).alias(k) for k in extra_keys])


def batch_duration(readings: DataFrame) -> DataFrame:
    """First and last parsed reading time per upload and the span in whole minutes."""
    ts = parse_reading_time("reading_time")
    agg = (readings.select("upload_id", ts.alias("_ts")).where(F.col("_ts").isNotNull())
           .groupBy("upload_id").agg(F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts")))
    micros = F.unix_micros(F.col("last_ts").cast("timestamp")) - F.unix_micros(F.col("first_ts").cast("timestamp"))
    return agg.withColumn("duration_minutes", (micros / F.lit(60_000_000)).cast("bigint"))


def class_presence(readings: DataFrame, target: str = "machine_failure") -> DataFrame:
    """Classes present per upload and whether both binary classes occur."""
    counts = (distinct_readings(readings).where(F.col(target).isNotNull())
              .groupBy("upload_id", target).agg(F.count(F.lit(1)).alias("n_rows")))
    from pyspark.sql.window import Window
    w = Window.partitionBy("upload_id")
    both = (F.max(F.when(F.col(target) == 0, 1).otherwise(0)).over(w)
            + F.max(F.when(F.col(target) == 1, 1).otherwise(0)).over(w)) == 2
    return counts.withColumn("trainable", both)


def detect_task_type(readings: DataFrame, targets=TARGETS, by: str = "upload_id") -> DataFrame:
    """Router rule per group and target: 2 distinct values binary, 3-20 integral
    values multiclass, one value unknown, otherwise regression."""
    df = distinct_readings(readings)
    stack = ", ".join(f"'{t}', cast(`{t}` as double)" for t in targets)
    long = df.selectExpr(by, f"stack({len(targets)}, {stack}) as (target, y)").where(F.col("y").isNotNull())
    stats = long.groupBy(by, "target").agg(F.count_distinct("y").alias("n_distinct"),
                                            F.bool_and(F.col("y") == F.floor("y")).alias("_integral"))
    task = (F.when(F.col("n_distinct") == 2, "binary")
            .when((F.col("n_distinct") >= 3) & (F.col("n_distinct") <= 20) & F.col("_integral"), "multiclass")
            .when(F.col("n_distinct") >= 2, "regression").otherwise("unknown"))
    return stats.select(by, "target", "n_distinct", task.alias("task"))


def infer_task_type(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trainer rule per column: at most 20 distinct values, all integral, is
    classification; anything else is regression. NULL and NaN are ignored."""
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, y)").where(
        F.col("y").isNotNull() & ~F.isnan("y"))
    stats = long.groupBy("column_name").agg(F.count_distinct("y").alias("n_distinct"),
                                            F.coalesce(F.bool_and(F.col("y") == F.floor("y")), F.lit(True)).alias("all_integral"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("all_integral", F.lit(True)).alias("all_integral"))
    task = F.when((F.col("n_distinct") <= 20) & F.col("all_integral"), "classification").otherwise("regression")
    return out.withColumn("task", task)


def quality_trends(readings: DataFrame) -> DataFrame:
    """Daily defect rate and sensor averages per product type."""
    df = distinct_readings(readings).select(
        F.to_date(parse_reading_time("reading_time")).alias("day"),
        upper_trim_or("product_type", "UNKNOWN").alias("product_type"),
        "machine_failure", finite_or_null("torque_nm").alias("_torque"), "tool_wear_min").where(F.col("day").isNotNull())
    return df.groupBy("day", "product_type").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.try_divide(F.count_if(F.col("machine_failure") == 1), F.count("machine_failure")).cast("double").alias("defect_rate"),
        F.avg("_torque").alias("avg_torque"), F.avg("tool_wear_min").alias("avg_tool_wear"))


def approx_distinct_products(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct products per machine and month. The
    sketch merges map-side, so a busy machine costs one small state per task."""
    return (readings.select("sensor_id", F.trunc(F.col("received_at").cast("date"), "month").alias("month"),
                            F.trim("product_id").alias("_p"))
            .groupBy("sensor_id", "month").agg(F.approx_count_distinct("_p", rsd).alias("n_products")))


def approx_sensor_limits(readings: DataFrame, columns=CORE_SENSORS, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th/95th percentiles per machine and column with mergeable
    quantile sketches (rank error about 1/accuracy)."""
    df = distinct_readings(readings)
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr("sensor_id", f"stack({len(columns)}, {stack}) as (column_name, x)").where(is_finite(F.col("x")))
    agg = long.groupBy("sensor_id", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", [0.05, 0.95], accuracy).alias("_q"))
    return agg.select("sensor_id", "column_name", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p95"))
