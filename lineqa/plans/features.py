"""Feature jobs: pair synthesis, correlation scoring, veto, ranking, collinear
pruning, user formulas and the line-frame preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineqa.functions.columns import CORE_SENSORS, TARGETS
from lineqa.functions.expr import finite_or_null, is_finite
from lineqa.operators import features as ft
from lineqa.operators import quality as q
from lineqa.operators import readings as rd
from lineqa.operators.store import append_new, output_dir, save_once, write_groups
from lineqa.plans.sqlparts import finite
from lineqa.sources.tables import read_table

DEFAULT_FORMULAS = ["$3 * $2", "$1 - $0", "$4 / ($3 + 1)", "$7 * 2"]


def _labelled(spark, data_dir, target="machine_failure"):
    return rd.distinct_readings(read_table(spark, data_dir, "sensor_readings")).where(F.col(target).isNotNull())


def pairwise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, ratio and difference of every sensor pair, one row per reading and candidate."""
    return ft.long_candidates(_labelled(spark, data_dir), ft.pair_candidates(CORE_SENSORS))


def correlation_filter(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """|r| of each pair feature with machine failure and whether it reaches the threshold."""
    scores = ft.score_candidates(_labelled(spark, data_dir), ft.pair_candidates(CORE_SENSORS), ["machine_failure"])
    return scores.select("feature_name", F.col("position").cast("int"), "score", (F.col("score") >= threshold).alias("kept"))


def manual_feature_veto(spark: SparkSession, data_dir: str, manual=None, threshold: float = 0.9) -> DataFrame:
    """|r| of each pair feature with the manual feature; near-duplicates are vetoed."""
    manual = manual if manual is not None else finite_or_null("torque_nm") * finite_or_null("rotational_speed_rpm")
    df = _labelled(spark, data_dir).withColumn("power_proxy", manual)
    scores = ft.score_candidates(df, ft.pair_candidates(CORE_SENSORS), ["power_proxy"])
    return scores.select("feature_name", F.col("score").alias("r_manual"), (F.col("score") > threshold).alias("vetoed"))


def top_k_features(spark: SparkSession, data_dir: str, k: int = 20, threshold: float = 0.2) -> DataFrame:
    """The best k pair features by |r| with machine failure."""
    scores = ft.score_candidates(_labelled(spark, data_dir), ft.pair_candidates(CORE_SENSORS), ["machine_failure"])
    return ft.rank_scores(scores, threshold, k).select("rank", "feature_name", "score")


def prune_collinear(spark: SparkSession, data_dir: str, k: int = 20, threshold: float = 0.9) -> DataFrame:
    """Ranked pair features with a kept flag from the upper-triangle collinearity rule."""
    df = _labelled(spark, data_dir)
    cands = ft.pair_candidates(CORE_SENSORS)
    ranked = ft.rank_scores(ft.score_candidates(df, cands, ["machine_failure"]), 0.2, k).select("rank", "feature_name")
    order = [r["feature_name"] for r in ranked.orderBy("rank").collect()]
    by_name = {c.name: c.column for c in cands}
    dropped = ft.collinear_drops(df, [(n, by_name[n]) for n in order], threshold)
    flags = df.sparkSession.createDataFrame([(n, n not in dropped) for n in order] or [], "feature_name string, kept boolean")
    return ranked.join(flags, "feature_name").select("rank", "feature_name", "kept")


def multi_target_features(spark: SparkSession, data_dir: str, targets=TARGETS, threshold: float = 0.2) -> DataFrame:
    """Pair features correlated at least 0.2 with any of several targets, no ranking or pruning."""
    df = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings"))
    targets = [t for t in targets if t in df.columns]
    scores = ft.score_candidates(df, ft.pair_candidates(CORE_SENSORS), targets)
    best = ft.best_scores(scores, targets)
    return best.where(F.col("score") >= threshold).select("feature_name", "score", "best_target")


def upload_feature_selection(spark: SparkSession, data_dir: str, k: int = 20, threshold: float = 0.2,
                             collinear: float = 0.9, out_dir: str | None = None) -> DataFrame:
    """Per upload: score, rank the top k and prune collinear pair features. The
    newest selection of each upload is kept in ``feature_selection``; name and
    formula of every feature ever kept go to ``feature_lineage``."""
    # Stored with an upload's readings together, so that a task sums up whole uploads and not a few rows of each.
    df = _labelled(spark, data_dir).select("upload_id", "machine_failure", *CORE_SENSORS)
    df = save_once(df.hint("rebalance", "upload_id"), "labelled-readings")
    cands = ft.pair_candidates(CORE_SENSORS)
    scores = ft.score_candidates(df, cands, ["machine_failure"], by=["upload_id"])
    ranked = save_once(ft.rank_scores(scores, threshold, k, by=["upload_id"]), "ranked-features")
    marked = ft.grouped_collinear(df, ranked, cands, ["upload_id"], collinear)
    formulas = df.sparkSession.createDataFrame([(c.name, c.formula) for c in cands], "feature_name string, formula string")
    kept = (marked.where("kept").join(F.broadcast(formulas), "feature_name")
            .select("upload_id", "feature_name", "rank", "score", "formula"))
    out = output_dir(spark, out_dir)
    selection = write_groups(kept, f"{out}/feature_selection", "upload_id")
    append_new(selection.select("upload_id", "feature_name", "formula"), f"{out}/feature_lineage",
               ["upload_id", "feature_name"])
    return selection


def formula_features(spark: SparkSession, data_dir: str, formulas=DEFAULT_FORMULAS,
                     out_dir: str | None = None) -> DataFrame:
    """User arithmetic features over numbered sensor columns. ``formula_lineage``
    records name and formula of each feature, ``skipped_formulas`` those that fail and why."""
    df = rd.distinct_readings(read_table(spark, data_dir, "sensor_readings"))
    values, skipped, lineage = ft.formula_features(df, list(dict.fromkeys(formulas)), CORE_SENSORS)
    out = output_dir(spark, out_dir)
    append_new(spark.createDataFrame(lineage, "feature_name string, formula string"), f"{out}/formula_lineage", ["formula"])
    append_new(spark.createDataFrame(skipped, "formula string, reason string"), f"{out}/skipped_formulas", ["formula"])
    return values


def line_frame_preparation(spark: SparkSession, data_dir: str, threshold: float = 0.95, target: str = "response",
                           out_dir: str | None = None) -> DataFrame:
    """Line frame ready for training: ids and text dropped, near-duplicate
    columns pruned, the rest z-scored; long format. The kept columns with their
    means and deviations are added to ``line_scalers`` with the time of the fit."""
    df = read_table(spark, data_dir, "line_measurements")
    predictors = [c for c, t in df.dtypes if t == "double" and c != target]
    dropped = ft.collinear_drops(df, [(c, F.col(c)) for c in predictors], threshold)
    kept = [c for c in predictors if c not in dropped]
    stats = q.fit_standardizer(df, kept)
    z = q.apply_standardizer(df, stats, keep=("measurement_id",))
    fitted = q.stats_frame(spark, stats).withColumn("fitted_at", F.current_timestamp())
    fitted.coalesce(1).write.mode("append").parquet(f"{output_dir(spark, out_dir)}/line_scalers")
    entries = F.array(*[F.struct(F.lit(c).alias("feature_name"), F.col(c).alias("value")) for c in kept])
    return z.select("measurement_id", F.inline(entries))


# ---- reference statements -------------------------------------------------

def _cand_sql(a: str, b: str):
    both = f"{finite(a)} AND {finite(b)}"
    return [
        (f"{a}_x_{b}", f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) * {b} END"),
        (f"{a}_div_{b}", f"CASE WHEN {both} AND {b} + 1e-6 <> 0 THEN {a} / ({b} + 1e-6) END"),
        (f"{a}_minus_{b}", f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) - {b} END"),
    ]


_CANDS = [c for i, a in enumerate(CORE_SENSORS) for b in CORE_SENSORS[i + 1:] for c in _cand_sql(a, b)]
_CAND_LIST = "(VALUES " + ", ".join(f"('{n}', {i})" for i, (n, _) in enumerate(_CANDS)) + ") AS cl(feature_name, position)"


def _abs_r(x="x", y="y"):
    m = f"(isfinite({x}) AND isfinite({y}))"
    return (f"round(CASE WHEN count(*) FILTER (WHERE {m}) >= 2 AND stddev_pop({x}) FILTER (WHERE {m}) > 0 "
            f"AND stddev_pop({y}) FILTER (WHERE {m}) > 0 THEN least(abs(covar_pop({x}, {y}) FILTER (WHERE {m}) / "
            f"(stddev_pop({x}) FILTER (WHERE {m}) * stddev_pop({y}) FILTER (WHERE {m}))), 1.0) ELSE 0 END, 6)")


def _long_sql(frame: str, target_expr: str, extra_cols: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {extra_cols}'{n}' AS feature_name, {i} AS position, {e} AS x, CAST({target_expr} AS DOUBLE) AS y FROM {frame}"
        for i, (n, e) in enumerate(_CANDS))


_SCORES = f"""f AS (SELECT DISTINCT * FROM sensor_readings WHERE machine_failure IS NOT NULL),
c AS ({_long_sql('f', 'machine_failure')}),
s AS (SELECT cl.feature_name, cl.position, coalesce(sc.score, 0.0) AS score FROM {_CAND_LIST}
      LEFT JOIN (SELECT feature_name, {_abs_r()} AS score FROM c GROUP BY feature_name) sc USING (feature_name))"""

PAIRWISE_FEATURES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM sensor_readings WHERE machine_failure IS NOT NULL)
{' UNION ALL '.join(f"SELECT reading_id, '{n}' AS feature_name, {i} AS position, {e} AS value FROM f" for i, (n, e) in enumerate(_CANDS))}
"""

CORRELATION_FILTER_SQL = f"WITH {_SCORES} SELECT feature_name, position, score, score >= 0.2 AS kept FROM s"

TOP_K_FEATURES_SQL = f"""WITH {_SCORES}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY score DESC, position) AS INTEGER) AS rank, feature_name, score
               FROM s WHERE score >= 0.2) WHERE rank <= 20"""

MANUAL_FEATURE_VETO_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM sensor_readings WHERE machine_failure IS NOT NULL),
g AS (SELECT *, CASE WHEN {finite('torque_nm')} AND {finite('rotational_speed_rpm')} THEN torque_nm * rotational_speed_rpm END AS pp FROM f),
c AS ({_long_sql('g', 'pp')}),
s AS (SELECT cl.feature_name, coalesce(sc.score, 0.0) AS score FROM {_CAND_LIST}
      LEFT JOIN (SELECT feature_name, {_abs_r()} AS score FROM c GROUP BY feature_name) sc USING (feature_name))
SELECT feature_name, score AS r_manual, score > 0.9 AS vetoed FROM s
"""

_T_LONG = " UNION ALL ".join(
    f"SELECT feature_name, position, {ti} AS t_order, '{t}' AS target, x, CAST(t_{t} AS DOUBLE) AS y FROM c"
    for ti, t in enumerate(TARGETS))
MULTI_TARGET_FEATURES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM sensor_readings),
c AS ({" UNION ALL ".join(f"SELECT '{n}' AS feature_name, {i} AS position, {e} AS x, " + ", ".join(f"{t} AS t_{t}" for t in TARGETS) + " FROM f" for i, (n, e) in enumerate(_CANDS))}),
l AS ({_T_LONG}),
s AS (SELECT feature_name, position, t_order, target, {_abs_r()} AS score FROM l GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY score DESC, t_order) AS rn FROM s)
SELECT feature_name, score, target AS best_target FROM b WHERE rn = 1 AND score >= 0.2
"""

FORMULA_FEATURES_SQL = """
WITH f AS (SELECT DISTINCT * FROM sensor_readings)
SELECT reading_id, '$3_mul_$2' AS feature_name, '$3 * $2' AS formula,
       CAST(torque_nm AS DOUBLE) * rotational_speed_rpm AS value FROM f
UNION ALL SELECT reading_id, '$1_minus_$0', '$1 - $0', process_temperature_k - air_temperature_k FROM f
UNION ALL SELECT reading_id, '$4_div_($3_plus_1)', '$4 / ($3 + 1)',
       CASE WHEN torque_nm + 1 <> 0 THEN tool_wear_min / (torque_nm + 1) END FROM f
"""
