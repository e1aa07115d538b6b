"""Feature synthesis and selection.

Candidates are column expressions, so generating them is a projection and
scoring them is one aggregate: correlations come from ``covar_pop`` and
``stddev_pop`` (numerically stable, mergeable partial aggregates) over the
rows where both sides are finite. Only scores, bounded by the number of
candidates, reach the driver.
"""

from __future__ import annotations

import ast
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineqa.functions.expr import finite_or_null, is_finite

EPS = 1e-6


def _fmt(x: float) -> str:
    return f"{x:g}".replace("e-0", "e-").replace("e+0", "e+")


@dataclass(frozen=True)
class Candidate:
    name: str
    position: int
    formula: str
    column: Column


def pair_candidates(columns: list[str], eps: float = EPS) -> list[Candidate]:
    """Product, ratio and difference for every ordered pair (a before b), in
    generation order pair by pair then x, div, minus. A non-finite input or a
    zero divisor gives NULL."""
    out = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            xa, xb = finite_or_null(a), finite_or_null(b)
            divisor = xb + F.lit(eps)
            specs = [
                (f"{a}_x_{b}", f"{a} * {b}", xa * xb),
                (f"{a}_div_{b}", f"{a} / ({b} + {_fmt(eps)})", F.when(divisor != 0, xa / divisor)),
                (f"{a}_minus_{b}", f"{a} - {b}", xa - xb),
            ]
            for name, formula, col in specs:
                out.append(Candidate(name, len(out), formula, col))
    return out


def with_candidates(df: DataFrame, candidates: list[Candidate], keep: list[str]) -> DataFrame:
    return df.select(*[F.col(k) for k in keep], *[c.column.alias(c.name) for c in candidates])


def long_candidates(df: DataFrame, candidates: list[Candidate], key: str = "reading_id") -> DataFrame:
    """One row per input row and candidate: (key, feature_name, position, value)."""
    entries = F.array(*[F.struct(F.lit(c.name).alias("feature_name"), F.lit(c.position).alias("position"),
                                 c.column.alias("value")) for c in candidates])
    return df.select(F.col(key), F.inline(entries))


def abs_corr(x: Column, y: Column) -> Column:
    """|Pearson r| over rows where both are finite; 0 with under two rows or zero variance.
    Usable inside ``agg`` (grouped or global)."""
    both = is_finite(x) & is_finite(y)
    xm, ym = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    cov, sx, sy = F.covar_pop(xm, ym), F.stddev_pop(xm), F.stddev_pop(ym)
    r = F.when((F.count_if(both) >= 2) & (sx > 0) & (sy > 0), F.abs(cov / (sx * sy))).otherwise(F.lit(0.0))
    return F.least(r, F.lit(1.0))


def _corr_agg(x: str = "x", y: str = "y", digits: int | None = 6) -> Column:
    r = abs_corr(F.col(x), F.col(y))
    return F.round(r, digits) if digits is not None else r


def score_candidates(df: DataFrame, candidates: list[Candidate], targets: list[str], digits: int = 6,
                     by: list[str] | None = None) -> DataFrame:
    """Long table (by..., feature_name, position, target, score) of rounded |r|.

    Candidates are computed once per row, then each row is expanded to one
    (candidate, target) record inside the same pipelined stage and reduced
    by a partial hash aggregate on that small key, so the shuffle carries a
    few rows per task and the plan stays small whatever the candidate count.
    """
    by = by or []
    wide = with_candidates(df, candidates, by + targets)
    cands = F.array(*[F.struct(F.lit(c.name).alias("feature_name"), F.lit(c.position).alias("position"),
                               F.col(c.name).alias("x")) for c in candidates])
    tgts = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y")) for t in targets])
    long = (wide.select(*by, F.inline(cands), tgts.alias("_t"))
            .select(*by, "feature_name", "position", "x", F.inline("_t")))
    return long.groupBy(*by, "feature_name", "position", "target").agg(_corr_agg(digits=digits).alias("score"))


def best_scores(scores: DataFrame, targets: list[str], by: list[str] | None = None) -> DataFrame:
    """Largest score over targets per candidate; ties go to the earlier target."""
    by = by or []
    order = F.array_position(F.array(*[F.lit(t) for t in targets]), F.col("target"))
    keyed = scores.withColumn("_k", F.struct("score", (-order).alias("_o")))
    best = keyed.groupBy(*by, "feature_name", "position").agg(F.max_by("target", "_k").alias("best_target"),
                                                               F.max("score").alias("score"))
    return best.select(*by, "feature_name", "position", "score", "best_target")


def rank_scores(scores: DataFrame, threshold: float = 0.2, k: int | None = 20, by: list[str] | None = None) -> DataFrame:
    """Candidates scoring at least ``threshold``, ranked by score descending then
    generation order; the best ``k`` kept."""
    by = by or []
    w = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("position")) if by else \
        Window.orderBy(F.col("score").desc(), F.col("position"))
    ranked = scores.where(F.col("score") >= threshold).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k) if k else ranked


def pair_correlations(df: DataFrame, columns: list[tuple[str, Column]], by: list[str] | None = None,
                      digits: int | None = None) -> DataFrame:
    """|r| for every pair (a before b) of the given columns, pairwise-complete:
    (by..., a, b, r). Each row expands to its pairs inside the pipeline; a
    partial aggregate on (a, b) keeps the shuffle small."""
    by = by or []
    names = [n for n, _ in columns]
    wide = df.select(*by, *[c.alias(n) for n, c in columns])
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                               F.col(b).cast("double").alias("y"))
                      for i, a in enumerate(names) for b in names[i + 1:]])
    long = wide.select(*by, F.inline(pairs))
    return long.groupBy(*by, "a", "b").agg(_corr_agg(digits=digits).alias("r"))


def collinear_drops(df: DataFrame, ordered: list[tuple[str, Column]], threshold: float) -> set[str]:
    """Names dropped by the upper-triangle rule: column j goes when |r| with any
    earlier column, dropped or not, exceeds the threshold. One aggregate pass;
    only the pair scores (bounded by the column count squared) are collected."""
    if len(ordered) < 2:
        return set()
    return {r["b"] for r in pair_correlations(df, ordered).where(F.col("r") > threshold).select("b").collect()}


def grouped_collinear(df: DataFrame, ranked: DataFrame, candidates: list[Candidate], by: list[str],
                      threshold: float = 0.9) -> DataFrame:
    """Per group, mark ranked candidates dropped by the upper-triangle rule.

    Each group's ranking (at most k names) is attached to its rows as an
    array; every row then emits only the pairs among its own group's ranked
    candidates, and a partial aggregate on (group, a, b) scores them.
    """
    order = ranked.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "position"))), lambda e: e["position"]).alias("_idx"))
    wide = with_candidates(df, candidates, by)
    values = F.array(*[F.col(c.name) for c in candidates])
    rows = wide.join(order, by).select(*by, "_idx", values.alias("_v"))
    n = F.size("_idx")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1)), F.when(n >= 2, F.lit(1)).otherwise(F.lit(-1))),
        lambda i: F.transform(
            F.sequence(i + 1, n - 1),
            lambda j: F.struct(F.element_at("_idx", i + 1).alias("a"), F.element_at("_idx", j + 1).alias("b"),
                               F.element_at("_v", F.element_at("_idx", i + 1) + 1).alias("x"),
                               F.element_at("_v", F.element_at("_idx", j + 1) + 1).alias("y")))))
    long = rows.where(n >= 2).select(*by, F.inline(pairs))
    scored = long.groupBy(*by, "a", "b").agg(_corr_agg(digits=None).alias("r"))
    hits = (scored.where(F.col("r") > threshold).select(*by, F.col("b").alias("position")).distinct()
            .withColumn("_dropped", F.lit(True)))
    return (ranked.join(hits, [*by, "position"], "left").withColumn("kept", F.col("_dropped").isNull())
            .drop("_dropped"))


# Spelling of the arithmetic operators in generated feature names.
OPERATOR_NAMES = {"*": "_mul_", "/": "_div_", "+": "_plus_", "-": "_minus_"}


def formula_name(formula: str) -> str:
    name = formula.replace(" ", "")
    for op, word in OPERATOR_NAMES.items():
        name = name.replace(op, word)
    return name


def formula_column(formula: str, columns: list[str]) -> Column:
    """Turn arithmetic over $n placeholders (0-based column numbers) into a
    column expression. Python's own parser reads the formula; division
    becomes ``try_divide`` so a zero divisor gives NULL. Raises ValueError
    for anything else."""
    text = re.sub(r"\$(\d+)", r"__c\1", formula)
    if "$" in text:
        raise ValueError(f"unknown column number in {formula!r}")
    try:
        tree = ast.parse(text, mode="eval")
    except SyntaxError as exc:
        raise ValueError(f"cannot parse {formula!r}") from exc

    def build(node) -> Column:
        if isinstance(node, ast.Expression):
            return build(node.body)
        if isinstance(node, ast.BinOp):
            left, right = build(node.left), build(node.right)
            if isinstance(node.op, ast.Add):
                return left + right
            if isinstance(node.op, ast.Sub):
                return left - right
            if isinstance(node.op, ast.Mult):
                return left * right
            if isinstance(node.op, ast.Div):
                return F.try_divide(left, right)
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
            inner = build(node.operand)
            return -inner if isinstance(node.op, ast.USub) else inner
        if isinstance(node, ast.Constant) and isinstance(node.value, (int, float)) and not isinstance(node.value, bool):
            return F.lit(float(node.value))
        if isinstance(node, ast.Name) and node.id.startswith("__c"):
            i = int(node.id[3:])
            if i >= len(columns):
                raise ValueError(f"column number {i} out of range in {formula!r}")
            return F.col(columns[i]).cast("double")
        raise ValueError(f"unsupported element in {formula!r}")

    return build(tree)


def formula_features(df: DataFrame, formulas: list[str], columns: list[str], key: str = "reading_id"):
    """Evaluate user formulas. Returns (long frame, skipped formulas, lineage rows)."""
    valid, skipped = [], []
    for f in formulas:
        try:
            valid.append((formula_name(f), f, formula_column(f, columns)))
        except ValueError as exc:
            skipped.append((f, str(exc)))
    if not valid:
        empty = df.sparkSession.createDataFrame([], f"{key} bigint, feature_name string, formula string, value double")
        return empty, skipped, []
    entries = F.array(*[F.struct(F.lit(n).alias("feature_name"), F.lit(f).alias("formula"), c.alias("value"))
                        for n, f, c in valid])
    return df.select(F.col(key), F.inline(entries)), skipped, [(n, f) for n, f, _ in valid]
