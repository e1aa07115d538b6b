"""Isolation-forest outlier flags (Liu, Ting and Zhou 2008).

Training data per tree is bounded (256 rows): a deterministic hash sample of
the usable rows is dealt to the trees, each tree is grown in its own group
(``applyInPandas`` on at most 256 rows), and the forest — 100 trees of at
most 511 nodes, a size fixed by the parameters, not the data — is attached to
the scoring UDF. Scoring is an Arrow-batched pass over all rows; the cut for
the top share comes from a quantile sketch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lineqa.functions.expr import hash_key, is_finite
from lineqa.operators.store import save_once


def c_factor(n: int) -> float:
    """Average unsuccessful-search path length in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    feat, thr, left, right, size = [], [], [], [], []

    def node(idx, depth):
        me = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(len(idx))
        if depth >= max_depth or len(idx) <= 1:
            return me
        lo, hi = x[idx].min(axis=0), x[idx].max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        feat[me], thr[me] = f, t
        mask = x[idx, f] < t
        left[me] = node(idx[mask], depth + 1)
        right[me] = node(idx[~mask], depth + 1)
        return me

    node(np.arange(len(x)), 0)
    return feat, thr, left, right, size


def fit_forest(usable: DataFrame, columns: list[str], key: str, trees: int = 100, sample: int = 256,
               seed: int = 42) -> list[dict]:
    """Grow the forest; returns the trees as small dicts of node arrays."""
    n = usable.count()
    take = min(sample, n)
    wanted = 1.5 * trees * take
    copies = max(1, math.ceil(wanted / max(n, 1)))
    fraction = min(1.0, wanted / (max(n, 1) * copies))
    pool = usable.where(F.pmod(hash_key(key, f"{seed}-pool"), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000)))
    # Small inputs are dealt several times (each copy to a different tree) so every tree gets `take` rows.
    deal = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    dealt = pool.withColumn("_copy", deal).withColumn(
        "tree", F.pmod(hash_key(F.concat(F.col(key).cast("string"), F.lit(":"), F.col("_copy").cast("string")),
                                f"{seed}-tree"), F.lit(trees)))
    dealt = dealt.dropDuplicates(["tree", key])
    from pyspark.sql.window import Window
    w = Window.partitionBy("tree").orderBy(
        hash_key(F.concat(F.col(key).cast("string"), F.lit(":"), F.col("tree").cast("string")), f"{seed}-rank"), F.col(key))
    dealt = dealt.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= take)
    max_depth = int(math.ceil(math.log2(max(take, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1000 + tree_id)
        f, t, l, r, s = _grow(pdf[columns].to_numpy(dtype=float), rng, max_depth)
        return pd.DataFrame([{"tree": tree_id, "feat": f, "thr": t, "left": l, "right": r, "size": s}])

    schema = "tree long, feat array<int>, thr array<double>, left array<int>, right array<int>, size array<int>"
    forest = dealt.select("tree", *columns).groupBy("tree").applyInPandas(grow, schema)
    return [r.asDict() for r in forest.collect()]


def path_lengths(x: np.ndarray, tree: dict) -> np.ndarray:
    feat, thr = np.asarray(tree["feat"]), np.asarray(tree["thr"])
    left, right, size = np.asarray(tree["left"]), np.asarray(tree["right"]), np.asarray(tree["size"])
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        i = np.where(active)[0]
        go_left = x[i, feat[node[i]]] < thr[node[i]]
        node[i] = np.where(go_left, left[node[i]], right[node[i]])
        depth[i] += 1
        active = feat[node] >= 0
    return depth + np.array([c_factor(int(s)) for s in size[node]])


def isolation_scores(usable: DataFrame, columns: list[str], forest: list[dict], sample: int = 256) -> DataFrame:
    norm = c_factor(sample)

    @F.pandas_udf(DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        mean_path = np.mean([path_lengths(x, t) for t in forest], axis=0)
        return pd.Series(np.power(2.0, -mean_path / norm))

    return usable.withColumn("_score", score(*[F.col(c) for c in columns]))


def isolation_outliers(frame: DataFrame, columns: list[str], key: str = "reading_id", share: float = 0.01,
                       trees: int = 100, sample: int = 256, seed: int = 42, min_rows: int = 10) -> DataFrame | None:
    """(key, is_outlier) for every row of ``frame``: 1 for the top ``share`` of
    isolation scores among rows whose columns are all finite, else 0.
    Returns None when fewer than ``min_rows`` rows are usable."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & is_finite(c)
    tagged = frame.withColumn("_usable", ok)
    usable = tagged.where("_usable").select(key, *[F.col(c).cast("double").alias(c) for c in columns])
    n = usable.count()
    if n < min_rows:
        return None
    take = min(sample, n)
    forest = fit_forest(usable, columns, key, trees, take, seed)
    # Stored, as both the cut and the flags need the scores.
    scored = save_once(isolation_scores(usable, columns, forest, take).select(key, "_score"), "isolation-scores")
    cut = scored.agg(F.percentile_approx("_score", 1.0 - share, 100_000)).first()[0]
    flags = scored.select(key, (F.col("_score") > cut).cast("int").alias("_flag"))
    return (tagged.join(flags, key, "left")
            .select(key, F.coalesce(F.when(F.col("_usable"), F.col("_flag")), F.lit(0)).cast("int").alias("is_outlier")))
