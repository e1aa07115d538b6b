"""Exact top-k search by inner product, in tiles of queries and candidates.

Vectors are packed into blocks of rows. Each tile joins one block of queries
with one block of candidates, multiplies the two matrices and keeps the best
rows of every query. These short lists are merged in rounds of ``MERGED`` at a
time, so no task holds more than a tile or a few lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lineqa.llm.tables import stored

#: Most rows of a block of queries or candidates.
QUERY_ROWS, CANDIDATE_ROWS = 2048, 8192
#: Lists of one query that are merged at a time.
MERGED = 32


def _blocks(vectors: DataFrame, rows: int, total: int) -> DataFrame:
    """Rows (block, ids, values, width): about ``rows`` vectors each, dealt by a hash of the id."""
    blocks = max(1, -(-total // rows))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("block", F.size("vector").alias("width")).agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("values"))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates (id, vector) of each query (id, vector) by integer inner product.

    Vectors hold whole numbers (array<long>). A query isn't its own candidate,
    only vectors of equal length are compared, and equal scores go to the
    smaller id. Candidates that repeat an id count each for themselves; of
    queries that repeat one, the smallest vector is searched. Returns query_id, rank (from 1), vec_id, score. Queries without
    any candidate have no rows.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    queries, candidates = stored(queries, "queries"), stored(candidates, "candidates")
    of_queries = stored(_blocks(queries, QUERY_ROWS, queries.count()), "query-blocks")
    of_candidates = stored(_blocks(candidates, CANDIDATE_ROWS, candidates.count()), "candidate-blocks")
    places = of_candidates.select(F.col("block").alias("tile"), "width")
    tiles = (of_queries.select("width", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
             .join(places, "width").join(of_candidates.withColumnRenamed("block", "tile"), ["tile", "width"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tile, width = batch["tile"][i].as_py(), batch["width"][i].as_py()
                q_ids, c_ids = np.asarray(batch["query_ids"][i].values), np.asarray(batch["ids"][i].values)
                a = np.asarray(batch["query_values"][i].values).reshape(len(q_ids), width)
                b = np.asarray(batch["values"][i].values).reshape(len(c_ids), width)
                order = np.argsort(c_ids, kind="stable")
                c_ids, b = c_ids[order], b[order]
                bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
                kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
                b = b.astype(kind).T
                for at in range(0, len(q_ids), 256):
                    yield _best(q_ids[at:at + 256], a[at:at + 256].astype(kind) @ b, c_ids, k, tile)

    best = tiles.mapInArrow(search, "query_id long, vec_id long, score long, tile long")
    first = F.col("score").desc(), F.col("vec_id")
    lists = of_candidates.agg(F.max("block")).first()[0]
    while lists is not None and lists > 0:
        best = best.withColumn("tile", F.floor(F.col("tile") / MERGED))
        window = Window.partitionBy("query_id", "tile").orderBy(*first)
        best = best.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k).drop("rank")
        lists //= MERGED
    window = Window.partitionBy("query_id").orderBy(*first)
    return best.select("query_id", F.row_number().over(window).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _best(q_ids: np.ndarray, scores: np.ndarray, c_ids: np.ndarray, k: int, tile: int) -> pa.RecordBatch:
    """The k best of each row of scores; ``c_ids`` ascend."""
    rows, cols = [], []
    own = np.searchsorted(c_ids, q_ids), np.searchsorted(c_ids, q_ids, side="right")
    for i in np.flatnonzero(own[0] < own[1]):
        scores[i, own[0][i]:own[1][i]] = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    keep = min(k, len(c_ids))
    least = np.partition(scores, len(c_ids) - keep, axis=1)[:, len(c_ids) - keep]
    for i, q in enumerate(q_ids):
        near = np.flatnonzero(scores[i] >= least[i])
        near = near[c_ids[near] != q]
        near = near[np.argsort(-scores[i][near], kind="stable")[:k]]
        rows.append(np.full(len(near), i))
        cols.append(near)
    rows, cols = np.concatenate(rows), np.concatenate(cols)
    return pa.RecordBatch.from_pydict({"query_id": q_ids[rows], "vec_id": c_ids[cols],
                                       "score": scores[rows, cols].astype(np.int64), "tile": np.full(len(rows), tile)})


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(id, vector) with every component turned into floor(scale * x); rows with missing or non-finite parts are left out."""
    x = F.col("embedding")
    good = x.isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    return embeddings.where(good).select(F.col("vec_id").cast("long").alias("id"), F.transform(
        x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long")).alias("vector"))
