"""Mixing the sources of a corpus to target weights.

Each source's documents are laid end to end in a seeded order, shard by shard,
and cut into blocks of equal numbers of words. The Sainte-Laguë method gives
every source, and within it every shard, a whole number of blocks. They are
taken in a row from a seeded start, so that few documents are cut. A source
that gets more blocks than it has repeats some.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from lineqa.llm.process import released
from lineqa.llm.tables import stored

#: Words of all documents are cut into about so many blocks, and documents into at most so many shards a source.
BLOCKS, MOST_SHARDS = 200_000, 20_000
#: A source has at least so many blocks, or blocks of one word.
SOURCE_BLOCKS = 500
#: Documents of a shard, unless there would be too many shards.
SHARD_ROWS = 1024
SPANS = T.ArrayType(T.StructType([T.StructField("copy", T.IntegerType()), T.StructField("from", T.LongType()), T.StructField("to", T.LongType())]))
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text):
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share a total by weight; no share exceeds ``most`` times its size, and the excess is shared again."""
    out, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n > 0}
    while open_:
        rest = total - sum(out[i] for i in range(len(sizes)) if i not in open_)
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * unit
        open_ = open_ - full if full else set()
    return out


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Give seats one by one to the highest quotient votes / (2 * seats so far + 1); ties to the first."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    given = [int(max(0, v * seats / total * (1 - 1e-9) - 1)) for v in votes]
    while sum(given) > seats:
        given = [max(0, x - 1) for x in given]
    heap = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, given, strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - sum(given)):
        _, i = heap[0]
        given[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * given[i] + 1), i))
    return given


def _quotas(aims: Sequence[float], block: int) -> tuple[list[int], list[int]]:
    """The block size and the number of blocks of each source.

    Sources of a size share blocks by highest quotients; smaller ones have smaller blocks, halved until there are enough.
    """
    sizes = [max(1, block >> max(0, math.ceil(math.log2(block * SOURCE_BLOCKS / aim)))) if aim else block for aim in aims]
    quota = [0] * len(aims)
    for size in set(sizes):
        own = [i for i, x in enumerate(sizes) if x == size]
        for i, q in zip(own, sainte_lague([aims[i] for i in own], round(sum(aims[i] for i in own) / size)), strict=True):
            quota[i] = q
    return sizes, quota


def _chosen(size: int, quota: int, blocks: int, seed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where the blocks of a shard begin, and how often each block is taken."""
    edges = np.arange(blocks + 1) * size // blocks
    times = np.full(blocks, quota // blocks)
    times[(np.random.default_rng(seed).integers(blocks) + np.arange(quota % blocks)) % blocks] += 1
    return edges, times


def _spans(start: int, end: int, edges: np.ndarray, times: np.ndarray) -> list[dict]:
    """Word ranges taken of a document at [start, end) of its shard, one list entry per copy."""
    first, last = np.searchsorted(edges, start, side="right") - 1, np.searchsorted(edges, end, side="left")
    out = []
    for copy in range(int(times[first:last].max(initial=0))):
        for k in range(first, last):
            if times[k] > copy:
                a, b = max(start, int(edges[k])) - start, min(end, int(edges[k + 1])) - start
                if out and out[-1]["copy"] == copy and out[-1]["to"] == a:
                    out[-1]["to"] = b
                else:
                    out.append({"copy": copy, "from": a, "to": b})
    return out


def mix(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """Choose what a mix takes of each row (any columns, with ``source`` and ``size`` in words).

    Sources in code-point order, null last, get the weights in turn. The mix
    holds ``share`` times all words, and no source more than ``most`` times its
    own. Adds source_size, target, taken and spans: the word ranges to take, a
    repeated range once per copy. Equal input gives an equal mix.
    """
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), *(c for c, kind in rows.dtypes if kind in ("bigint", "int", "string"))))
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda x: (x.source is None, x.source or ""))
    total = sum(x["size"] for x in sources)
    aims = targets([x["size"] for x in sources], [weights[i % len(weights)] for i in range(len(sources))], share * total, most)
    each = max(1, -(-sum(x.n for x in sources) // MOST_SHARDS), SHARD_ROWS)
    spark = rows.sparkSession
    shards = spark.createDataFrame([(x.source, i, -(-x.n // each), x["size"], aims[i]) for i, x in enumerate(sources)],
                                   "of string, place int, shards long, source_size long, target double")
    rows = (rows.join(F.broadcast(shards), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("_shard", F.pmod(F.col("_order"), "shards")).drop("shards"))
    sizes = rows.groupBy("place", "_shard").agg(F.sum("size").alias("size")).orderBy("place", "_shard").collect()
    block_sizes, quota = _quotas(aims, max(1, total // BLOCKS))
    plan = {}
    shard_sizes = by_place(sizes)
    for i in range(len(sources)):
        own = shard_sizes.get(i, [])
        blocks = [max(1, round(s["size"] / block_sizes[i])) for s in own]
        for s, n, q in zip(own, blocks, sainte_lague([s["size"] for s in own], quota[i]), strict=True):
            plan[i, s["_shard"]] = (s["size"], min(q, int(most * n)), n)
    shared = spark.sparkContext.broadcast(plan)
    window = Window.partitionBy("place", "_shard").orderBy("_order", *(c for c in rows.columns if c in ("doc_id", "size")))
    placed = rows.withColumn("_end", F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)))
    extra = ["place", "_shard", "_order", "_end"]
    schema = T.StructType([x for x in placed.schema if x.name not in extra]).add("taken", "long").add("spans", SPANS)
    spans = pa.list_(pa.struct([("copy", pa.int32()), ("from", pa.int64()), ("to", pa.int64())]))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, blocks = None, None
        for batch in batches:
            out = []
            for place, shard, end, size in zip(*(batch[c].to_pylist() for c in ("place", "_shard", "_end", "size")), strict=True):
                if (place, shard) != known:
                    known, blocks = (place, shard), _chosen(*shared.value[place, shard], (seed, place, shard))
                out.append(_spans(end - size, end, *blocks) if size else [])
            taken = [sum(x["to"] - x["from"] for x in own) for own in out]
            kept = batch.select([c for c in batch.schema.names if c not in extra])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(taken, pa.int64()), pa.array(out, spans)],
                                             [*kept.schema.names, "taken", "spans"])

    return placed.mapInArrow(released(take), schema)


def by_place(sizes: list) -> dict[int, list]:
    """Shard sizes by the number of their source."""
    out: dict[int, list] = {}
    for s in sizes:
        out.setdefault(s.place, []).append(s)
    return out


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size (words; null text: 0), source_size, target of its source, and taken, the words in the mix."""
    rows = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix(rows).select("doc_id", "size", "source_size", "target", "taken")


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: rows like those of ``docs``, a document once per copy, cut where a block begins or ends inside it."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"), "source", word_count("text").alias("size"))
    copies = mix(rows).select("row", "size", F.explode("spans").alias("span"))
    ranges = copies.select("row.*", F.col("size").alias("_size"), F.col("span.from").alias("_from"), F.col("span.to").alias("_to"))

    names, at = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, a, b = batch.column(at), *(np.asarray(x) for x in batch.columns[-3:])
            partly, parts = (a > 0) | (b < size), []
            for i in np.flatnonzero(partly).tolist():
                text = texts[i].as_py()
                words = [x.span() for x in re.finditer(WORDS, text)][a[i]:b[i]]
                parts.append(text[words[0][0]:words[-1][1]])
            columns = batch.columns[:-3]
            columns[at] = pc.replace_with_mask(texts, pa.array(partly), pa.array(parts, texts.type))
            yield pa.RecordBatch.from_arrays(columns, names)

    return ranges.mapInArrow(released(cut), docs.schema)
