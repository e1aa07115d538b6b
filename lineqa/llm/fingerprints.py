"""Document fingerprints by consistent weighted sampling.

A document is a bag of word pairs with their counts. Every sample draws, for
each pair, gamma and uniform numbers that depend on the pair alone, and keeps
the pair and count level with the smallest value. Two documents keep the same
in a sample with a chance equal to their generalised Jaccard index: the sum of
the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lineqa.llm.words import mix, word_batches

#: Samples of a fingerprint, words of a term, and terms whose numbers are drawn at a time.
SAMPLES, TERM_WORDS, SLICE_TERMS = 128, 2, 2048
_KEYS = np.random.default_rng(977).integers(1, 2**63, (SAMPLES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents that are read in order by one range, and the most ranges.
RANGE_ROWS, MOST_RANGES = 500, 10_000


def _exponential(draws: np.ndarray) -> np.ndarray:
    """Exponential numbers from uniform 64-bit ones; the largest gives the smallest."""
    return -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)


def _repeated(draws: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln of the sampled value, and the count level, of terms that occur ``counts`` times.

    The scheme needs r and c of Gamma(2, 1) and a uniform beta. They are put
    together from three exponential numbers so that the value of a term that
    occurs once is the first of these: c = once + other, r beta = below and
    r (1 - beta) = ln(c / once).
    """
    once, other, below = _exponential(draws), _exponential(mix(draws)), _exponential(mix(~draws))
    c = once + other
    r = below + np.log(c / once)
    level = np.floor(np.log(counts) / r + below / r)
    return np.log(c) - r * (level + 1) + below, level


def fingerprint(terms: np.ndarray) -> np.ndarray:
    """Sixteen bits for each sample of a bag of term hashes; without terms all are zero."""
    if not len(terms):
        return np.zeros(SAMPLES, np.uint16)
    found, counts = np.unique(terms, return_counts=True)
    found, each = mix(found), np.arange(SAMPLES)
    single, many = found[counts == 1], counts > 1
    kept, level, value = np.zeros(SAMPLES, np.uint64), np.zeros(SAMPLES), np.full(SAMPLES, np.inf)
    if len(single):
        top = np.zeros(SAMPLES, np.uint64)
        for i in range(0, len(single), SLICE_TERMS):
            own = single[i:i + SLICE_TERMS]
            draws = own * _KEYS
            best = draws.argmax(axis=1)
            new = draws[each, best]
            kept, top = np.where(new >= top, own[best], kept), np.maximum(new, top)
        value = np.log(_exponential(top))
    found, counts = found[many], counts[many]
    for i in range(0, len(found), SLICE_TERMS):
        own = found[i:i + SLICE_TERMS]
        values, levels = _repeated(own * _KEYS, counts[i:i + SLICE_TERMS])
        best = values.argmin(axis=1)
        new = values[each, best]
        kept, level = np.where(new < value, own[best], kept), np.where(new < value, levels[each, best], level)
        value = np.minimum(new, value)
    return ((mix(kept + mix(level.astype(np.uint64))) >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, words in word_batches(pa.array(texts, pa.large_string())):
        terms, first = words.shingles(TERM_WORDS)
        out += [fingerprint(terms[first[i]:first[i + 1]]) for i in range(len(words))]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: an estimate of the generalised Jaccard index, 1 for equal texts."""
    return float((a == b).mean())


def with_next(docs: DataFrame, columns: str, step: Callable[[list[tuple]], pa.RecordBatch]) -> DataFrame:
    """Apply ``step`` to (doc_id, text, next text) of all documents in descending doc_id order; the first follows the last.

    The order is cut into ranges that tasks read one row at a time. A range
    also gets a copy of the first document of the one after it. Documents of
    equal id are ordered by text; a missing id comes last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("_key", F.coalesce("doc_id", F.lit(-2**63)))
    n = docs.count()
    ranges = min(MOST_RANGES, n // RANGE_ROWS + 1)
    cuts = docs.agg(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)] or [0.5], 100_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64)) if ranges > 1 else np.zeros(0, np.int64)

    @F.pandas_udf("long")
    def place(key):
        return pd.Series(np.searchsorted(cuts, key.to_numpy()))

    docs = docs.withColumn("_range", place("_key"))
    tops = [(x["_range"], x["top"]) for x in docs.groupBy("_range").agg(F.max("_key").alias("top")).orderBy("_range").collect()]
    follows = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    copies = docs.sparkSession.createDataFrame(follows, "top long, _before long")
    own = F.struct(F.col("_range").alias("at"), F.lit(False).alias("copy"))
    other = F.struct(F.col("_before").alias("at"), F.lit(True).alias("copy"))
    rows = docs.join(F.broadcast(copies), F.col("_key") == F.col("top"), "left").select(
        "doc_id", "text", "_key", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, other))).alias("_to"))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (rows.select("doc_id", "text", "_key", "_to.at", "_to.copy").repartition(parts, "at")
               .sortWithinPartitions("at", "copy", F.desc("_key"), F.desc("text")).select("doc_id", "text", "at", "copy"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ready, held = None, [], 0
        for batch in batches:
            for doc_id, text, at, copy in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if before is not None and before[2] == at and not before[3]:
                    ready.append((before[0], before[1], text))
                    held += len(text)
                before = doc_id, text, at, copy
                if held > 1 << 20:
                    yield step(ready)
                    ready, held = [], 0
        if ready:
            yield step(ready)

    return ordered.mapInArrow(walk, columns)


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, whose second half is the beginning of the next document.

    Documents follow each other in descending doc_id order, the first after the
    last. A null text counts as empty, and empty texts are alike. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hexadecimal),
    near_edited and near_next: the likeness of the text to the edited one and to
    the next document.
    """

    def step(rows: list[tuple]) -> pa.RecordBatch:
        edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for _, text, after in rows]
        own, new = fingerprints([x[1] for x in rows]), fingerprints(edited)
        breaks = [i for i, x in enumerate(rows) if i + 1 == len(rows) or rows[i + 1][1] is not x[2]]
        following = [*own[1:], None]
        for i, mark in zip(breaks, fingerprints([rows[i][2] for i in breaks]), strict=True):
            following[i] = mark
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([x[0] for x in rows], pa.int64()), "n_chars": [len(x[1]) for x in rows],
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": [x.astype(">u2").tobytes().hex() for x in own],
            "edited_fingerprint": [x.astype(">u2").tobytes().hex() for x in new],
            "near_edited": [likeness(a, b) for a, b in zip(own, new, strict=True)],
            "near_next": [likeness(a, b) for a, b in zip(own, following, strict=True)]})

    return with_next(docs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                           "near_edited double, near_next double", step)
