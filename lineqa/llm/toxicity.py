"""Toxic passages, and from them a toxicity score for every text.

Words get the log-odds of standing in a toxic text, shrunk by a Dirichlet
prior. All maximal segments of positive total are found in one scan. How high
the best segment of a clean text of some length gets follows an extreme-value
law; a text's excess over it is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from lineqa.llm.tables import stored
from lineqa.llm.words import WordBatch, mix, word_batches

#: Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 40_000
#: Bytes of a word's beginning, which tells something about words not seen before.
STEM = 5
#: Weight of the prior in texts, and what every word costs a segment.
PRIOR, COST = 4.0, 1.5


@dataclass
class ToxicityModel:
    """Log-odds of toxic words and word beginnings by hash, the clean texts' extreme-value law, and the probability curve.

    ``codes`` ascend. Words that aren't listed count as neutral.
    """

    codes: np.ndarray
    odds: np.ndarray
    rate: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, words: WordBatch) -> np.ndarray:
        out = np.zeros(len(words.hashes))
        for codes in _features(words) if len(self.codes) else ():
            at = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
            out = np.maximum(out, np.where(self.codes[at] == codes, self.odds[at], 0))
        return out

    def excess(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """How far the best segment lies above what a clean text of this length shows."""
        return np.clip(self.rate * np.asarray(best) - self.log_k - np.log(np.maximum(n_words, 1)), -20, 20)

    def probability(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.excess(best, n_words) + self.offset)))


def _features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of whole words and of their beginnings."""
    return words.hashes.view(np.int64), mix(words.beginnings(STEM)).view(np.int64)


def segments(scores: np.ndarray, cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (from, to, total) of scores less the cost, in one pass.

    Each is a run that no extension or part beats; they don't overlap.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores - cost)])
    # Each with the place of the nearest earlier one that starts lower, so that no search passes a segment twice.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > cost).tolist():
        start, low, high = i, sums[i], sums[i + 1]
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, i + 1, low, high, at))
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


def _by_text(words: WordBatch) -> Iterator[np.ndarray]:
    """The different features of each text."""
    whole, stem = _features(words)
    for i in range(len(words)):
        own = slice(words.first[i], words.first[i + 1])
        yield np.unique(np.concatenate([whole[own], stem[own]]))


def _toxic_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, words in word_batches(batch["text"]):
            own = list(_by_text(words))
            half = np.repeat(np.asarray(batch["half"])[start:start + len(words)], [len(x) for x in own])
            yield pa.RecordBatch.from_pydict({"half": pa.array(half, pa.int32()), "code": np.concatenate(own)})


def _training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, toxic, half) of about ``most`` labelled documents at most, chosen by a hash of the id."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(labels.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000))
    few = labels.where(draw < int(share * 1_000_000)).select("doc_id", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(2)).cast("int").alias("half"))
    rows = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")
    return rows.groupBy("text").agg(F.max("toxic").alias("toxic"), F.min("half").alias("half"))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from documents (doc_id, text) with labels (doc_id, toxic).

    The curve is fitted on scores of each half under the words of the other.
    """
    rows = stored(_training_rows(docs, labels, most), "labelled")
    toxic = rows.where("toxic > 0").mapInArrow(_toxic_features, "half int, code long")
    found = (toxic.groupBy("code").agg(F.count("*").alias("n"), F.sum("half").alias("toxic_1")).where("n > 1")
             .select("code", (F.col("n") - F.col("toxic_1")).alias("toxic_0"), "toxic_1").orderBy("code").toPandas())
    codes = rows.sparkSession.sparkContext.broadcast(found["code"].to_numpy(np.int64))

    def count_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codes.value
        totals = np.zeros((2, len(known)), np.int64)
        for batch in batches if len(known) else ():
            for start, words in word_batches(batch["text"]):
                for half, own in zip(batch["half"][start:start + len(words)].to_pylist(), _by_text(words), strict=True):
                    at = np.searchsorted(known, own).clip(max=len(known) - 1)
                    totals[half, at[known[at] == own]] += 1
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_pydict({"place": used, "clean_0": totals[0][used], "clean_1": totals[1][used]})

    clean = (rows.where("toxic <= 0").mapInArrow(count_clean, "place long, clean_0 long, clean_1 long").groupBy("place")
             .agg(F.sum("clean_0").alias("clean_0"), F.sum("clean_1").alias("clean_1")).toPandas().set_index("place"))
    found = found.join(clean).fillna(0)
    sizes = {(x.half, x.toxic > 0): x.n for x in rows.groupBy("half", (F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}

    def model(*halves: int) -> ToxicityModel:
        clean, toxic = (sum(found[f"{x}_{k}"].to_numpy(float) for k in halves) for x in ("clean", "toxic"))
        n = [sum(sizes.get((k, x), 0) for k in halves) + 1 for x in (False, True)]
        odds = np.log(toxic + PRIOR * n[1] / sum(n)) - np.log(clean + PRIOR * n[0] / sum(n)) - np.log(n[1] / n[0])
        return ToxicityModel(found["code"].to_numpy(np.int64)[odds > COST], odds[odds > COST])

    held = [score(rows.where(F.col("half") == k), model(1 - k)).select("best", "n_words", "toxic") for k in (0, 1)]
    seen = held[0].unionByName(held[1]).toPandas()
    return _calibrated(model(0, 1), seen["best"].to_numpy(float), seen["n_words"].to_numpy(float), seen["toxic"].to_numpy() > 0)


def _calibrated(model: ToxicityModel, best: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value law by moments on clean texts, and a logistic curve on all."""
    clean = ~toxic & (n_words > 0)
    if clean.sum() > 1 and best[clean].std() > 0:
        model.rate = float(np.pi / (np.sqrt(6) * best[clean].std()))
    if clean.any():
        model.log_k = float((model.rate * best[clean] - np.log(n_words[clean])).mean() - np.euler_gamma)
    x = np.column_stack([model.excess(best, n_words), np.ones(len(best))])
    beta, ridge = np.zeros(2), np.diag([0.1, 0.1])
    for _ in range(30 if len(best) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
    model.slope, model.offset = max(float(beta[0]), 0.0), float(beta[1])
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1), best, n_words and passages (from, to, total: word numbers) to docs with a ``text``, which is dropped.

    Columns of these names in ``docs`` are replaced. A null text counts as empty; it has no passage and a low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "score", "best", "n_words", "passages")]
    kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64()), ("total", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found, sizes = [], []
            for _, words in word_batches(batch["text"]):
                scores = model.word_scores(words).astype(float)
                found += [segments(scores[words.first[i]:words.first[i + 1]]) for i in range(len(words))]
                sizes += np.diff(words.first).tolist()
            best = np.array([max((x[2] for x in own), default=0.0) for own in found])
            significant = [[{"from": a, "to": b, "total": t} for a, b, t in own if model.excess(t, n) > 0] for own, n in zip(found, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(model.probability(best, np.array(sizes)), pa.float64()), pa.array(best, pa.float64()),
                 pa.array(sizes, pa.int64()), pa.array(significant, kind)], [*kept, "score", "best", "n_words", "passages"])

    docs = docs.select(*kept, "text")
    schema = T.StructType(docs.schema.fields[:-1]).add("score", "double").add("best", "double").add("n_words", "long")
    return docs.mapInArrow(scan, schema.add("passages", T.ArrayType(T.StructType([T.StructField(*x) for x in (("from", T.LongType()), ("to", T.LongType()), ("total", T.DoubleType()))]))))
