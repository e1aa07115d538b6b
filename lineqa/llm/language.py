"""Languages of texts, word by word.

Every word gets a score for each known language from its letter triples, and
its script rules out languages that are not written in it. The most likely
sequence of languages, in which each change costs ``SWITCH``, labels spans of
a mixed text. The language of most words is that of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from lineqa.llm.process import released
from lineqa.llm.words import WordBatch, word_batches

#: Labelled documents that a model is fitted on, about.
TRAINING_DOCUMENTS = 20_000
#: Different letter triples, and the log-likelihood that a change of language must gain.
TRIPLES, SWITCH = 1 << 16, 12.0
UNKNOWN = "und"

#: Scripts by the first byte of a letter in UTF-8: no letter, Latin, Greek, Cyrillic, Hebrew, Arabic, Indic and Thai, Kana, Han, Hangul, other.
SCRIPTS = 11
_SCRIPT = np.zeros(256, np.uint8)
for _first, _last, _number in ((65, 90, 1), (97, 122, 1), (0xC3, 0xCA, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3), (0xD6, 0xD7, 4), (0xD8, 0xDD, 5),
                               (0xE0, 0xE0, 6), (0xE1, 0xE1, 10), (0xE3, 0xE3, 7), (0xE4, 0xE9, 8), (0xEA, 0xED, 9), (0xF0, 0xF0, 10)):
    _SCRIPT[_first:_last + 1] = _number
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_LETTER = re.compile(r"[^\W\d_]")


def _triples(words: WordBatch) -> np.ndarray:
    """The number of the byte triple around every byte; a text's neighbours don't matter."""
    low = _LOWER[words.data]
    before, after = np.full(len(low), 32, np.uint32), np.full(len(low), 32, np.uint32)
    before[1:], after[:-1] = low[:-1], low[1:]
    full = np.flatnonzero(np.diff(words.offsets))
    before[words.offsets[full]] = 32
    after[words.offsets[full + 1] - 1] = 32
    return ((before * np.uint32(0x9E3779B1) ^ low * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _scripts(words: WordBatch) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPT[words.data], words.starts) if len(words.starts) else np.zeros(0, np.uint8)


@dataclass
class LanguageModel:
    """Log-probabilities of triples by language, and the scripts each is written in."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: WordBatch) -> np.ndarray:
        """(word, language) log-likelihoods; words without letters favour none."""
        out = np.zeros((len(words.starts), len(self.languages)), np.float32)
        if not out.size:
            return out
        codes, scripts = _triples(words), _scripts(words)
        sums = np.zeros(len(codes) + 1)
        for k, table in enumerate(self.triples):
            np.cumsum(table[codes], out=sums[1:])
            out[:, k] = sums[words.ends] - sums[words.starts]
        fits = self.scripts[:, scripts].T
        out[~fits & fits.any(axis=1)[:, None]] -= 50
        out[scripts == 0] = 0
        return out


def shares(sizes: dict[str, int], most: int) -> dict[str, float]:
    """The share to take of each language, so that all of them have equal room among ``most`` texts."""
    out = {}
    for i, (lang, n) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        taken = min(n, most / (len(sizes) - i))
        out[lang], most = taken / n, most - taken
    return out


def _sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` different texts, chosen by their hashes."""
    hashed = labelled.withColumn("_hash", F.xxhash64("text"))
    sizes = hashed.select("lang", "_hash").distinct().groupBy("lang").count().collect()
    cuts = [(lang, int(share * 2**62)) for lang, share in shares({x["lang"]: x["count"] for x in sizes}, most).items()]
    cuts = labelled.sparkSession.createDataFrame(cuts, "lang string, _cut long")
    chosen = hashed.join(F.broadcast(cuts), "lang").where(F.shiftrightunsigned("_hash", 2) < F.col("_cut"))
    return chosen.dropDuplicates(["lang", "_hash"]).select("lang", "text")


def fit(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from (text, lang) rows.

    Of more than ``most`` rows, a seeded sample of about so many different texts
    is taken. Every language has the same room in it, and what a rare one leaves
    goes to the others.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    sample = labelled if labelled.select("lang").count() <= most else _sample(labelled, most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for start, words in word_batches(batch["text"]):
                codes = _triples(words)
                inside = np.repeat(np.arange(len(words)), np.diff(words.offsets))
                of_word = np.repeat(np.arange(len(words)), np.diff(words.first))
                scripts = _scripts(words)
                own = langs[start:start + len(words)]
                for lang in set(own):
                    chosen = own == lang
                    total = totals.setdefault(lang, np.zeros(TRIPLES + SCRIPTS, np.int64))
                    total[:TRIPLES] += np.bincount(codes[chosen[inside]], minlength=TRIPLES)
                    total[TRIPLES:] += np.bincount(scripts[chosen[of_word]], minlength=SCRIPTS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "code": used, "n": total[used]})

    counts = sample.mapInArrow(released(count), "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), TRIPLES + SCRIPTS))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["code"]] = counts["n"]
    triples, scripts = table[:, :TRIPLES] + 0.2, table[:, TRIPLES:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32),
                         scripts >= 0.01 * scripts[:, 1:].sum(axis=1, keepdims=True).clip(1))


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows whose ``text`` has a letter of any script."""

    @F.pandas_udf("boolean")
    def lettered(text: pd.Series) -> pd.Series:
        return text.map(lambda x: bool(_LETTER.search(x or "")))

    return docs.where(lettered("text"))


def best_path(scores: np.ndarray) -> np.ndarray:
    """The language number of every word on the most likely path (words x languages, at least one word)."""
    main = int(scores.sum(axis=0).argmax())
    gain = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, main:main + 1], axis=0, out=gain[1:])
    # A path with n changes has up to n + 1 stretches in other languages.
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= SWITCH / 2:
        return np.full(len(scores), main)
    rows, value, back = scores.tolist(), scores[0].tolist(), []
    for row in rows[1:]:
        top = max(value)
        best, change = value.index(top), top - SWITCH
        back.append([best if change > v else k for k, v in enumerate(value)])
        value = [s + (change if change > v else v) for s, v in zip(row, value, strict=True)]
    path = [value.index(max(value))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and spans (lang, from, to: word numbers) to docs with a ``text``, which is dropped.

    Columns of these names in ``docs`` are replaced. A null text, one without a letter, and any text under a model without
    languages are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "spans")]
    kind = pa.list_(pa.struct([("lang", pa.string()), ("from", pa.int64()), ("to", pa.int64())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out = []
            texts = batch["text"].to_pylist()
            for start, words in word_batches(batch["text"]):
                scores = model.word_scores(words)
                for i in range(len(words)):
                    own = scores[words.first[i]:words.first[i + 1]]
                    if not own.size or not _LETTER.search(texts[start + i] or ""):
                        out.append((UNKNOWN, 0.0, []))
                        continue
                    path = best_path(own)
                    edges = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
                    share = np.bincount(path, minlength=own.shape[1]) / len(path)
                    top = int(share.argmax())
                    sums = own[path == top].sum(axis=0, dtype=float)
                    sure = 1 / np.exp(np.clip(sums - sums[top], -50, 50)).sum()
                    out.append((model.languages[top], float(min(1.0, share[top] * sure)),
                                [{"lang": model.languages[path[a]], "from": a, "to": b} for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]))
            names, sure, spans = zip(*out, strict=True) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(sure, pa.float64()), pa.array(spans, kind)],
                                             [*kept, "lang_pred", "score", "spans"])

    docs = docs.select(*kept, "text")
    schema = T.StructType(docs.schema.fields[:-1]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(released(label), schema.add("spans", T.ArrayType(T.StructType([T.StructField(*x) for x in (("lang", T.StringType()), ("from", T.LongType()), ("to", T.LongType()))]))))
