"""Removal of passages that repeat across documents, in whole lines.

Runs of lines are found by winnowing: every run of at least ``GRAM_WORDS``
words has a hash, and in every stretch of ``RUN_WORDS`` words the smallest one
is selected. Two texts that share a run of ``RUN_WORDS`` words so select a
common hash in it. The first text in which it stands is the run's home; each
match with it grows in both directions as far as the lines agree, and the
later copy goes. As the home may have only part of a longer run, the texts with
a match are then compared by all their runs that just reach ``RUN_WORDS`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lineqa.llm.process import released
from lineqa.llm.tables import stored
from lineqa.llm.words import WordBatch, mix, word_batches

#: Every repeated run of ``RUN_WORDS`` words is found, and none of under ``GRAM_WORDS`` is removed.
RUN_WORDS, GRAM_WORDS = 50, 25


def _line_hashes(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the hash of each line (by its words, 0 without any) and its number of words."""
    breaks = np.flatnonzero(words.data == 10)
    until = np.searchsorted(words.starts, breaks)
    order = np.arange(len(words.hashes), dtype=np.uint64)
    for i in range(len(words)):
        own = slice(np.searchsorted(breaks, words.offsets[i]), np.searchsorted(breaks, words.offsets[i + 1]))
        edges = np.concatenate([[words.first[i]], until[own], [words.first[i + 1]]]).astype(np.int64)
        sizes, hashes = np.diff(edges), np.zeros(len(edges) - 1, np.uint64)
        if edges[-1] > edges[0]:
            within = order[edges[0]:edges[-1]] - np.repeat(edges[:-1], sizes).astype(np.uint64)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes[edges[0]:edges[-1]] + (within << np.uint64(7))), dtype=np.uint64)])
            hashes = mix(sums[edges[1:] - edges[0]] - sums[edges[:-1] - edges[0]])
            hashes[sizes == 0] = 0
        yield hashes, sizes


def _run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of lines, which don't depend on where a run stands."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes) * np.arange(1, len(hashes) + 1, dtype=np.uint64), dtype=np.uint64)])
    plain = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[ends] - sums[starts] - (plain[ends] - plain[starts]) * starts.astype(np.uint64))


def select_runs(hashes: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """(hash, first line) of the selected runs of a text."""
    words = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.flatnonzero(sizes)
    ends = np.searchsorted(words, words[starts] + GRAM_WORDS)
    starts, ends = starts[ends < len(words)], ends[ends < len(words)]
    if not len(starts):
        return []
    grams = _run_hashes(hashes, starts, ends)
    reach = np.minimum(np.searchsorted(words, words[starts] + RUN_WORDS), len(words))
    last = np.searchsorted(ends, reach, side="right")
    chosen = {i + int(grams[i:k].argmin()) for i, (k, r) in enumerate(zip(last.tolist(), reach.tolist(), strict=True)) if r < len(words)}
    return [(int(grams[i].view(np.int64)), int(starts[i])) for i in sorted(chosen)]


def whole_runs(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and end of all runs that reach ``RUN_WORDS`` words only with their last or only with their first line.

    Together they cover every longer run.
    """
    words = np.concatenate([[0], np.cumsum(sizes)])
    full = np.flatnonzero(sizes)
    ends = np.searchsorted(words, words[full] + RUN_WORDS)
    starts = np.searchsorted(words, words[full + 1] - RUN_WORDS, side="right") - 1
    runs = np.concatenate([np.stack([full, ends], 1)[ends < len(words)], np.stack([starts, full + 1], 1)[starts >= 0]])
    first, last = np.unique(runs, axis=0).T
    return _run_hashes(hashes, first, last), first, last


def _line_table(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, hashes, sizes, runs) of each text: its lines' hashes and numbers of words, and its selected runs."""
    runs = pa.list_(pa.struct([("run", pa.int64()), ("line", pa.int32())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts, selected = [], [], []
            for _, words in word_batches(batch["text"]):
                for own, sizes in _line_hashes(words):
                    hashes.append(own.view(np.int64))
                    counts.append(sizes)
                    selected.append([{"run": run, "line": line} for run, line in select_runs(own, sizes)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(hashes, pa.list_(pa.int64())),
                                              pa.array(counts, pa.list_(pa.int32())), pa.array(selected, runs)],
                                             ["doc_id", "text_key", "hashes", "sizes", "runs"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        released(read), "doc_id long, text_key long, hashes array<long>, sizes array<int>, runs array<struct<run:long,line:int>>")


def _repeated_runs(table: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, last): runs of ``RUN_WORDS`` words of the texts in a line table that stand in an earlier place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [whole_runs(np.asarray(a.values).view(np.uint64), np.asarray(n.values)) for a, n in zip(batch["hashes"], batch["sizes"], strict=True)]
            of = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            run, first, last = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.uint64)] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(of)), batch["text_key"].take(pa.array(of)), pa.array(run.view(np.int64)),
                                              pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                             ["doc_id", "text_key", "run", "first", "last"])

    runs = stored(table.select("doc_id", "text_key", "hashes", "sizes").mapInArrow(
        released(read), "doc_id long, text_key long, run long, first int, last int"), "runs")
    here = F.struct("doc_id", "text_key", "first", "last")
    homes = runs.groupBy("run").agg(F.min(here).alias("home"), F.max(here).alias("end")).where("home < end").select("run", "home")
    earlier = F.struct("home.doc_id", "home.text_key") < F.struct("doc_id", "text_key")
    return runs.join(homes, "run").where(earlier | (F.col("home.last") <= F.col("first"))).select("doc_id", "text_key", "first", "last")


def _joined(cuts: DataFrame) -> DataFrame:
    """(doc_id, text_key, cuts) with overlapping and adjacent line ranges made one."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for ranges in batch["cuts"].to_pylist():
                own = []
                for x in sorted(ranges, key=lambda x: x["first"]):
                    if own and x["first"] <= own[-1]["last"]:
                        own[-1]["last"] = max(own[-1]["last"], x["last"])
                    else:
                        own.append(x)
                out.append(own)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(out, kind)], ["doc_id", "text_key", "cuts"])

    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    return (cuts.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
            .mapInArrow(released(join), "doc_id long, text_key long, cuts array<struct<first:int,last:int>>"))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, cuts): line ranges that an earlier document, or an earlier place in the same one, has too."""
    table = stored(_line_table(docs), "lines")
    here = F.struct("doc_id", "text_key", "line")
    places = table.select("doc_id", "text_key", F.inline("runs"))
    homes = places.groupBy("run").agg(F.min(here).alias("home"), F.max(here).alias("last")).where("home < last").select("run", "home")
    shared = stored(places.join(homes, "run").select("doc_id", "text_key", "line", "home"), "shared")
    later = shared.where(here > F.col("home"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    matches = (later.join(table.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("hashes").alias("of_home")).dropDuplicates(["_id", "_key"]),
                          same("home.doc_id", "_id") & same("home.text_key", "_key"))
               .select("doc_id", "text_key", "line", F.col("home.line").alias("at"), "of_home"))
    own = table.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "hashes").dropDuplicates(["_id", "_key"])
    pairs = matches.join(own, same("doc_id", "_id") & same("text_key", "_key")).select("doc_id", "text_key", "line", "at", "hashes", "of_home")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = [], []
            for line, at, a, b in zip(batch["line"].to_pylist(), batch["at"].to_pylist(), batch["hashes"], batch["of_home"], strict=True):
                a, b = np.asarray(a.values), np.asarray(b.values)
                back = a[:line][::-1][:at] != b[:at][::-1][:line]
                ahead = a[line:][:len(b) - at] != b[at:][:len(a) - line]
                first.append(line - (int(back.argmax()) if back.any() else len(back)))
                last.append(line + (int(ahead.argmax()) if ahead.any() else len(ahead)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                                             ["doc_id", "text_key", "first", "last"])

    matched = shared.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    runs = _repeated_runs(table.join(matched, same("doc_id", "_id") & same("text_key", "_key"), "left_semi"))
    return _joined(pairs.mapInArrow(released(extend), "doc_id long, text_key long, first int, last int").unionByName(runs))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Rows like those of ``docs`` (doc_id, text and any others) without lines that repeat a passage of an earlier document.

    The order is that of doc_id, null first. A passage's first copy stays. Case
    and white space don't matter. A text that only repeats others becomes
    empty; null and empty texts stay as they are. Rows of equal doc_id and
    text count as one document and are treated alike.
    """
    key = F.xxhash64("text")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("text_key"))
    cuts = _repeated_lines(keyed).select(F.struct("doc_id", "text_key").alias("_of"), "cuts")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").cast("long").alias("_id"), key.alias("_key"))
    rows = rows.join(cuts, F.col("_id").eqNullSafe(F.col("_of.doc_id")) & (F.col("_key") == F.col("_of.text_key")), "left")
    lines = F.split("_row.text", "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.exists("cuts", lambda c: (c["first"] <= i) & (i < c["last"])))
    text = F.when(F.col("cuts").isNull(), F.col("_row.text")).otherwise(F.array_join(left, "\n"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
