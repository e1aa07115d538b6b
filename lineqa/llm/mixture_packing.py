"""Packing of documents into training sequences that all have the same mix of sources.

Every source is a queue of tokens: its documents one after the other. Each
sequence is a window that deficit round-robin fills: a source earns its share
of the window, is served the whole tokens it has earned, and carries the rest
to the next window. Documents are cut wherever a window's portion ends, so no
sequence has padding.

What a window takes of each queue depends only on the queues' lengths. Each
task works this out for the windows that its own documents reach, in blocks
whose first deficits follow from the number of tokens before them. So token
ids stay where they were made, and no task sees a whole queue.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from lineqa.llm.byte_tokens import byte_ids
from lineqa.llm.tables import stored

#: Windows whose deficits are carried from one to the next; blocks of them are worked out independently.
BLOCK_WINDOWS = 1024
#: Rows and token bytes handed to Spark at once.
BATCH_ROWS, BATCH_BYTES = 50_000, 4 << 20


def tail(tokens: int) -> list[int]:
    """Lengths of the last sequences: powers of two, which need no padding."""
    return [1 << k for k in reversed(range(tokens.bit_length())) if tokens >> k & 1]


class Windows:
    """What every window takes from each queue.

    ``sizes`` are the queues' lengths and ``weights`` their target proportions.
    A queue that runs dry leaves its share to the others.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], capacity: int):
        self.sizes, self.capacity = np.array(sizes, np.int64), capacity
        self.weights = np.array(weights, float) / max(sum(weights), 1e-300)
        total = int(self.sizes.sum())
        self.full, self.tail = total // capacity, tail(total % capacity)
        self.blocks = -(-(self.full + len(self.tail)) // BLOCK_WINDOWS)

    def _lengths(self, first: int, last: int) -> np.ndarray:
        short = self.tail[max(0, first - self.full):max(0, last - self.full)]
        return np.array([self.capacity] * max(0, min(last, self.full) - first) + short, np.int64)

    def _at(self, time: float) -> np.ndarray:
        """Tokens served of each queue when those of weight 1 have sent ``time`` tokens."""
        return np.minimum(self.sizes, np.floor(self.weights * time + 0.5).astype(np.int64))

    def served(self, tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each queue among the first ``tokens`` of all windows, and the deficits then."""
        low, high = 0.0, 2.0 * (float((self.sizes / self.weights).max()) + 1)
        while low < (middle := (low + high) / 2) < high:
            low, high = (middle, high) if self._at(middle).sum() < tokens else (low, middle)
        before, after = self._at(low), self._at(high)
        # Tokens that are due at the same moment go in the order of the queues.
        due = np.cumsum(after - before)
        count = before + np.clip(tokens - before.sum() - (due - (after - before)), 0, after - before)
        owed = np.minimum(self.sizes, self.weights * high) - count
        return count, owed - owed.mean()

    @lru_cache(maxsize=64)
    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each window of a block begins in each queue (one row more for the end), and what it takes."""
        first = number * BLOCK_WINDOWS
        lengths = self._lengths(first, first + BLOCK_WINDOWS)
        start = min(first, self.full) * self.capacity + sum(self.tail[:max(0, first - self.full)])
        begin, deficit = self.served(start)
        left = self.served(start + int(lengths.sum()))[0] - begin
        takes, later = np.zeros((len(lengths), len(left)), np.int64), self.sizes - begin - left
        for k, length in enumerate(lengths):
            earns = self.weights * (left + later > 0)
            deficit = deficit + length * earns / earns.sum()
            take = np.minimum(np.maximum(np.floor(deficit), 0).astype(np.int64), left)
            take = np.clip(length - (np.cumsum(take) - take), 0, take)
            room = int(length - take.sum())
            while room:
                waiting = np.flatnonzero(left > take)
                chosen = waiting[np.argsort((take - deficit)[waiting], kind="stable")[:room]]
                take[chosen] += 1
                room -= len(chosen)
            deficit, left, takes[k] = deficit - take, left - take, take
        return begin + np.concatenate([np.zeros((1, len(left)), np.int64), np.cumsum(takes, axis=0)]), takes

    def portions(self, queue: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that hold the queue's tokens [start, end): where each begins in the queue, its number and the offset there."""
        time = (start + 0.5) / self.weights[queue]
        number = min(self.blocks - 1, max(0, int(self._at(time).sum() - 1)) // (self.capacity * BLOCK_WINDOWS))
        while number and self.block(number)[0][0, queue] > start:
            number -= 1
        out = []
        while number < self.blocks:
            edges, takes = self.block(number)
            if edges[0, queue] >= end:
                break
            some = np.flatnonzero(takes[:, queue])
            out.append((edges[some, queue], number * BLOCK_WINDOWS + some, takes[some, :queue].sum(axis=1)))
            number += 1
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def queued_tokens(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Rows (doc_id, source, part, before, doc_tokens, ids): token ids and the tokens of the same source earlier in the part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = byte_ids(tokenizer_path), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        before: dict[str | None, int] = {}
        for batch in batches:
            rows, held = [], 0
            for doc_id, source, text in zip(*(batch[c] for c in ("doc_id", "source", "text")), strict=True):
                ids, of = encoder.encode(text.as_py() or "") + end, source.as_py()
                rows.append((doc_id.as_py(), of, part, before.get(of, 0), len(ids) // 4, ids))
                before[of] = before.get(of, 0) + len(ids) // 4
                held += len(ids)
                if held > BATCH_BYTES:
                    yield _batch(rows, schema)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, schema)

    schema = pa.schema({"doc_id": pa.int64(), "source": pa.string(), "part": pa.int32(), "before": pa.int64(),
                        "doc_tokens": pa.int64(), "ids": pa.binary()})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text").mapInArrow(
        encode, "doc_id long, source string, part int, before long, doc_tokens long, ids binary")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _cut(batch: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
    """The pieces of a batch of documents; their ids stay in the batch's own memory."""
    queue, at, size = (np.asarray(batch[c]) for c in ("queue", "at", "doc_tokens"))
    found = []
    for q in np.unique(queue):
        rows = np.flatnonzero(queue == q)
        edge, number, offset = windows.portions(int(q), int(at[rows].min()), int((at + size)[rows].max()))
        first = np.searchsorted(edge, at[rows], side="right") - 1
        n = np.searchsorted(edge, (at + size)[rows], side="left") - first
        row = np.repeat(rows, n)
        window = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        start = np.maximum(edge[window], at[row])
        found.append((row, start - at[row], number[window], offset[window] + start - edge[window]))
    row, start, sequence, offset = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((start, row))
    row, start, sequence, offset = (x[order] for x in (row, start, sequence, offset))
    ids = batch["ids"].cast(pa.large_binary())
    begins = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
    cuts = np.append(begins[row] + 4 * start, begins[-1])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(cuts), ids.buffers()[2]])
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].take(pa.array(row)), batch["source"].take(pa.array(row)), pa.array(start), pa.array(np.diff(cuts) // 4),
         pieces.cast(pa.binary()), pa.array(size[row]), pa.array(sequence), pa.array(offset)],
        ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def mixed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0,
                    weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pack all documents (doc_id, source, text) into sequences of ``capacity`` tokens with equal mixes of sources.

    ``weights`` gives each source's target proportion; by default that is its
    share of all tokens, so that all sources last to the end. The last tokens
    fill sequences whose lengths are powers of two. Each document ends with
    ``end_id``; a null text has only that. Null is a source like any other,
    repeated rows are packed each for itself, an empty table gives no rows and
    other columns are ignored. One number per source comes to the driver.

    Returns per piece doc_id, source, start (in its document), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. The
    pieces of a sequence follow each other without gaps from offset 0.
    """
    tokens = stored(queued_tokens(docs, tokenizer_path, end_id), "queued-tokens")
    parts = stored(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n")), "queue-parts")
    totals = sorted(parts.groupBy("source").agg(F.sum("n").alias("n")).collect(), key=lambda x: (x.source is None, x.source or ""))
    queues = tokens.sparkSession.createDataFrame([(x.source, i) for i, x in enumerate(totals)], "source string, queue int")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")).alias("p")
    # Stored, so that Spark knows the size and leaves the ids in place where it is small.
    starts = stored(starts.join(F.broadcast(queues.alias("q")), F.col("p.source").eqNullSafe(F.col("q.source"))).select(
        F.col("p.source").alias("of"), F.col("part").alias("of_part"), "ahead", "queue"), "queue-starts")
    shares = [x.n if weights is None else weights[x.source] for x in totals]
    shared = tokens.sparkSession.sparkContext.broadcast(([x.n for x in totals], shares, capacity))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = None
        for batch in batches:
            windows = windows or Windows(*shared.value)
            if len(batch):
                pieces = _cut(batch, windows)
                yield from (pieces.slice(k, BATCH_ROWS) for k in range(0, len(pieces), BATCH_ROWS))

    placed = tokens.join(starts, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of")))
    return placed.select("doc_id", "source", "queue", (F.col("ahead") + F.col("before")).alias("at"), "doc_tokens", "ids").mapInArrow(
        cut, "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
