"""Packing of documents into training sequences of a fixed number of tokens.

Only the lengths matter for a good packing, and there are no more different
lengths than tokens in a sequence. So the lengths are counted on the cluster,
a small linear program over ways to fill one sequence is solved once, and each
piece then finds its place from its length and its number within that length.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lineqa.llm.process import released
from lineqa.llm.tables import stored
from lineqa.llm.tokens import utf8, word_ids

#: Pieces of one length are numbered in groups of about so many.
GROUP_ROWS = 2048
#: Price updates of the linear program.
PRICE_ROUNDS = 20


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """Highest total price that fits into each capacity, and the last length taken (0: leave a token free).

    ``lengths`` descend, so that the longest of equally good pieces is taken.
    """
    best, last = np.zeros(capacity + 1), [0] * (capacity + 1)
    first = len(lengths) - np.searchsorted(lengths[::-1], np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if (k := first[c]) < len(lengths):
            value = best[c - lengths[k:]] + prices[k:]
            top = value.argmax()
            if value[top] > best[c] + 1e-12:
                best[c], last[c] = value[top], int(lengths[k + top])
    return best, last


def _around(length: int, last: list[int], capacity: int) -> tuple[int, ...]:
    """The best configuration that holds a piece of this length."""
    items, room = [length], capacity - length
    while room > 0:
        if last[room]:
            items.append(last[room])
        room -= last[room] or 1
    return tuple(sorted(items, reverse=True))


def _fractional(histogram: dict[int, int], capacity: int) -> dict[tuple[int, ...], float]:
    """A nearly optimal fractional use of configurations, by multiplicative weights.

    Each round prices the lengths, finds the best configuration around every
    length by dynamic programming, and spends an equal share of the pieces on
    the best of these. Lengths that stay over become dearer for the next round.
    """
    lengths = np.array(sorted(histogram, reverse=True))
    share = np.array([histogram[int(x)] for x in lengths]) / PRICE_ROUNDS
    place = {int(x): i for i, x in enumerate(lengths)}
    prices, used = lengths / capacity, {}
    for _ in range(PRICE_ROUNDS):
        best, last = _knapsack(lengths, prices, capacity)
        value = prices + best[capacity - lengths]
        left = share.tolist()
        for i in np.flatnonzero(value >= 0.99 * value.max()).tolist():
            if left[i] > 0:
                items = _around(int(lengths[i]), last, capacity)
                need = Counter(items)
                times = min(left[place[x]] / n for x, n in need.items())
                if times > 0:
                    used[items] = used.get(items, 0.0) + times
                    for x, n in need.items():
                        left[place[x]] -= n * times
        prices = prices * np.exp(0.05 * np.array(left) / share)
        prices /= prices.max()
    return used


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Pack what rounding leaves: the longest first, each into the fullest sequence with room for it.

    Sequences of equal content are handled together.
    """
    free: dict[int, list[tuple[int, dict[int, int]]]] = {capacity: []}
    rooms = [capacity]
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            room = rooms[at]
            times, items = free[room].pop() if free[room] else (n, {})
            if not free[room] and room < capacity:
                del free[room], rooms[at]
            each = min(room // length, n)
            taken = min(times, n // each)
            if taken < times and items:
                if room not in free:
                    bisect.insort(rooms, room)
                free.setdefault(room, []).append((times - taken, items))
            rest = room - each * length
            if rest not in free:
                bisect.insort(rooms, rest)
            free.setdefault(rest, []).append((taken, {**items, length: each}))
            n -= taken * each
    return [x for group in free.values() for x in group]


def configurations(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Ways to fill sequences: (how many sequences, {length: pieces in each}), which hold exactly the counted pieces.

    The fractional solution is rounded down; the pieces left over are packed by best fit.
    """
    if not histogram:
        return []
    left, plan = Counter(histogram), []
    for items, times in _fractional(histogram, capacity).items():
        if whole := int(times + 1e-9):
            plan.append((whole, dict(Counter(items))))
            left.subtract({x: n * whole for x, n in Counter(items).items()})
    return plan + _best_fit(+left, capacity)


class Places:
    """Looks up the sequence and offset of the r-th piece of a length."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        given: Counter = Counter()
        rows, sequence = [], 0
        for times, items in plan:
            offset = 0
            for length, n in items.items():
                rows.append((length, given[length], n, sequence, offset))
                given[length] += n * times
                offset += n * length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.key, self.rank = (table[:, 0] << 44) + table[:, 1], table[:, 1]
        self.each, self.sequence, self.offset = table[:, 2], table[:, 3], table[:, 4]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, (length << 44) + rank, side="right") - 1
        turn, nth = np.divmod(rank - self.rank[at], self.each[at])
        return self.sequence[at] + turn, self.offset[at] + nth * length


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids) of each document's token ids, cut only where it exceeds the capacity."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                ids = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, piece))
                held += len(ids)
                if held > 4 << 20:
                    yield _rows(rows, schema)
                    rows, held = [], 0
            if rows:
                yield _rows(rows, schema)

    schema = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        released(encode), "doc_id long, piece int, start long, length long, ids binary")


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    No sequence holds more than ``capacity`` tokens, and its pieces follow each
    other without gaps from offset 0. Equal rows get places of their own. The
    pieces are stored once, as each must keep its number within its length.
    """
    keys = [c for c in pieces.columns if c != "length"]
    pieces = stored(pieces, "pieces")
    histogram = {x["length"]: x["n"] for x in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = max(1, sum(histogram.values()) // GROUP_ROWS)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    counts = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*keys)
    ranked = (dealt.withColumn("_rank", F.row_number().over(within)).join(counts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") - 1 + F.col("_before")).select(*pieces.columns, "_rank"))
    places = Places(configurations(histogram, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = shared.value.find(np.asarray(batch["length"]), np.asarray(batch["_rank"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return ranked.mapInArrow(released(place), f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole texts; each document ends with ``end_id`` and a null text has only that.

    Returns per piece doc_id, piece, start, length, ids (little-endian unsigned
    32-bit), sequence_id and offset. The ids of a sequence's pieces in the order
    of their offsets are the training sequence.
    """
    return pack(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
