"""Token ids in compact binary files.

A file holds the ids of many documents one after another, in blocks of
``BLOCK_IDS``. A block keeps its smallest id and packs the differences to it
with as many bits as ``PERCENTILE`` per cent of them need; the others are kept
in a list of exceptions. Behind the blocks follow the block starts and the
documents (id, whether it has one, number of ids). The last bytes tell how
many of each there are.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from lineqa.llm.files import create, random_access
from lineqa.llm.tables import stored
from lineqa.llm.tokens import utf8, word_ids

BLOCK_IDS = 16384
PERCENTILE = 98
_HEAD, _TAIL = "<IIII", "<QQ8s"
_HEAD_SIZE, _TAIL_SIZE = struct.calcsize(_HEAD), struct.calcsize(_TAIL)
_MAGIC = b"PFORIDS1"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack 64-bit values of ``width`` bits each; 64 values fill ``width`` words."""
    rows = np.zeros((-(-len(values) // 64), 64), np.uint64)
    rows.reshape(-1)[:len(values)] = values
    out = np.zeros((len(rows), width), np.uint64)
    for k in range(64 if width else 0):
        word, bit = divmod(k * width, 64)
        out[:, word] |= rows[:, k] << np.uint64(bit)
        if bit + width > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - bit)
    return out


def _unpack(words: np.ndarray, width: int, n: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    if not width:
        return np.zeros(n, np.uint64)
    words = words.reshape(-1, width)
    rows = np.empty((len(words), 64), np.uint64)
    for k in range(64):
        word, bit = divmod(k * width, 64)
        rows[:, k] = words[:, word] >> np.uint64(bit)
        if bit + width > 64:
            rows[:, k] |= words[:, word + 1] << np.uint64(64 - bit)
    return (rows & np.uint64((1 << width) - 1)).reshape(-1)[:n]


def encode_block(ids: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ids."""
    low = int(ids.min())
    over = (ids - np.uint32(low)).astype(np.uint64)
    width = int(np.partition(over, rank := (len(over) - 1) * PERCENTILE // 100)[rank]).bit_length()
    odd = np.flatnonzero(over >> np.uint64(width))
    packed = _pack(over & np.uint64((1 << width) - 1), width)
    return b"".join((struct.pack(_HEAD, len(ids), low, width, len(odd)), packed.astype("<u8").tobytes(),
                     odd.astype("<u4").tobytes(), ids[odd].astype("<u4").tobytes()))


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block."""
    n, low, width, exceptions = struct.unpack_from(_HEAD, block)
    words = -(-n // 64) * width
    ids = (_unpack(np.frombuffer(block, "<u8", words, _HEAD_SIZE), width, n) + np.uint64(low)).astype("<u4")
    at = _HEAD_SIZE + 8 * words
    ids[np.frombuffer(block, "<u4", exceptions, at)] = np.frombuffer(block, "<u4", exceptions, at + 4 * exceptions)
    return ids


class TokenFileWriter:
    """Writes documents of ids to one file, holding no more than a block and the new document."""

    def __init__(self, uri: str):
        self.file, self.at, self.open = create(uri), 0, b""
        self.starts: list[int] = []
        self.docs: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.open += ids
        done = len(self.open) - len(self.open) % (4 * BLOCK_IDS)
        for k in range(0, done, 4 * BLOCK_IDS):
            self._write(self.open[k:k + 4 * BLOCK_IDS])
        self.open = self.open[done:]

    def _write(self, ids: bytes) -> None:
        block = encode_block(np.frombuffer(ids, "<u4"))
        self.starts.append(self.at)
        self.file.write(block)
        self.at += len(block)

    def close(self) -> None:
        if self.open:
            self._write(self.open)
        self.file.write(np.array([*self.starts, self.at], "<u8").tobytes())
        self.file.write(np.array([x or 0 for x, _ in self.docs], "<i8").tobytes())
        self.file.write(np.array([x is not None for x, _ in self.docs], "u1").tobytes())
        self.file.write(np.array([n for _, n in self.docs], "<u8").tobytes())
        self.file.write(struct.pack(_TAIL, len(self.starts), len(self.docs), _MAGIC))
        self.file.close()


def read_file(uri: str) -> Iterator[tuple[int | None, bytes]]:
    """Documents of a file in order, read block by block."""
    with random_access(uri) as file:
        blocks, docs, magic = struct.unpack(_TAIL, file.read_at(_TAIL_SIZE, file.size() - _TAIL_SIZE))
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        index = file.read_at(8 * (blocks + 1) + 17 * docs, file.size() - _TAIL_SIZE - 8 * (blocks + 1) - 17 * docs)
        starts = np.frombuffer(index, "<u8", blocks + 1).tolist()
        at = 8 * (blocks + 1)
        ids, known, sizes = (np.frombuffer(index, t, docs, at + k * docs) for t, k in (("<i8", 0), ("u1", 8), ("<u8", 9)))
        held, k = b"", 0
        for doc_id, there, size in zip(ids.tolist(), known.tolist(), sizes.tolist(), strict=True):
            parts, have = [held], len(held)
            while have < 4 * size:
                parts.append(decode_block(file.read_at(starts[k + 1] - starts[k], starts[k])).tobytes())
                have, k = have + len(parts[-1]), k + 1
            held = b"".join(parts)
            yield doc_id if there else None, held[:4 * size]
            held = held[4 * size:]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids in ascending doc_id order (null first).

    Returns one row per file: path, first (the file's place in the order) and
    n_tokens. Only files of tasks that ended well are listed, so a task may be
    repeated after a lost executor. A null text counts as empty.
    """
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, end = TaskContext.get(), word_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
        writer, total = None, 0
        path = f"{folder}/{run}-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                writer = writer or TokenFileWriter(path)
                ids = encoder.encode(text) + end
                writer.add(doc_id, ids)
                total += len(ids) // 4
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first": [task.partitionId()], "n_tokens": [total]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "path string, first long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian)."""
    start, rows = 0, []
    for file in files.orderBy("first").collect():
        rows.append((file.path, start))
        start += file.n_tokens
    spark = files.sparkSession
    listed = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)), "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                out, held = [], 0
                for doc_id, ids in read_file(path):
                    out.append((doc_id, start, len(ids) // 4, ids))
                    start, held = start + len(ids) // 4, held + len(ids)
                    if held > 4 << 20:
                        yield _batch(out)
                        out, held = [], 0
                if out:
                    yield _batch(out)

    def _batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                          ["doc_id", "start", "n_tokens", "ids"])

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
