"""Fast hashing of the words of many texts at once, for use inside Arrow tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Upper-case A-Z count as their lower-case
letters. Hashes depend on nothing but the bytes of the word, so every task and
every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lineqa.llm.process import once

#: Texts hashed together hold about so many bytes; a longer text is hashed alone.
SLICE_BYTES = 1 << 19

_random = np.random.default_rng(20240517)
_BYTE_KEYS = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_KEYS[65:91] = _BYTE_KEYS[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE_KEYS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """The base's powers and their inverses modulo 2**64, up to the given exponent at least."""
    tables = once(("powers",), list)
    if not tables or len(tables[0]) < size:
        tables[:] = [np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))
                     for base in (_BASE, _BASE_INVERSE)]
    return tables


class WordBatch:
    """Word hashes of a slice of texts.

    ``hashes[first[i]:first[i + 1]]`` belong to text i; ``starts`` and ``ends``
    are the words' byte positions in ``data``, ``offsets`` those of the texts.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        size = len(data)
        word = np.zeros(size + 2, dtype=bool)
        np.logical_not(_SPACE[data], out=word[1:-1])
        begins = word[1:] & ~word[:-1]
        stops = word[:-1] & ~word[1:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < size)]
        joined = inner[word[inner] & word[inner + 1]]
        begins[joined] = True
        stops[joined] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        powers, inverses = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[data] * powers[:size], out=sums[1:])
        self._sums, self._inverses = sums, inverses
        self.hashes = self.beginnings(size)
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def beginnings(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of every word, or of the whole word if it is shorter."""
        until = np.minimum(self.ends, self.starts + length)
        return mix((self._sums[until] - self._sums[self.starts]) * self._inverses[self.starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and where each text's runs start.

        A text with fewer words has one run of them all; without words, none.
        """
        n = len(self.hashes)
        counts = np.diff(self.first)
        rolled = np.zeros(max(0, n - size + 1), np.uint64)
        for k in range(size):
            rolled += self.hashes[k:k + len(rolled)] * _SHINGLE_KEYS[k]
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        rows = np.repeat(self.first[:-1] - first[:-1], runs) + np.arange(first[-1])
        out = np.empty(len(rows), np.uint64)
        whole = np.repeat(counts >= size, runs)
        out[whole] = mix(rolled[rows[whole]])
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            own = self.hashes[self.first[i]:self.first[i + 1]]
            out[first[i]] = mix(np.array([np.sum(own * _SHINGLE_KEYS[:len(own)]) + np.uint64(len(own))]))[0]
        return out, first


def word_batches(texts: pa.Array) -> Iterator[tuple[int, WordBatch]]:
    """Yield (index of the first text, its WordBatch) over an Arrow string array; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(len(texts), max(end, start + 1))
        yield start, WordBatch(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end
