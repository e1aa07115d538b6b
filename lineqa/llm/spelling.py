"""Grouping of words with their spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words share their first or their last half, so the vocabulary
is dealt by halves of words into small blocks. Each block has a bit-sliced
index: for every position and letter, the set of words with that letter there,
one bit a word. A query reads its letters one by one and keeps, for all words
of the block at once, the set without an error so far and the sets with one
error, which look at the next or the previous position.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lineqa.llm.tables import stored

#: Letters of a word, as a character class of Python's re module.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000
#: Words of a block. A half that more words share is dealt to several blocks.
BLOCK_WORDS = 1024


def word_counts(texts: DataFrame, letters: str = LETTERS, least_length: int = 6) -> DataFrame:
    """Rows (word, n): runs of letters in ``text`` with A-Z in lower case, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, counts = re.compile(f"[{letters}]{{{least_length},}}"), Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        # Lower case of UTF-8 bytes changes A-Z alone.
        words = pa.array([word.encode().lower().decode() for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Block:
    """Bit-sliced index of words whose lengths are ``length`` or one more.

    Bit w of a set is word w's. A query finds near words among those with the
    same key, of which at least one of the two has the shorter length.
    """

    def __init__(self, words: list[str], keys: np.ndarray, length: int):
        self.length, self.words = length, words
        self.codes = _codes(words, length + 1)
        self.letters = np.unique(self.codes)
        self.longer = self._bits(self.codes[:, length] != 0)
        self.keys, of = np.unique(keys, return_inverse=True)
        self.same = self._bits(of == np.arange(len(self.keys))[:, None])

    def _bits(self, members: np.ndarray) -> np.ndarray:
        packed = np.packbits(members, axis=-1, bitorder="little")
        spare = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
        return np.pad(packed, spare).view(np.uint64)

    def _position(self, place: int) -> np.ndarray:
        """For each letter, the words that have it at this place; a last row for other letters."""
        if not 0 <= place <= self.length:
            return np.zeros((len(self.letters) + 1, self.longer.shape[-1]), np.uint64)
        return self._bits(np.concatenate([self.codes[:, place] == self.letters[:, None], np.zeros((1, len(self.codes)), bool)]))

    def near(self, queries: list[str], keys: np.ndarray, longer: bool, halved: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) within one error. The queries' length is the block's, or one more.

        ``halved``: leave out words that also share the query's first half.
        """
        letters = _codes(queries, self.length + longer)
        known = np.searchsorted(self.letters, letters).clip(max=len(self.letters) - 1)
        letters = np.where(self.letters[known] == letters, known, len(self.letters))
        group = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        exact = np.where((self.keys[group] == keys)[:, None], self.same[group], np.uint64(0))
        replaced, skipped, shared = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        before, here, after = self._position(-1), self._position(0), self._position(1)
        for place, letter in enumerate(letters.T):
            if halved and place == self.length // 2:
                shared = exact
            match = here[letter]
            if longer:  # the query has a letter more: later letters meet the position before
                skipped = skipped & before[letter] | exact
            else:  # the word has a letter more: later letters meet the next position
                skipped = (skipped | exact) & after[letter]
                replaced = replaced & match | exact & ~match
            exact = exact & match
            before, here, after = here, after, self._position(place + 2)
        found = skipped & ~self.longer if longer else replaced & ~self.longer | (skipped | exact) & self.longer
        members = np.unpackbits((found & ~shared).view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(members[:, :len(self.words)])


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.frombuffer("".join(x.ljust(width, "\0") for x in words).encode("utf-32-le"), np.uint32).reshape(-1, width)


def _dealt(words: DataFrame, least_length: int) -> DataFrame:
    """Deal words to blocks (length, last, block, row, column), with their key and their parts there: query, indexed.

    A near pair's shorter length says how long its halves are, and one half
    brings it together: the first if both share that, else the last. A half of
    very many words is cut into parts, and a block holds two parts of it.
    """
    size = F.length("word")
    halves = F.explode(F.array(*(
        F.struct((size - more).alias("length"), F.lit(last).alias("last"),
                 F.xxhash64(side("word", F.floor((size - more) / 2).cast("int"))).alias("key"))
        for more in (0, 1) for last, side in ((False, F.left), (True, F.right)))))
    halves = words.select("word", "n", halves.alias("half")).select("word", "n", "half.*").where(F.col("length") >= least_length)
    counts = stored(halves.groupBy("length", "last", "key").agg(F.count("*").alias("members")), "halves")
    blocks = counts.groupBy("length", "last").agg(F.ceil(F.sum("members") / BLOCK_WORDS).alias("blocks"))
    common = counts.where(F.col("members") > BLOCK_WORDS).select(
        "length", "last", "key", F.ceil(F.col("members") / BLOCK_WORDS).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    cell = lambda row, column, query, indexed: F.struct(row.alias("row"), column.alias("column"), query.alias("query"), indexed.alias("indexed"))
    own, every = F.pmod(F.hash("word"), parts), F.sequence(F.lit(0), parts - 1)
    cells = F.concat(F.transform(every, lambda x: cell(own, x, F.lit(True), x == own)),
                     F.transform(F.filter(every, lambda x: x != own), lambda x: cell(x, own, F.lit(False), F.lit(True))))
    return (halves.join(blocks, ["length", "last"]).join(common, ["length", "last", "key"], "left")
            .select("length", "last", F.pmod("key", "blocks").alias("block"), "key", "word", "n", F.explode(cells).alias("cell"))
            .select("length", "last", "block", "key", "word", "n", "cell.*"))


def near_words(words: DataFrame, least_length: int = 6) -> DataFrame:
    """Words with near ones among rows (word, n): word, n_near (how many) and best (n, word) of the most frequent.

    ``word`` must not repeat. Ties go to the smaller word in code-point order.
    """

    def search(table: pa.Table) -> pa.Table:
        length, last = table["length"][0].as_py(), table["last"][0].as_py()
        rows = sorted(zip(*(table[c].to_pylist() for c in ("word", "n", "key", "query", "indexed")), strict=True))
        known = [x for x in rows if x[4]]
        out = []
        if known:
            names, counts = [x[0] for x in known], np.array([x[1] for x in known])
            block = Block(names, np.array([x[2] for x in known]), length)
            for longer in (False, True):
                asked = [x for x in rows if x[3] and len(x[0]) == length + longer]
                if asked:
                    query, word = block.near([x[0] for x in asked], np.array([x[2] for x in asked]), longer, last)
                    order = np.lexsort((word, -counts[word], query))
                    found, first, times = np.unique(query[order], return_index=True, return_counts=True)
                    best = word[order][first]
                    out += [(asked[q][0], int(k), -int(counts[w]), names[w]) for q, k, w in zip(found, times, best, strict=True)]
        return pa.Table.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema)

    schema = pa.schema({"word": pa.string(), "near": pa.int64(), "less": pa.int64(), "other": pa.string()})
    found = _dealt(words, least_length).groupBy("length", "last", "block", "row", "column").applyInArrow(
        search, "word string, near long, less long, other string")
    best = F.min(F.struct("less", "other"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.struct((-best["less"]).alias("n"), best["other"].alias("word")).alias("best"))


def _roots(forms: DataFrame, most_steps: int) -> DataFrame:
    """The end of each word's chain of forms, from rows (word, root) that take one step."""
    for _ in range(math.ceil(math.log2(max(1, most_steps)))):
        forms = stored(forms, "forms")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return forms


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, letters: str = LETTERS) -> DataFrame:
    """Group the words of all texts with their spelling variants.

    Words have at least ``least_length`` letters and ``least_count``
    occurrences. A word's form is its near word of most occurrences (ties: the
    smallest in code-point order), if that has at least ``ratio`` (2 or more)
    times its own. Its root is where following the forms ends.

    Returns word, form (or null), root (the word itself without a form), n,
    n_near (number of near words) and form_n (the form's n, or null). Null texts
    have no words, repeated rows count each time, an empty table gives no rows
    and columns other than ``text`` are ignored.
    """
    words = stored(word_counts(docs, letters, least_length).where(F.col("n") >= least_count), "words")
    is_form = F.col("best.n") >= ratio * F.col("n")
    found = stored(words.join(near_words(words, least_length), "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n")), "variants")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")), int(math.log(most, ratio)) + 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
