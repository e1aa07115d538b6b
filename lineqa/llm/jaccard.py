"""Exact similarity join of documents on the Jaccard index of their word shingles.

Two documents link when the shared part of their shingle sets is at least a
given percentage of the union. The join finds the connected groups that all
links make, without forming all pairs of a group:

1. Equal sets fall together by a 64-bit hash of the set.
2. Each set shows a prefix of its shingles in hash order, longer by a surplus
   than the part that a partner may miss. Linked sets share that surplus in
   their prefixes, so a set with fewer shared shingles there leaves. Those that
   stay show the whole set and are held to the same rule.
3. Each remaining set is compared with the first sets of its shingles in a few
   orders; this joins large groups by few comparisons per set.
4. Only sets of different groups are then paired. A set looks up a prefix of
   its rarest shingles, and a partner must share several of them. By its own
   estimate of what look-ups and comparisons cost, a set takes a longer prefix
   and asks for as many more matches. Pairs that pass are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lineqa.llm.process import released
from lineqa.llm.tables import components, stored
from lineqa.llm.words import mix, word_batches


#: Each number, combined bit by bit with the set ids, gives an order in which a shingle has a first set.
LEADER_ORDERS = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: A set is compared early with those first sets that lead at least one in so many of its shingles.
LEADER_SHARE = 16
#: One in so many shingles tells its first sets.
LEADING = 4
#: The most shingles by which a prefix is lengthened, and the cost of comparing two sets in look-ups.
MOST_MATCHES, COMPARING = 8, 20
#: Ids of so many sets, about 30 MB, are sent to all executors; more are joined by a shuffle of the texts.
SENT_SETS = 500_000
#: A task remembers so many sets that it has shown, to skip copies.
REMEMBERED_SETS = 1_000_000


def _set_id(tokens: np.ndarray) -> np.uint64:
    return mix(np.array([mix(tokens).sum() + np.uint64(len(tokens))], np.uint64))[0]


def _sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text."""
    for start, words in word_batches(texts):
        hashes, first = words.shingles(shingle_words)
        for i in range(len(words)):
            yield start + i, np.unique(hashes[first[i]:first[i + 1]])


def kept(size, percent: int):
    """The fewest shingles that a set of this size shares with a partner; also for columns."""
    whole = percent * size + 99
    return (whole - whole % 100) / 100 if not isinstance(size, int) else whole // 100


def _overlap(sizes, percent: int):
    """The fewest shingles that linked sets share, from the sum of their sizes; also for columns."""
    whole = percent * sizes + 99 + percent
    return whole // (100 + percent) if isinstance(sizes, int) else F.floor(whole / (100 + percent))


def _surplus(size: int) -> int:
    return (size + 9) // 10


def _prefix(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The smallest hashes of a sorted set, a tenth of the set more than a partner may miss."""
    return tokens[:len(tokens) - kept(len(tokens), percent) + _surplus(len(tokens))]


def shingle_summary(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, n_shingles (distinct) and set_id, equal for equal sets and null for empty ones."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64)
            for i, tokens in _sets(batch["text"], shingle_words):
                sizes[i], ids[i] = len(tokens), _set_id(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(ids.view(np.int64), mask=sizes == 0)],
                ["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(released(summarise), "doc_id long, n_shingles long, set_id long")


def _prefixes(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Rows (token, set_id) of each set's prefix; a task shows a set once."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown: set[int] = set()
        for batch in batches:
            tokens, ids, held = [], [], 0
            for _, own in _sets(batch["text"], shingle_words):
                name = _set_id(own)
                if len(own) and int(name) not in shown:
                    if len(shown) >= REMEMBERED_SETS:
                        shown.clear()
                    shown.add(int(name))
                    tokens.append(_prefix(own, percent))
                    ids.append(np.full(len(tokens[-1]), name))
                    held += len(tokens[-1])
                if held > 200_000:
                    yield _long_batch(token=np.concatenate(tokens), set_id=np.concatenate(ids))
                    tokens, ids, held = [], [], 0
            if held:
                yield _long_batch(token=np.concatenate(tokens), set_id=np.concatenate(ids))

    return docs.mapInArrow(released(emit), "token long, set_id long")


def _long_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns.values()], list(columns))


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(set_id, size, tokens) of the wanted sets (set_id, doc), read from one document each."""
    n = wanted.count()
    ids = wanted.select("set_id", "doc")
    texts = docs.join(F.broadcast(ids) if n <= SENT_SETS else ids, F.col("doc_id").eqNullSafe(F.col("doc"))).select("set_id", "text")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["set_id"]).view(np.uint64)
            sets = [(i, x) for i, x in _sets(batch["text"], shingle_words) if len(x) and _set_id(x) == ids[i]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[[i for i, _ in sets]].view(np.int64)), pa.array([len(x) for _, x in sets], pa.int32()),
                 pa.array([x.view(np.int64) for _, x in sets], pa.list_(pa.int64()))], ["set_id", "size", "tokens"])

    sets = stored(texts.mapInArrow(released(emit), "set_id long, size int, tokens array<long>"), "sets")
    # Rows that repeat both id and text give their set several times.
    return sets if sets.count() == n else stored(sets.dropDuplicates(["set_id"]), "sets")


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that may still have a partner, with what to look up.

    Columns: set_id, size, leaders (the first sets of its shingles, in a few
    orders), common (how many shingles others have, too), rare (the rarest of
    these) and matches: how many of them the set asks a partner to share.
    """
    rows = sets.select("set_id", "size", F.explode("tokens").alias("token"))
    told = F.when(F.col("token") % LEADING == 0, F.col("set_id"))
    first = [F.min(told.bitwiseXOR(F.lit(x))).bitwiseXOR(F.lit(x)) for x in LEADER_ORDERS]
    leader = F.when(F.col("token") % LEADING == 0, F.array(*first))
    common = rows.groupBy("token").agg(F.count("*").alias("df"), leader.alias("leader")).where("df > 1")
    lists = rows.join(common, "token").groupBy("set_id", "size").agg(F.collect_list(F.struct("df", "token", "leader")).alias("common"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["common"].flatten()
            df, token = (np.asarray(flat.field(k)) for k in ("df", "token"))
            told = np.concatenate([[0], np.cumsum(np.asarray(flat.field("leader").is_valid()))])
            leader = np.asarray(flat.field("leader").flatten()).reshape(-1, len(LEADER_ORDERS))
            ends = np.concatenate([[0], np.cumsum(np.asarray(batch["common"].value_lengths()))])
            out = []
            for i, (own, size) in enumerate(zip(batch["set_id"].to_pylist(), batch["size"].to_pylist(), strict=True)):
                at = slice(ends[i], ends[i + 1])
                needed = kept(size, percent)
                spare = int(ends[i + 1] - ends[i]) - needed
                if spare < 0:
                    continue
                by_df = np.lexsort((token[at], df[at]))
                leading = leader[told[ends[i]]:told[ends[i + 1]]]
                leaders, led = np.unique(leading, return_counts=True)
                most = min(needed, MOST_MATCHES)
                usual = max(0, int(ends[i + 1] - ends[i]) - _overlap(2 * size, percent))
                # A longer prefix pays while its further look-ups cost less than a comparison that they may save.
                further = np.cumsum(df[at][by_df][usual + 1:usual + most] - 1)
                matches = 1 + int(np.searchsorted(further, COMPARING, side="right"))
                out.append((own, size, leaders[(leaders != own) & (LEADER_SHARE * led >= leading.size)],
                            token[at][by_df][:spare + MOST_MATCHES], int(ends[i + 1] - ends[i]), matches))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), t) for x, t in zip(zip(*out, strict=True) if out else [[]] * 6, kinds, strict=True)],
                ["set_id", "size", "leaders", "rare", "common", "matches"])

    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.int32()]
    return lists.mapInArrow(released(order), "set_id long, size int, leaders array<long>, rare array<long>, common int, matches int")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets truly reach the similarity.

    Sizes too far apart rule a pair out before any set travels.
    """
    sizes = lambda k: sets.select(F.col("set_id").alias(k), F.col("size").alias(f"n_{k}"))
    pairs = (pairs.join(sizes("a"), "a").join(sizes("b"), "b")
             .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b"))
    side = lambda k: sets.select(F.col("set_id").alias(k), F.col("size").alias(f"size_{k}"), F.col("tokens").alias(f"of_{k}"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y, n, m in zip(batch["of_a"], batch["of_b"], batch["size_a"].to_pylist(), batch["size_b"].to_pylist(), strict=True):
                both = len(np.intersect1d(np.asarray(x.values), np.asarray(y.values), assume_unique=True))
                good.append(100 * both >= percent * (n + m - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(released(test), "a long, b long")


def _open_pairs(ranked: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share as many rare shingles as the first of them asks for.

    Of two linked sets, either has at most ``common`` less their least overlap
    shingles that the other lacks. So the first m that they share stand among
    that many and m more of both.
    """
    rows = stored(
        ranked.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", F.coalesce("component", "set_id").alias("component"), "size", "common", "matches",
                F.posexplode("rare").alias("place", "token")), "rare")
    mixed = rows.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = rows.join(mixed.select("token"), "token")
    a, b = (rows.select("token", *(F.col(c).alias(f"{c}_{k}") for c in rows.columns if c != "token")) for k in "ab")
    last = F.col("matches_a") - _overlap(F.col("size_a") + F.col("size_b"), percent)
    return (a.join(b, (a["token"] == b["token"]) & (F.col("set_id_a") < F.col("set_id_b"))
                   & (F.col("component_a") != F.col("component_b"))
                   & (F.col("place_a") < F.col("common_a") + last) & (F.col("place_b") < F.col("common_b") + last)
                   & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
            .groupBy(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"))
            .agg(F.count("*").alias("shared"), F.max("matches_a").alias("asked")).where("shared >= asked").select("a", "b"))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by the links of equal or nearly equal word-shingle sets.

    ``docs`` needs ``doc_id`` (long) and ``text``. Returns one row per input
    row: doc_id, n_shingles and component_id, the smallest doc_id that links
    reach, its own included. A text without words (or null) has an empty set
    and links with nothing; one with fewer words than a shingle counts as one
    shingle. Rows that repeat a doc_id keep their own text's result, and rows
    without doc_id take part, but name a group only if it has no other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(shingle_summary(docs, shingle_words), "shingles")
    alone = (_prefixes(docs, shingle_words, percent).groupBy("token")
             .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).where("set_id = other")
             .groupBy("set_id").agg(F.count("*").alias("alone")))
    size, floor = F.col("size"), lambda x: (x - x % 10) / 10
    surplus = lambda n: floor(n + 9)
    may = (summary.where("n_shingles > 0").groupBy("set_id")
           .agg(F.min("doc_id").alias("doc"), F.max("n_shingles").alias("size")).join(alone, "set_id", "left")
           .where(size - kept(size, percent) + surplus(size) - F.coalesce("alone", F.lit(0))
                  >= surplus(kept(size, percent))))
    sets = _full_sets(docs, stored(may, "wanted"), shingle_words)
    ranked = stored(_ranked(sets, percent), "ranked")
    left = ranked.select("set_id")
    sets = sets.join(F.broadcast(left) if left.count() <= SENT_SETS else left, "set_id", "left_semi")
    first = stored(_linked(ranked.select(F.col("set_id").alias("a"), F.explode("leaders").alias("b")), sets, percent), "first")
    rest = _linked(_open_pairs(ranked, components(first), percent), sets, percent)
    groups = components(first.unionByName(rest))
    named = summary.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    lowest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
