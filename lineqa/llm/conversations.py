"""The trie of conversation openings, with totals of every subtree.

A node stands for one sequence of first turns. Which conversations begin with
it shows where training or serving can share work.

A turn's hash says what was said at which place, and a node's path is the
combination of its turns' hashes, so texts never travel. Totals then go from
the leaves to the root by time-forward processing: nodes come in reverse level
order from an external sort, and each sends its totals to its parent through a
priority queue, which spills. That happens first within shards, which are
subtrees of bounded size, and then once for the nodes above the shards.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import uuid
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lineqa.llm.files import create, random_access
from lineqa.llm.tables import new_folder, stored

#: A shard has at most so many turns below its root, counted per conversation.
SHARD_TURNS = 100_000
#: Messages that a queue holds in memory before it writes half of them to the shared folder.
QUEUE_MESSAGES = 200_000
#: Conversation ids that are joined to one text at once.
ID_RANGE = 4096

NODE = "path_a long, path_b long, parent_a long, parent_b long, depth long, conv_id long, n_convs long"
RESULT = f"{NODE}, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of (key, message) that holds a bounded number of them in memory."""

    def __init__(self, folder: str, most: int):
        self.folder, self.most, self.heap, self.ticket = folder, most, [], count()
        self.in_memory = 0

    def push(self, key: tuple, message: tuple) -> None:
        heapq.heappush(self.heap, (key, next(self.ticket), message, None))
        self.in_memory += 1
        if self.in_memory > self.most:
            self._spill()

    def _spill(self) -> None:
        """Write the later half in order; the heap keeps only the first of each written run."""
        fresh = sorted(x for x in self.heap if x[3] is None)
        late = fresh[len(fresh) // 2:]
        uri = f"{self.folder}/{uuid.uuid4().hex}"
        with create(uri) as file:
            for k in range(0, len(late), 1000):
                part = pickle.dumps([x[:3] for x in late[k:k + 1000]])
                file.write(len(part).to_bytes(8, "little") + part)
        self.heap = fresh[:len(fresh) // 2] + [x for x in self.heap if x[3] is not None]
        self.in_memory = len(fresh) // 2
        heapq.heapify(self.heap)
        self._advance(self._read(uri))

    @staticmethod
    def _read(uri: str) -> Iterator[tuple]:
        with random_access(uri) as file:
            while size := file.read(8):
                yield from pickle.loads(file.read(int.from_bytes(size, "little")))

    def _advance(self, run: Iterator[tuple]) -> None:
        if (first := next(run, None)) is not None:
            heapq.heappush(self.heap, (*first, run))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and yield the messages of a key. Keys must be taken in ascending order."""
        while self.heap and self.heap[0][0] == key:
            _, _, message, run = heapq.heappop(self.heap)
            if run is None:
                self.in_memory -= 1
            else:
                self._advance(run)
            yield message


def _steps(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, depth, the paths of its node and of the parent, chars, and the turns that follow (after)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"), F.length(text).cast("long").alias("chars"))
    group = Window.partitionBy("conv_id")
    order = group.orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.select("conv_id", "turn", "a", "b", "chars", F.row_number().over(order).cast("long").alias("depth"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    own = {k: F.xxhash64("depth", k) for k in "ab"}
    paths = placed.select("*", *(F.bit_xor(own[k]).over(so_far).alias(f"path_{k}") for k in "ab"), F.count("*").over(group).alias("n"))
    return paths.select("conv_id", "depth", "path_a", "path_b", *(F.col(f"path_{k}").bitwiseXOR(own[k]).alias(f"parent_{k}") for k in "ab"),
                        "chars", (F.col("n") - F.col("depth")).alias("after"))


def _ends(ends: DataFrame) -> DataFrame:
    """ends_sha256 of each path: the hash of its conversation ids in ascending order, joined by commas."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    ranges = ends.groupBy("path_a", "path_b", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, so_far = None, None
        for batch in batches:
            out = []
            for a, b, part in zip(*(batch[c].to_pylist() for c in ("path_a", "path_b", "ids")), strict=True):
                if (a, b) == path:
                    so_far.update(b"," + part.encode())
                else:
                    out += [(*path, so_far.hexdigest())] if path else []
                    path, so_far = (a, b), hashlib.sha256(part.encode())
            yield _batch(out, schema)
        if path:
            yield _batch([(*path, so_far.hexdigest())], schema)

    schema = pa.schema({"path_a": pa.int64(), "path_b": pa.int64(), "ends_sha256": pa.string()})
    return (ranges.repartition("path_a", "path_b").sortWithinPartitions("path_a", "path_b", "range")
            .mapInArrow(digest, "path_a long, path_b long, ends_sha256 string"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)


def _totals(nodes: DataFrame, folder: str) -> DataFrame:
    """Add up subtrees; each partition must hold whole ones, in reverse level order.

    ``nodes`` has the columns of NODE, chars, top (its parent is elsewhere) and
    children, leaves and saved: totals of children elsewhere. A node is returned
    when its parent comes by, with the parent's conv_id; a top one without.
    """
    most = QUEUE_MESSAGES

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, most)
        for batch in batches:
            out = []
            for *node, chars, top, children, leaves, saved in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                path_a, path_b, parent_a, parent_b, depth, conv_id, n_convs = node
                for child in queue.take((-depth, path_a, path_b)):
                    out.append((*child[:7], conv_id, *child[7:]))
                    children, leaves, saved = children + 1, leaves + child[8], saved + child[9]
                totals = (children, leaves or 1, saved + (n_convs - 1) * chars)
                if top:
                    out.append((*node, None, *totals))
                else:
                    queue.push((1 - depth, parent_a, parent_b), (*node, *totals))
                if len(out) > 20_000:
                    yield _batch(out, schema)
                    out = []
            yield _batch(out, schema)

    schema = pa.schema({x.split()[0]: pa.int64() for x in RESULT.split(", ")})
    return nodes.sortWithinPartitions(F.desc("depth"), "path_a", "path_b").mapInArrow(forward, RESULT)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first; turns with the same number by their content, in an arbitrary but
    fixed order, and repeated rows are turns of their own. A null role or text
    counts as empty, rows without conv_id are left out, other columns are
    ignored. ``conversations`` (conv_id) may name conversations that have no turn.

    Returns conv_id (the smallest conversation that begins so; with depth it
    names the node), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves and saved_tokens of the subtree (characters of turns
    that another conversation has already), and ends_sha256 of the
    conversations that end there. Without conversations there are no rows.
    """
    spark, path = turns.sparkSession, ["path_a", "path_b"]
    steps = stored(_steps(turns), "steps")
    everyone = steps.where("depth = 1").select("conv_id")
    ends = steps.where("after = 0").select(*path, "conv_id")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = stored(named.join(everyone, "conv_id", "left_anti"), "silent")
        everyone = everyone.unionByName(silent)
        ends = ends.unionByName(silent.select(F.lit(0).cast("long").alias("path_a"), F.lit(0).cast("long").alias("path_b"), "conv_id"))

    zero = F.lit(0).cast("long")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in ("path_a", "path_b", "parent_a", "parent_b", "depth")), "conv_id", "n_convs", zero.alias("chars"),
        F.lit(None).cast("long").alias("below"))
    nodes = stored(steps.groupBy(*path).agg(
        *(F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "conv_id")), F.count("*").alias("n_convs"),
        F.min("chars").alias("chars"), F.sum("after").alias("below")).unionByName(root), "nodes")
    above = nodes.where(F.col("below").isNull() | (F.col("below") > SHARD_TURNS))

    # A conversation's first node that isn't above the shards is the root of the shard with all its later nodes.
    shards = (steps.join(above.select(*path), path, "left_anti").groupBy("conv_id")
              .agg(F.min(F.struct("depth", *path)).alias("shard")).select("conv_id", "shard"))
    inside = nodes.where(F.col("below") <= SHARD_TURNS).join(shards, "conv_id")
    names, folder = [x.split()[0] for x in NODE.split(", ")], new_folder(spark, "queue")
    top = (F.col("path_a") == F.col("shard.path_a")) & (F.col("path_b") == F.col("shard.path_b"))
    lower = stored(_totals(inside.repartition(F.col("shard.path_a"), F.col("shard.path_b")).select(
        *names, "chars", top.alias("top"), zero.alias("children"), zero.alias("leaves"), zero.alias("saved")), folder), "shard-nodes")

    tops = lower.where("parent_conv_id is null")
    carried = tops.groupBy(F.col("parent_a").alias("path_a"), F.col("parent_b").alias("path_b")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    upper = _totals(above.join(carried, path, "left").select(
        *names, "chars", (F.col("depth") == 0).alias("top"), *(F.coalesce(c, zero).alias(c) for c in ("children", "leaves", "saved"))).repartition(1), folder)
    parents = above.select(F.col("path_a").alias("parent_a"), F.col("path_b").alias("parent_b"), F.col("conv_id").alias("parent"))
    tops = tops.join(parents, ["parent_a", "parent_b"]).withColumn("parent_conv_id", F.col("parent")).select(*lower.columns)
    whole = lower.where("parent_conv_id is not null").unionByName(tops).unionByName(upper)
    return whole.join(_ends(ends), path, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
