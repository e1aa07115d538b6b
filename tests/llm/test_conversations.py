import hashlib
import random
from collections import defaultdict

import pytest

from lineqa.llm import conversations
from lineqa.llm.conversations import SpillingQueue, conversation_trie


def brute(turns: list, silent: list) -> set:
    """All nodes from (conv_id, turn, role, text), with distinct turn numbers in each conversation."""
    own = defaultdict(list)
    for conv_id in silent:
        own[conv_id] = []
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for conv_id, said in own.items():
        said = tuple(x[1:] for x in sorted(said))
        for d in range(len(said) + 1):
            members[said[:d]].append((conv_id, len(said)))
    out = set()
    for node, of in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in below if x}
        ends = ",".join(str(c) for c, n in sorted(of) if n == len(node))
        out.add((min(of)[0], len(node), min(members[node[:-1]])[0] if node else None, len(of),
                 sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
                 sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize(("shard_turns", "messages"), [(100_000, 200_000), (40, 3), (0, 3)])
def test_conversation_trie(spark, monkeypatch, shard_turns, messages):
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversations, "QUEUE_MESSAGES", messages)
    monkeypatch.setattr(conversations, "ID_RANGE", 16)
    rng, rows = random.Random(5), []
    for conv_id in range(-3, 120):  # made-up turns
        for turn in range(rng.choice([0, 1, 2, 3, 9])):
            rows.append((conv_id, turn or None, rng.choice(["user", None]), "hello" if rng.random() < 0.7 else rng.choice([None, "", "bye", "x" * 500])))
    rows += [(500 + i, t, "user", "same") for i in range(60) for t in range(4)]
    rows += [(None, 1, "user", "no id")]
    silent = [*range(-3, 120), 900]
    turns = spark.createDataFrame([(*x, 1) for x in rows], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    found = [tuple(x) for x in conversation_trie(turns, spark.createDataFrame([(c,) for c in [*silent, None, 900]], "conv_id long")).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows, silent)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a"), (2, 0, "user", "b"), (3, 0, "user", "b"), (3, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(x.conv_id, x.depth): x for x in conversation_trie(turns).collect()}
    assert found[1, 2].n_convs == 1 and found[2, 2].n_convs == 2 and found[1, 0].n_convs == 3
    assert conversation_trie(turns.limit(0)).count() == 0
    assert conversation_trie(turns.limit(0), turns.select("conv_id")).collect()[0][:7] == (1, 0, None, 3, 0, 1, 0)


def test_queue_spills_and_keeps_order(scratch):
    queue, rng = SpillingQueue(scratch, 10), random.Random(1)
    sent = [((rng.randrange(50),), (i,)) for i in range(1000)]
    for key, message in sent:
        queue.push(key, message)
        assert queue.in_memory <= 11
    for key in range(50):
        assert sorted(queue.take((key,))) == sorted(m for k, m in sent if k == (key,))
