import random
import time

import numpy as np
import pytest

from lineqa.llm import toxicity


def maximal(x):
    """Maximal scoring segments by their recursive definition: the best one, then those left and right of it."""
    best = max(((sum(x[a:b]), a - b, -a, a, b) for a in range(len(x)) for b in range(a + 1, len(x) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    return maximal(x[:a]) + [(a, b, best[0])] + [(a2 + b, b2 + b, s) for a2, b2, s in maximal(x[b:])]


@pytest.mark.parametrize("seed", range(30))
def test_segments_equal_recursive_definition(seed):
    x = np.random.default_rng(seed).normal(-0.3, 2, 25)
    found = toxicity.segments(x + 1, 1)
    assert [s[:2] for s in found] == [s[:2] for s in maximal(x.tolist())]
    assert np.allclose([s[2] for s in found], [s[2] for s in maximal(x.tolist())])


def test_held_out_accuracy_and_odd_rows(spark):
    """Texts made up for the test; 'vile' words stand for insults."""
    rng = random.Random(7)

    def text(toxic):
        words = [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randint(2, 5) if toxic else 0):
            words.insert(rng.randrange(len(words)), f"vile{rng.choice('abcd')}{rng.randrange(30)}")
        return " ".join(words)

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows] + [(None, "w1", 0), (-1, None, 0), (-2, "", 0)], "doc_id long, text string, best int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4 != 0 or i % 3] + [(None, 1), (5, None), (5, 0), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {x.doc_id: x for x in toxicity.score(docs.select("doc_id", "text"), model).collect()}
    held = [(y, found[i].score) for i, _, y in rows if i % 12 == 0]
    assert sum((p >= 0.3) == bool(y) for y, p in held) >= 0.97 * len(held)
    assert all(0 <= x.score <= 1 for x in found.values()) and found[-1].score == found[-2].score < 0.3
    assert found[0].passages and toxicity.score(docs.limit(0).select("text"), model).count() == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= toxicity.score(docs, model).first().score <= 1


def test_segments_of_long_toxic_texts_take_linear_time():
    def seconds(n: int) -> float:
        start = time.perf_counter()
        toxicity.segments(np.tile([3.0, 0.0], n) - np.arange(2 * n) % 2 * 5, 1)
        return time.perf_counter() - start

    assert seconds(100_000) < 5


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, score int")
    model = toxicity.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert 0 <= toxicity.score(docs, model).select("score").first()[0] <= 1
