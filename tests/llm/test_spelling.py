import random
import re
from collections import Counter

import numpy as np
import pytest

from lineqa.llm import spelling
from lineqa.llm.spelling import Block, near_words, spelling_variants


def within_one(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def random_words(rng: random.Random, n: int, letters: str, longest: int) -> list[str]:
    return sorted({"".join(rng.choices(letters, k=rng.randrange(6, longest))) for _ in range(n)})


@pytest.mark.parametrize("seed", range(5))
def test_block_finds_exactly_the_near_words(seed):
    rng = random.Random(seed)
    words = [x for x in random_words(rng, 300, "abé", 9) if len(x) in (6, 7)]
    block = Block(words, np.zeros(len(words), np.int64), 6)
    for longer in (False, True):
        queries = [x for x in words if len(x) == 6 + longer] + ["zzzzzzz"[:6 + longer]]
        found = set(zip(*(x.tolist() for x in block.near(queries, np.zeros(len(queries), np.int64), longer, False)), strict=True))
        assert found == {(i, k) for i, q in enumerate(queries) for k, w in enumerate(words) if within_one(q, w) and not (longer and len(w) == 7)}


def brute(texts: list, least_count: int = 5, ratio: int = 5) -> set:
    counts = Counter(re.sub("[A-Z]", lambda x: x[0].lower(), w) for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= least_count and len(w) >= 6}
    near = {w: [x for x in counts if within_one(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("block_words", [1024, 7])
def test_spelling_variants(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    rng = random.Random(4)
    words = [*random_words(rng, 250, "ab", 9), "Élèves", "élèves", "ÉLÈVES", "letter", "LETTER", "leter", "colour", "colouré", "long" * 30, "long" * 29 + "lng"]
    weights = [rng.choice([1, 1, 5, 30, 160, 900]) for _ in words]
    texts = [None, "", "12 -- ", *(" ".join(rng.choices(words, weights, k=300)) + ", " for _ in range(60))]
    docs = spark.createDataFrame([(i % 9, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    found = [tuple(x) for x in spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(texts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_near_words_of_unrelated_ones(spark):
    assert near_words(spark.createDataFrame([("abcdef", 9), ("ghijkl", 9)], "word string, n long")).count() == 0
