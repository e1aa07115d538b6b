import hashlib
import random
from collections import Counter

import numpy as np

from lineqa.llm import fingerprints as fp


def test_collision_rate_is_generalised_jaccard(monkeypatch):
    rng = random.Random(8)
    errors = []
    for _ in range(60):
        a = Counter(rng.choices(range(40), k=rng.randint(1, 120)))
        b = Counter({k: n for k, n in a.items() if rng.random() < 0.7}) + Counter(rng.choices(range(60), k=rng.randint(1, 40)))
        marks = [fp.fingerprint((np.array(list(x.elements()), np.uint64) * np.uint64(7) + np.uint64(1)) << np.uint64(48)) for x in (a, b)]
        errors.append(fp.likeness(*marks) - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_long_texts_of_different_words_are_unlike():
    for n, repeats in ((50_000, 1), (200_000, 1), (50_000, 3)):
        a, b = (np.repeat(np.random.default_rng(seed).integers(0, 2**64, n, np.uint64), repeats) for seed in (1, 2))
        shared = np.concatenate([a[:len(a) // 2], b[len(b) // 2:]])
        assert fp.likeness(fp.fingerprint(a), fp.fingerprint(b)) < 0.02
        assert abs(fp.likeness(fp.fingerprint(a), fp.fingerprint(shared)) - 1 / 3) < 0.15


def test_edited_texts_and_neighbours(spark, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_ROWS", 7)
    rng = random.Random(9)
    rows = [(i * 3, " ".join(f"é{rng.randrange(50)}" for _ in range(rng.randrange(40)))) for i in range(90)]
    rows += [(1, None), (2, ""), (3, "same"), (4, "same"), (5, "x" * 50_000), (10**15, "𝒳 far")]
    rows = list(dict(rows).items())
    found = {x.doc_id: x for x in fp.edit_fingerprints(spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, at int")).collect()}
    assert len(found) == len(rows)
    ordered = sorted(rows, reverse=True)
    for (doc_id, text), (other, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        x, text, after = found[doc_id], text or "", after or ""
        half = len(text) // 2
        assert x.n_chars == len(text)
        assert x.edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        a, b = (np.array([int(found[k].fingerprint[i:i + 4], 16) for i in range(0, 4 * fp.SAMPLES, 4)]) for k in (doc_id, other))
        assert x.near_next == (a == b).mean()
    assert found[3].fingerprint == found[4].fingerprint != found[2].fingerprint == found[1].fingerprint


def test_few_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert fp.edit_fingerprints(spark.createDataFrame([], schema)).count() == 0
    only = fp.edit_fingerprints(spark.createDataFrame([(None, "a b c d")], schema)).collect()
    assert [(x.doc_id, x.near_next) for x in only] == [(None, 1.0)]
    assert fp.edit_fingerprints(spark.createDataFrame([(1, "a b")] * 5 + [(None, None)] * 3, schema)).count() == 8
