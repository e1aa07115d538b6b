import random
import re

import pytest

from lineqa.llm.jaccard import similar_documents

SCHEMA = "doc_id long, text string, component string"


def brute_force(rows, shingle_words, percent):
    sets = []
    for _, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))} if words else set())
    name = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and name[i] != name[j]:
                name = [name[j] if x == name[i] else x for x in name]
    return sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if name[j] == name[i])) for i in range(len(rows)))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("shingle_words", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, shingle_words, percent):
    """Random texts with copies of many degrees, common passages and odd rows, all made up for the test."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=30)
    texts = [None, "", " \t\n", "One two", "one TWO", "x", "É é", "é É"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randrange(20, 200)) + passage * rng.randrange(2)
        texts += [" ".join(base), " ".join(base).upper()] + [edited(rng, base, rng.randrange(1, 9)) for _ in range(8)]
    chain = rng.choices(vocabulary, k=120)
    for _ in range(12):
        chain = edited(rng, chain, 1).split()
        texts.append(" ".join(chain))
    rows = [(3 * i - 40, text, "clash") for i, text in enumerate(texts)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), shingle_words, percent)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, shingle_words, percent)


def test_empty_table_and_null_ids(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", ""), (None, "a b c d e f", ""), (4, "a b c d e f", ""), (4, "other", "")]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(x.component_id for x in found) == [4, 4, 4, 4]
