import random
from fractions import Fraction

from lineqa.llm import mixing


def test_sainte_lague_equals_one_by_one():
    rng = random.Random(2)
    for _ in range(200):
        votes, seats = [rng.choice([0, 1, 5, 40, 333]) for _ in range(rng.randint(1, 8))], rng.randint(0, 60)
        given = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            given[max(range(len(votes)), key=lambda i: (Fraction(votes[i], 2 * given[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats) == given


def test_targets_share_the_excess_again():
    assert mixing.targets([100, 10, 100], [3, 1, 2], 315, 2) == [177, 20, 118]
    assert mixing.targets([1, 1], [3, 1], 4, 2) == [2, 2]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(80)), rng.choice(["b", "B", "é", None] + ["hot"] * 4)) for i in range(3000)]
    rows += [(-1, None, "b"), (-2, "", None), (5, "a  b\x1cc", "only"), (5, "a  b\x1cc", "only"), (None, "x " * 5000, "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixed_documents(docs).collect()
    assert len(found) == len(rows)
    sums = {}
    for x in found:
        assert 0 <= x.taken <= 2 * x["size"] and x.target <= 2 * x.source_size + 1e-6
        own = sums.setdefault((x.source_size, x.target), [0, 0])
        own[0] += x["size"]
        own[1] += x.taken
    for (size, target), (words, taken) in sums.items():
        assert words == size and abs(taken - target) <= max(3, 0.01 * target)
    assert abs(sum(t for _, t in sums) - 1.5 * sum(s for s, _ in sums)) < 1
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_documents(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_small_sources_reach_their_targets_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 100)
    rows = [(i, "w " * 90, "large") for i in range(900)] + [(-1 - i, "w " * n, s) for s, n in (("m", 70), ("n", 32)) for i in range(5)]
    found = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for size, target in {(x.source_size, x.target) for x in found}:
        taken = sum(x.taken for x in found if (x.source_size, x.target) == (size, target))
        assert abs(taken - target) <= max(3, 0.01 * target)
