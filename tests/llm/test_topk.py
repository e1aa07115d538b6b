import math
import random

from lineqa.llm import topk


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 40)
    monkeypatch.setattr(topk, "QUERY_ROWS", 5)
    monkeypatch.setattr(topk, "MERGED", 2)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.7, 100.0]) for _ in range(4)], 1) for i in range(300)]
    rows += [(1000, None, 1), (1020, [1.0, None, 0.0, 0.0], 1), (1040, [math.nan] * 4, 1), (1060, [math.inf] * 4, 1), (1080, [1.0], 1), (None, [1.0] * 4, 1)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int"))
    found = sorted(map(tuple, topk.top_inner_products(vectors.where("id % 20 = 0"), vectors, 7).collect()))
    whole = {x.id: x.vector for x in vectors.collect()}
    assert set(whole) == {*range(300), 1080}
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i not in (q, 1080))[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == expected


def test_no_vectors(spark):
    none = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk.top_inner_products(none, none, 3).count() == 0


def test_repeated_ids(spark):
    rows = [(20, [50]), *[(20, [100 + i]) for i in range(5)], *[(i, [i]) for i in range(1, 12)], (5, [5])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = [tuple(x) for x in topk.top_inner_products(vectors.where("id = 20"), vectors, 9).orderBy("rank").collect()]
    assert found == [(20, k + 1, i, 50 * i) for k, i in enumerate([11, 10, 9, 8, 7, 6, 5, 5, 4])]
