import itertools
import random
from collections import Counter

import numpy as np
import pytest

from lineqa.llm import language


@pytest.mark.parametrize("seed", range(20))
def test_best_path_equals_brute_force(seed):
    scores = np.random.default_rng(seed).normal(0, 9, (6, 3)).round(3)
    value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - language.SWITCH * sum(a != b for a, b in itertools.pairwise(path))
    best = max(itertools.product(range(3), repeat=6), key=value)
    assert value(language.best_path(scores)) == pytest.approx(value(best))


def test_held_out_accuracy_and_odd_rows(spark):
    """Texts of three made-up languages, one of them in Greek letters."""
    rng = random.Random(6)
    parts = {"aa": ["th", "he", "ing", "and"], "bb": ["sch", "ung", "ei", "ö"], "cc": ["αβ", "γδε", "ος"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n))
    train = [(text(lang, 60), lang) for lang in parts for _ in range(30)] + [(None, "aa"), ("x", None), ("", "bb")]
    model = language.fit(spark.createDataFrame(train, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    rows = [(i, text(lang, 12), lang) for i, lang in enumerate([*parts] * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 -- 3!", "und"), (103, text("aa", 40) + " " + text("cc", 60), "cc"), (None, text("bb", 5000), "bb")]
    found = language.predict(spark.createDataFrame([(i, t, k) for i, t, k in rows + odd], "doc_id long, text string, score_of string"), model).collect()
    assert all(x.lang_pred == x.score_of and 0 <= x.score <= 1 for x in found) and len(found) == 65
    spans = next(x.spans for x in found if x.doc_id == 103)
    assert [x["lang"] for x in spans] == ["aa", "cc"] and spans[0]["to"] == spans[1]["from"] == 40


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = language.fit(none)
    assert [x.lang_pred for x in language.predict(spark.createDataFrame([("abc",)], "text string"), model).collect()] == ["und"]
    assert language.predict(none, model).count() == 0


def test_rare_languages_and_copies_in_a_sample(spark):
    """Texts made up for the test: a common language, a rare one, and a text with many copies."""
    rows = [(f"common {i}", "aa") for i in range(3000)] + [(f"rare {i}", "bb") for i in range(5)] + [("copied", "cc")] * 2000
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert language.fit(labelled, 100).languages == ["aa", "bb", "cc"]
    taken = Counter(x.lang for x in language._sample(labelled, 100).collect())
    assert taken["bb"] == 5 and taken["cc"] == 1 and 60 < taken["aa"] < 130
    assert language.shares({"a": 10, "b": 1000, "c": 500}, 110) == {"a": 1.0, "b": 0.05, "c": 0.1}


def test_one_change_may_pay_where_no_stretch_is_worth_a_whole_one():
    assert language.best_path(np.array([[0, 11, -20], [0, -20, 11]])).tolist() == [1, 2]
