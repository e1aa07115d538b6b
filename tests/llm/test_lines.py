import random

from lineqa.llm.lines import GRAM_WORDS, RUN_WORDS, remove_repeated_lines


def test_repeated_passages_go_and_clean_lines_stay(spark):
    """Texts made up for the test: unique lines, short common ones, and passages of 50 to 120 words shared by many."""
    rng = random.Random(12)
    line = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    passages = [[line(n) for n in sizes] for sizes in ([50], [20, 20, 12], [5, 0, 60, 3], [13] * 9, [120])]
    rows, expected, seen = [], {}, set()
    for doc_id in range(60):
        text, left = [], []
        for _ in range(rng.randrange(1, 5)):
            own = [line(rng.randrange(1, 40)), "a short common line", line(rng.randrange(1, 40))]
            text += own
            left += own
            k = rng.randrange(5)
            if rng.random() < 0.6 and (doc_id, k) not in seen:
                text += [x.upper() if doc_id % 2 else x for x in passages[k]]
                left += passages[k] if all(s[1] != k for s in seen) else []
                seen.add((doc_id, k))
        text.append(line(3))
        left.append(text[-1])
        rows.append((doc_id, "\n".join(text), "x"))
        expected[doc_id] = "\n".join(left).lower()
    rows += [(100, None, None), (101, "", "x"), (102, "\n\n", "x"), (103, rows[0][1], "x"), (103, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    texts = {x.doc_id: x.text for x in found.collect()}
    assert {k: v.lower() for k, v in texts.items() if k < 100} == expected
    assert texts[100] is None and texts[101] == "" and texts[102] == "\n\n" and texts[103] == "" and found.count() == len(rows)


def test_repeats_within_one_text(spark):
    assert GRAM_WORDS < RUN_WORDS
    one = " ".join(f"u{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "\n".join([one, "mid", one, one, "end"]))], "doc_id long, text string")
    assert remove_repeated_lines(docs).first().text == "\n".join([one, "mid", "end"])
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_runs_that_earlier_texts_have_in_parts(spark):
    """Groups of near copies made up for the test, each with other lines replaced."""
    rng = random.Random(5)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(3, 30)))
    texts = []
    for _ in range(40):
        base = [line() for _ in range(25)]
        texts += [[line() if rng.random() < 0.15 else x for x in base] for _ in range(12)]
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    left = {x.doc_id: set(x.text.split("\n")) for x in remove_repeated_lines(docs).collect()}
    for i, text in enumerate(texts):
        earlier = texts[i - i % 12:i]
        for other in earlier:
            run = []
            for a, b in [*zip(text, other, strict=True), ("", None)]:
                if a == b:
                    run.append(a)
                    continue
                assert sum(len(x.split()) for x in run) < RUN_WORDS or not left[i] & set(run)
                run = []
        assert {x for x in text if not any(x in other for other in earlier)} <= left[i]
