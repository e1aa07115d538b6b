import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from lineqa.llm.mixing import mixed_texts
from lineqa.llm.queries import word_tokenizer
from lineqa.llm.tokens import word_ids


def documents(spark):
    """Documents made up for the test, with copies, shared passages and odd rows."""
    rng = random.Random(3)
    text = lambda n: "\n".join(" ".join(f"word{rng.randrange(3000)}" for _ in range(rng.randrange(5, 60))) for _ in range(n))
    texts = [text(rng.randrange(1, 8)) for _ in range(80)]
    long_line = " ".join(f"word{rng.randrange(3000)}" for _ in range(100))
    texts += [texts[1], long_line, long_line + " more", None, "", "12 34", "\n"]
    return spark.createDataFrame([(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), 0, 1.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, size double")


def test_every_stage_takes_effect(spark):
    docs, sizes = documents(spark), []
    for name, stage in corpus_pipeline.STAGES:
        mixed, new = docs, stage(spark, docs, "")
        if name != "packing":
            assert new.dtypes == docs.dtypes
        docs = spark.createDataFrame(new.collect(), new.schema)
        sizes.append(docs.count())
    assert sizes[:3] == [83, 82, 81]
    assert {"sequence_id", "offset"} <= set(docs.columns)
    encoder = word_ids(word_tokenizer())
    ids = sorted(encoder.encode(x.text.encode()) + bytes(4) for x in mixed.collect())
    pieces = defaultdict(list)
    for x in docs.collect():
        pieces[x.sequence_id].append((x.offset, bytes(x.ids)))
    sequences = [b"".join(part for _, part in sorted(parts)) for parts in pieces.values()]
    assert max(map(len, ids)) <= 4 * 2048 >= max(map(len, sequences))
    assert sum(map(len, sequences)) == sum(map(len, ids)) and all(any(x in y for y in sequences) for x in ids)


def test_empty_documents(spark):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), stage(spark, docs, "").schema)
    assert docs.count() == 0


def test_mixed_texts_are_whole_words(spark):
    docs = documents(spark)
    whole = {x.doc_id: (x.text or "").split() for x in docs.collect()}
    taken = mixed_texts(docs).collect()
    assert abs(sum(len(x.text.split()) for x in taken) - 1.5 * sum(map(len, whole.values()))) < 20
    for x in taken:
        words = x.text.split()
        assert words and any(whole[x.doc_id][i:i + len(words)] == words for i in range(len(whole[x.doc_id])))


def test_documents_without_labels_stay(spark):
    docs = documents(spark)
    labelled, plain = (corpus_pipeline.keep_languages(spark, x, "") for x in (docs, docs.withColumn("lang", F.lit(None).cast("string"))))
    assert plain.dtypes == docs.dtypes
    assert sorted(x.doc_id for x in plain.collect()) == sorted(x.doc_id for x in labelled.collect()) == list(range(83))


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    """Texts made up for the test."""
    one, two, three, four = (" ".join(f"{k}{i}" for i in range(60)) for k in "abcd")
    rows = [(5, one), (5, one), (7, two), (7, three), (3, two + " end"), (None, three), (None, four), (None, four), (9, None), (9, None)]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, found)) == Counter([(5, one), (3, two + " end"), (7, three), (None, four), (9, None), (9, None)])
