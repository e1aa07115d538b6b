import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lineqa.llm.packing import configurations, packed_documents
from lineqa.llm.queries import word_tokenizer
from lineqa.llm.tokens import word_ids


@pytest.mark.parametrize("seed", range(6))
def test_configurations_hold_every_piece_in_few_sequences(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 500])
    histogram = dict(Counter(rng.randint(1, capacity) for _ in range(rng.choice([1, 30, 3000]))))
    plan, held = configurations(histogram, capacity), Counter()
    for times, items in plan:
        assert times > 0 and sum(length * n for length, n in items.items()) <= capacity
        held.update({length: n * times for length, n in items.items()})
    assert held == histogram
    least = max(-(-sum(x * n for x, n in histogram.items()) // capacity), sum(n for x, n in histogram.items() if 2 * x > capacity))
    assert sum(times for times, _ in plan) <= 1.06 * least + 2


def test_packed_documents(spark):
    rng = random.Random(1)
    texts = [None, "", "a", " ".join(f"word{i}" for i in range(900))] + [" ".join(rng.choices(["Tree", "house,", "été"], k=rng.randrange(60))) for _ in range(200)]
    rows = [(i // 2, text, 7) for i, text in enumerate(texts)] + [(5, "same", 7)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = packed_documents(docs, word_tokenizer(), 64, 0).collect()
    tokenizer, expected = word_ids(word_tokenizer()).tokenizer, Counter()
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 64):
            part = ids[k:k + 64]
            expected[doc_id, k // 64, k, len(part), np.array(part, "<u4").tobytes()] += 1
    assert Counter((x.doc_id, x.piece, x.start, x.length, bytes(x.ids)) for x in found) == expected
    sequences = defaultdict(list)
    for x in found:
        sequences[x.sequence_id].append((x.offset, x.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packed_documents(docs.limit(0), word_tokenizer()).count() == 0
