import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lineqa.llm.byte_tokens import ByteIds
from lineqa.llm.mixture_packing import Windows, mixed_sequences, tail

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer():
    ids, rng = ByteIds(TOKENIZER), random.Random(3)
    assert ids.fast
    parts = [" ", "\n", "'s", "a", "Tree", "é", "日", "½", " ", "!?", "<|endoftext|>", "\U0001f600"]
    for text in ["", *("".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(2000))]:
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(8))
def test_every_window_has_the_target_mix(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 7, 900, 60_000, 200_000]) for _ in range(rng.choice([1, 3, 20]))]
    capacity, total = rng.choice([64, 100]), sum(sizes)
    windows = Windows(sizes, sizes, capacity)
    end = np.zeros(len(sizes), np.int64)
    lengths = []
    for number in range(windows.blocks):
        edges, takes = windows.block(number)
        assert (edges[0] == end).all() and (takes >= 0).all()
        end = edges[-1]
        lengths += takes.sum(axis=1).tolist()
        so_far = np.cumsum(takes.sum(axis=1)) + edges[0].sum()
        assert np.abs(edges[1:] - so_far[:, None] * np.array(sizes) / total).max() < 5
    assert end.tolist() == sizes
    assert lengths == [capacity] * (total // capacity) + tail(total % capacity)


def test_other_weights_hold_until_a_source_runs_dry():
    windows = Windows([30_000, 30_000], [3, 1], 100)
    _, takes = windows.block(0)
    assert np.abs(takes[:390] - [75, 25]).max() <= 1 and takes[-1].tolist() == [0, 100]


def test_mixed_sequences(spark):
    rng = random.Random(1)
    texts = [None, "", "a", "word " * 3000] + [" ".join(rng.choices(["Tree", "house,", "été"], k=rng.randrange(90))) for _ in range(300)]
    rows = [(i // 2, text, rng.choice([None, "", "big", "big", "big", "small"]), 7) for i, text in enumerate(texts)] + [(5, "same", "big", 7)] * 9
    docs = spark.createDataFrame([*rows, (None, "no id", "big", 1)], "doc_id long, text string, source string, offset int").repartition(3)
    found, ids = mixed_sequences(docs, TOKENIZER, 64, 0).collect(), ByteIds(TOKENIZER)
    whole = Counter((d, s, ids.encode(t or "") + bytes(4)) for d, t, s, _ in docs.select("doc_id", "text", "source", "offset").collect())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for x in found:
        assert 4 * x.length == len(x.ids) > 0
        pieces[x.doc_id, x.source, x.doc_tokens].append((x.start, bytes(x.ids)))
        sequences[x.sequence_id].append((x.offset, x.length))
    expected = defaultdict(Counter)
    for (doc_id, source, own), n in whole.items():
        expected[doc_id, source, len(own) // 4].update({(at // 4, own[at:at + 4]): n for at in range(0, len(own), 4)})
    assert expected == {key: Counter((start + at // 4, part[at:at + 4]) for start, part in own for at in range(0, len(part), 4))
                        for key, own in pieces.items()}
    lengths = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    total = sum(lengths)
    assert sorted(lengths, reverse=True) == [64] * (total // 64) + tail(total % 64)
    assert mixed_sequences(docs.limit(0), TOKENIZER).count() == 0
