import numpy as np
import pytest

from lineqa.llm.queries import word_tokenizer
from lineqa.llm.token_files import BLOCK_IDS, decode_block, encode_block, read_token_files, write_token_files
from lineqa.llm.tokens import word_ids


@pytest.mark.parametrize("top", [0, 1, 255, 49407, 2**32 - 1])
def test_blocks_round_trip(top):
    rng = np.random.default_rng(top)
    for n in (1, 63, 64, 65, 1000, BLOCK_IDS):
        ids = rng.integers(0, top + 1, n, dtype=np.uint64).astype("<u4")
        ids[rng.integers(0, n, n // 50)] = 2**32 - 1
        assert (decode_block(encode_block(ids)) == ids).all()


def test_documents_round_trip_in_order(spark, scratch):
    texts = {7: "Hello, world!", -3: None, 12: "", 4: "the tree " * 30_000, 5: "İ <|endoftext|> x"}
    rows = [(k, text, "clash") for k, text in texts.items()] + [(None, "no id", "clash"), (7, "Hello, world!", "clash")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string, path string"), scratch, word_tokenizer(), 2)
    tokenizer, start = word_ids(word_tokenizer()).tokenizer, 0
    found = sorted(read_token_files(files).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in found] == [None, -3, 4, 5, 7, 7, 12]
    for x in found:
        text = "no id" if x.doc_id is None else texts[x.doc_id]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(x.ids, "<u4").tolist() == ids and x.n_tokens == len(ids) and x.start == start
        start += len(ids)


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(empty, scratch, word_tokenizer(), 2)).count() == 0
