"""Token ids of whole texts from a byte-level tokenizer file."""

from __future__ import annotations

import array
import json
import os

import tiktoken
from tokenizers import Tokenizer

from lineqa.llm.process import once

#: How byte-level tokenizer files split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PROBES = ("", "A word, élève's  end.\n\n\tü½ 日本", "they'll  ", " \r\n x" * 3, "a" * 300)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteIds:
    """Ids as the tokenizers library gives them, as little-endian unsigned 32-bit bytes.

    The same vocabulary runs several times faster in tiktoken. It is used where
    it gives the same ids for a few probes, and for texts without the strings
    of special tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        if any(self.fast.encode_ordinary(x) != self._ids(x) for x in _PROBES):
            self.fast = None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        plain = self.fast is not None and not any(x in text for x in self.special)
        return array.array("I", self.fast.encode_ordinary(text) if plain else self._ids(text)).tobytes()


def byte_ids(path: str) -> ByteIds:
    """The process's own encoder of a tokenizer file; it lives as long as the Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return once(("byte ids", path), lambda: ByteIds(path))
