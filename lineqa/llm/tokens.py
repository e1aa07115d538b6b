"""Token ids of whole texts from a ready-made tokenizer file."""

from __future__ import annotations

import array
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

from lineqa.llm.process import once

#: So many different words a process remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

_LETTERS = re.compile("[a-zà-öø-ÿ]+")
_ENDED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&()*+,\-./:;=>?@\[\]^_|~]+)")
_PROBES = ("word", "Word", "élève", "schön", "word,", "Ends.", "ÉTÉ;", "so***", "a-")


def _bytes(ids: list[int]) -> bytes:
    return array.array("I", ids).tobytes()


class WordIds(dict):
    """Ids of white-space separated words, as little-endian unsigned 32-bit bytes.

    Encoding word by word equals encoding the whole text for tokenizers that
    drop white space before they split. Most words recur, so a text costs a
    few dictionary look-ups. New words of plain letters go straight to the
    tokenizer's merge model where that gives the same ids, which is tried out
    on a few words first.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = {}
        for c in map(chr, [*range(97, 123), *range(224, 247), *range(248, 256)]):
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(c) if self.tokenizer.pre_tokenizer else [(c, None)]
            self.letters[ord(c)] = "".join(piece for piece, _ in pieces)
        self.plain = True
        self.plain = all(self[w.encode()] == self._whole(w) for w in _PROBES)
        self.clear()

    def _whole(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if not self.plain:
            ids = self._whole(text)
        elif _LETTERS.fullmatch(text):
            ids = _bytes([x.id for x in self.model.tokenize(text.translate(self.letters))])
        elif ended := _ENDED.fullmatch(text):
            ids = self[ended[1].lower().encode()] + self[ended[2].encode()]
        elif _LETTERS.fullmatch(text.lower()):
            ids = self[text.lower().encode()]
        else:
            ids = self._whole(text)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text."""
        return b"".join(map(self.__getitem__, text.split()))


def word_ids(path: str) -> WordIds:
    """The process's own word table of a tokenizer file; it lives as long as the Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return once(("word ids", path), lambda: WordIds(path))


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts as bytes, one at a time; null counts as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()))
