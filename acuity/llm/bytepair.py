"""Byte-level BPE ids of whole texts, faster than one call of the tokenizer per text.

The split pattern of byte-level BPE never joins a character to white space after it.  A text can
therefore be cut before every run of white space, and a piece has the same ids wherever it stands.
Most pieces are words met before, so their ids are looked up, and only new ones are merged by the
tokenizer.  The result equals ``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import regex

#: White space as the split pattern sees it (Unicode White_Space).
WHITE = r"\t-\r\x20\x85\xa0  -     　"
#: The split pattern of byte-level BPE.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A worker forgets the words it remembers beyond this many.
REMEMBERED = 600_000

_SPLIT = regex.compile(SPLIT)
_PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_WIDE_GAP = re.compile(f"[{WHITE}] ")
#: Marks that the split pattern parts from the letters before them.
_MARKS = frozenset(string.punctuation)


def vocabulary_json(path: str | None = None) -> str:
    """The tokenizer file's content, to send to the executors; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable character by which the vocabulary writes each byte: itself where it is
    printable Latin-1, and otherwise the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Known(dict):
    """Ids of words seen so far, as little-endian unsigned 32-bit bytes; new ones are added.
    ``before`` stands before every word of the dictionary; ``parts`` knows words without it."""

    def __init__(self, merge, letters: list[str], before: str = "", parts: _Known | None = None):
        super().__init__()
        self._merge, self._letters, self._before = merge, letters, before
        self._parts = self if parts is None else parts

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            found = self._merged(word)
        elif word[-1:] in _MARKS and word[:-1].isalpha():  # a word and its comma or full stop
            found = self[word[:-1]] + self._parts[word[-1]]
        else:
            first, *rest = _SPLIT.findall(self._before + word) or [""]
            if rest:
                found = self[first[len(self._before):]] + b"".join([self._parts[part] for part in rest])
            else:
                found = self._merged(word)
        self[word] = found
        return found

    def _merged(self, word: str) -> bytes:
        piece = self._before + word
        if piece.isascii() and piece.isprintable():  # only the space is written by another character
            written = piece.replace(" ", self._letters[32])
        else:
            written = "".join(map(self._letters.__getitem__, piece.encode()))
        return array("I", [t.id for t in self._merge(written)]).tobytes()


class BytePairs:
    """Encodes texts to ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        merge = Tokenizer.from_str(vocabulary).model.tokenize
        letters = [letter for _, letter in sorted(byte_letters().items())]
        self._remembered = remembered
        self._plain = _Known(merge, letters)
        self._spaced = _Known(merge, letters, " ", self._plain)

    def encode(self, text: str) -> bytes:
        for known in (self._plain, self._spaced):
            if len(known) > self._remembered:
                known.clear()
        if _WIDE_GAP.search(text):
            return b"".join(map(self._plain.__getitem__, _PIECE.findall(text)))
        first, *rest = text.split(" ")
        return self._plain[first] + b"".join(map(self._spaced.__getitem__, rest))


@lru_cache(maxsize=1)
def byte_pairs(vocabulary: str, remembered: int = REMEMBERED) -> BytePairs:
    """The worker's own encoder, kept between tasks."""
    return BytePairs(vocabulary, remembered)
