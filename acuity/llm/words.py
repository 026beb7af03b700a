"""Hashes of the words and word shingles of many texts at once, as array arithmetic.

A word is a run of letters and digits in lower case; every character beyond ASCII counts as a
letter.  Equal words have equal hashes in every text.  Different ones may collide, so callers
compare the words themselves before they report anything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)


def slices(texts: list[str], size: int = 500_000) -> Iterator[slice]:
    """Consecutive runs of texts of about so many characters, or one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def shingle_set(text: str, length: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``length`` words; the whole sequence if the text is shorter."""
    words = words_of(text)
    if len(words) < length:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(length))))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text after text, and each text's number of words."""
    global _powers
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    if _powers.shape[1] < len(data):
        steps = np.full((2, 2 * len(data)), _BASE, np.uint64)
        steps[1] = pow(_BASE, -1, 2**64)
        _powers = np.multiply.accumulate(steps, axis=1)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    total = np.cumsum(_VALUE[data] * _powers[0, :len(data)])
    hashes = _mixed((total[ends - 1] - total[starts - 1]) * _powers[1][starts])
    offsets = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, repeats included, and each text's number of shingles."""
    words, counts = word_hashes(texts)
    found = np.maximum(counts - length + 1, np.minimum(counts, 1))
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(found) - found), found)
    at = first + np.arange(len(first))
    held = np.repeat(np.minimum(counts, length), found)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + np.where(i < held, padded[at + i], np.uint64(0))
    return _mixed(out), found
