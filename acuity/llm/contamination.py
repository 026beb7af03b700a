"""Benchmark items that stand inside documents: MinHash containment search by size of the item.

MinHash compares sets by their Jaccard similarity, which is tiny between a short item and a long
document even if the document contains the item.  So items are partitioned by size, and for each
size the documents are read in overlapping windows only a little longer than its items.  An item in
a window then has a high similarity with it, and shares one of the window's minima almost surely.
That fails for items of a few shingles, so these are looked up by their shingles, which misses none.
Each item found is verified on the words: its share of shingles that the document has.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from acuity.llm.words import shingle_hashes, shingle_set, slices

#: Shingles in the smallest stretch of which minima are kept; windows are whole stretches.
STRETCH = 8
#: Items of at most so many distinct shingles are looked up by the shingles themselves.
FEW = 3
#: Benchmark items that are searched for in one pass over the documents.
ITEMS_AT_ONCE = 20_000


class ItemIndex:
    """MinHash signatures of benchmark items by size class, and the shingles of very short ones."""

    def __init__(self, items: list[tuple[int, str]], words: int = 5, share: float = 0.8,
                 hashes: int = 32):
        self.words, self.share = words, share
        rng = np.random.default_rng(11)
        self._times = rng.integers(0, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._plus = rng.integers(0, 2**63, hashes, dtype=np.uint64)
        sets = ((i, shingle_set(t or "", words)) for i, t in items)
        self._items = [(i, s) for i, s in sets if s]
        self._slots = 1 << max(12, (16 * len(self._items)).bit_length())
        self._classes: dict[int, tuple[np.ndarray, dict]] = {}
        self._short = np.zeros(self._slots, bool), defaultdict(list)
        texts = [t or "" for _, t in items]
        n = 0
        for part in slices(texts):
            found, counts = shingle_hashes(texts[part], words)
            for one in np.split(found, np.cumsum(counts)[:-1]):
                if len(one):
                    self._add(n, np.unique(one))
                    n += 1

    def _add(self, number: int, found: np.ndarray) -> None:
        if len(found) <= FEW:
            held, where = self._short
            held[found % np.uint64(self._slots)] = True
            for one in found.tolist():
                where[one].append(number)
            return
        stretches = 1 << (max(0, -(-len(found) // STRETCH) - 1)).bit_length()
        held, where = self._classes.setdefault(
            stretches, (np.zeros((len(self._times), self._slots), bool), defaultdict(list)))
        for k, least in enumerate((found[:, None] * self._times + self._plus).min(axis=0).tolist()):
            held[k, least % self._slots] = True
            where[k, least].append(number)

    def search(self, texts: list[str]) -> list[list[tuple[int, float]]]:
        """For each text, the items it contains and the share of their shingles that it has."""
        out: list[list[tuple[int, float]]] = [[] for _ in texts]
        for part in slices(texts):
            for at, numbers in self._candidates(texts[part]).items():
                has = shingle_set(texts[part.start + at], self.words)
                for n in sorted(numbers):
                    item, wanted = self._items[n]
                    if (share := len(wanted & has) / len(wanted)) >= self.share:
                        out[part.start + at].append((item, share))
        return out

    def _candidates(self, texts: list[str]) -> dict[int, set[int]]:
        found, counts = shingle_hashes(texts, self.words)
        hits: dict[int, set[int]] = defaultdict(set)
        if not len(found):
            return hits
        held, where = self._short
        if where:
            ends = np.cumsum(counts)
            for at in np.flatnonzero(held[found % np.uint64(self._slots)]).tolist():
                if numbers := where.get(int(found[at])):
                    hits[int(np.searchsorted(ends, at, "right"))].update(numbers)
        if not self._classes:
            return hits
        stretches = -(-counts // STRETCH)
        begin = np.repeat(np.cumsum(counts) - counts, stretches)
        within = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        starts, owner = begin + within * STRETCH, np.repeat(np.arange(len(texts)), stretches)
        for k, (times, plus) in enumerate(zip(self._times, self._plus)):
            least = np.minimum.reduceat(found * times + plus, starts)
            for size, (held, where) in self._classes.items():
                window = _sliding_min(least, size + 1)
                for at in np.flatnonzero(held[k][window % np.uint64(self._slots)]).tolist():
                    if numbers := where.get((k, int(window[at]))):
                        hits[int(owner[at])].update(numbers)
        return hits


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and those after it, ``width`` in all."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out, np.concatenate([out[step:], out[-1:].repeat(min(step, len(out)))])[:len(out)])
        done += step
    return out


def _search(index: Broadcast) -> Column:
    @F.pandas_udf("array<struct<item_id: bigint, share: double>>")
    def search(texts: pd.Series) -> pd.Series:
        found = index.value.search([t or "" for t in texts])
        return pd.Series([[{"item_id": i, "share": s} for i, s in x] for x in found])

    return search("text")


def contained_items(benchmark: DataFrame, words: int = 5, share: float = 0.8) -> list[Column]:
    """Columns over a table's ``text``, one for each block of the benchmark: the items in the text as
    array<struct<item_id, share>>."""
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    out = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [tuple(r) for r in rows.select("item_id", "text").collect()]
        out.append(_search(benchmark.sparkSession.sparkContext.broadcast(ItemIndex(items, words, share))))
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5,
                 share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share): every benchmark item of whose distinct word shingles a document
    has at least ``share``.

    Items and documents with fewer than ``words`` words count as one shingle.  Null and empty texts
    contain nothing and are in nothing.  Repeated documents and items give repeated rows.
    """
    found = [docs.select("doc_id", F.explode(c).alias("item")).select("doc_id", "item.*")
             for c in contained_items(benchmark, words, share)]
    return reduce(DataFrame.unionByName, found)


def uncontaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5,
                   share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    for column in contained_items(benchmark, words, share):
        docs = docs.where(F.size(column) == 0)
    return docs
