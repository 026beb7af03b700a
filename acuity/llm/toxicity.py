"""Insults in any language: a support vector machine on gapped subsequences of letters.

Two words are alike as far as they share subsequences of four letters, where a subsequence with gaps
counts less.  An insult with a letter put in, or with an ending never seen, stays close to the ones
seen in training.  Marks inside a word are dropped and single letters in a row are read as one word,
so spelled-out insults count too.

A sentence scores as its strongest word and a text as its strongest sentence.  Only whole documents
are labelled: training takes a toxic document's strongest sentence for the toxic one, every sentence
of a clean document for clean, fits, and chooses again.  The kernel is approximated from landmark
words (Nystrom).  The fitted function is then a weight for every subsequence, so a text is scored in
one pass, however many landmarks there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from acuity.llm.words import slices

#: Labelled documents that the model is fitted on, at most: toxic ones and clean ones.
TOXIC, CLEAN = 2_000, 4_000
#: Landmark words from each side.
LANDMARKS = 160
#: Share that remains of a subsequence's weight for every letter it skips.
DECAY = 0.6
_PATTERNS = [((0, 1, 2, 3), 1.0), ((0, 1, 2, 4), DECAY), ((0, 1, 3, 4), DECAY),
             ((0, 2, 3, 4), DECAY), ((0, 2, 4, 6), DECAY**3)]
_BITS = 20
_TIMES = [np.uint32(x) for x in (2654435761, 2246822519, 3266489917, 668265263)]
_LETTER = np.zeros(0x250, bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(0xC0, 0x250)]] = True  # and all beyond


def _norms(longest: int = 4096) -> np.ndarray:
    """The kernel's norm of a word by its length with the space before it."""
    total = sum(weight**2 * np.maximum(0, np.arange(longest) - offsets[-1])
                for offsets, weight in _PATTERNS)
    return np.sqrt(np.maximum(total, 1))


_NORMS = _norms()


class Letters:
    """Words of texts as runs of letters, each with one space before it as the mark of its start."""

    def __init__(self, texts: list[str], spelled_out: bool = True):
        joined = "\n".join(["", *(t.replace("\n", " ") for t in texts), ""]).lower()
        code = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
        letter = _LETTER[np.minimum(code, len(_LETTER) - 1)]
        stays = letter | (code <= 32)
        text = np.cumsum(code == 10)[stays]
        code, letter = code[stays], letter[stays]
        stays = letter | np.append(letter[1:], True)  # the last space before a word
        if spelled_out:
            single = np.zeros(len(code) + 2, bool)
            single[2:-2] = letter[1:-1] & ~letter[:-2] & ~letter[2:]
            stays &= letter | ~(single[:-2] & single[2:])
        letter, text = letter[stays], text[stays]
        self.code = np.where(letter, code[stays], np.uint32(32))
        self.starts = np.flatnonzero(~letter)
        self.text = text[self.starts] - 1
        sizes = np.diff(np.append(self.starts, len(self.code)))
        self.norms = _NORMS[np.minimum(sizes, len(_NORMS) - 1)]
        self.room = np.repeat(self.starts + sizes, sizes) - np.arange(len(self.code))

    def subsequences(self):
        """For each pattern: where it fits, the hashes there, and its weight."""
        padded = np.concatenate([self.code, np.zeros(6, np.uint32)])
        terms = [padded * t for t in _TIMES]
        n = len(self.code)
        for offsets, weight in _PATTERNS:
            hashes = sum(t[o:n + o] for t, o in zip(terms, offsets)) >> np.uint32(32 - _BITS)
            yield self.room > offsets[-1], hashes, weight

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Every word's sum of weights over its subsequences, normed."""
        total = np.zeros(len(self.code), np.float32)
        for fits, hashes, weight in self.subsequences():
            total += np.float32(weight) * weights[hashes] * fits
        return np.add.reduceat(total, self.starts) / self.norms if len(self.starts) else total

    def word(self, i: int) -> str:
        end = self.starts[i + 1] if i + 1 < len(self.starts) else len(self.code)
        return "".join(map(chr, self.code[self.starts[i] + 1:end].tolist()))


def strongest(texts: list[str], weights: np.ndarray, words: int = 0) -> tuple[np.ndarray, list[list[str]]]:
    """Each text's highest word score, and its ``words`` strongest words."""
    best, named = np.full(len(texts), -1e3), [[] for _ in texts]
    for part in slices(texts):
        letters = Letters(texts[part])
        inside = letters.text < part.stop - part.start
        scores, owner = letters.scores(weights)[inside], letters.text[inside] + part.start
        if not words:
            np.maximum.at(best, owner, scores)
        else:
            order = np.lexsort((-scores, owner))
            first = np.searchsorted(owner[order], np.arange(part.start, part.stop))
            for text, at in zip(range(part.start, part.stop), first.tolist()):
                mine = [i for i in order[at:at + words].tolist() if owner[i] == text]
                best[text] = max([scores[i] for i in mine], default=-1e3)
                named[text] = [letters.word(i) for i in mine]
    return best, named


def _vectors(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each word's hashed subsequences and their normed weights."""
    letters = Letters([" ".join(words)], spelled_out=False)
    hashes, weights, owner = [], [], []
    sizes = np.diff(np.append(letters.starts, len(letters.code)))
    word = np.repeat(np.arange(len(sizes)), sizes)
    for fits, found, weight in letters.subsequences():
        hashes.append(found[fits])
        owner.append(word[fits])
        weights.append(np.full(fits.sum(), weight) / letters.norms[word[fits]])
    hashes, weights, owner = map(np.concatenate, (hashes, weights, owner))
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(len(words) + 1))
    return [(hashes[order[a:b]], weights[order[a:b]]) for a, b in zip(cuts, cuts[1:])]


class InsultModel:
    """Subsequence weights and the calibration from a text's score to a probability."""

    def __init__(self, texts: list[str], toxic: np.ndarray, share: float, rounds: int = 3):
        self.weights, self.slope, self.shift = np.zeros(1 << _BITS, np.float32), 0.0, -9.0
        if toxic.all() or not toxic.any():
            self.shift = 9.0 if toxic.any() else -9.0
            return
        self.weights = self._odds(texts, toxic)
        odds = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
        for _ in range(rounds):
            _, named = strongest(texts, self.weights, 3)
            self._fit(named, toxic)
        margin, _ = strongest(texts, self.weights)
        # insults with a letter put in should pass too where no clean word is like them
        _, named = strongest([t for t, label in zip(texts, toxic) if label], self.weights, 1)
        altered, _ = strongest([_with_letter(w[0], i) for i, w in enumerate(named) if w], self.weights)
        self.slope, self.shift = _calibrate(
            np.append(margin, altered), np.append(toxic, np.ones(len(altered), bool)),
            np.append(odds, np.full(len(altered), 0.02 * share / toxic.mean())))

    @staticmethod
    def _odds(texts: list[str], toxic: np.ndarray) -> np.ndarray:
        """Where to begin: how much more often toxic documents have a subsequence."""
        seen = np.zeros((2, 1 << _BITS), np.float32)
        for text, label in zip(texts, toxic):
            fits, hashes, _ = next(Letters([text]).subsequences())
            has = np.zeros(1 << _BITS, bool)
            has[hashes[fits]] = True
            seen[int(label)] += has
        clean, bad = (seen[0] + 1) / ((~toxic).sum() + 2), (seen[1] + 1) / (toxic.sum() + 2)
        return (np.log(bad / clean) * (seen.sum(axis=0) >= 3)).astype(np.float32)

    def _fit(self, named: list[list[str]], toxic: np.ndarray) -> None:
        """One round: landmarks, kernel map and support vector machine on the sentences chosen."""
        bad = [w[0] for w, label in zip(named, toxic) if label and w and w[0]]
        good = [x for w, label in zip(named, toxic) if not label for x in w if x]
        marks: list[str] = []
        for side in (bad, good):
            words, counts = np.unique(np.array(side, dtype=str), return_counts=True)
            marks += words[np.argsort(-counts, kind="stable")][:LANDMARKS].tolist()
        marks = sorted(set(marks))
        marked = _vectors(marks)
        used = np.unique(np.concatenate([h for h, _ in marked]))
        column = np.full(1 << _BITS, len(used), np.int64)
        column[used] = np.arange(len(used))
        basis = np.zeros((len(used) + 1, len(marks)))
        for i, (hashes, weights) in enumerate(marked):
            np.add.at(basis[:, i], column[hashes], weights)
        basis[-1] = 0
        values, vectors = np.linalg.eigh(basis.T @ basis)
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        label = np.array([1.0] * len(bad) + [-1.0] * len(good))
        x = np.array([w @ basis[column[h]] if len(h) else np.zeros(len(marks))
                      for h, w in _vectors(bad + good)]) @ root
        normal = _support_vectors(x, label)
        found = basis[:-1] @ (root @ normal)
        self.weights = np.zeros(1 << _BITS, np.float32)
        self.weights[used] = found


def _support_vectors(x: np.ndarray, label: np.ndarray, cost: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss and an offset, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    each = np.where(label > 0, cost / (label > 0).mean(), cost / (label < 0).mean())
    for _ in range(steps):
        short = 1 - label * (x @ w)
        held = short > 0
        slope = w - 2 * x[held].T @ (each * label * short)[held]
        step = np.linalg.solve(np.eye(len(w)) + 2 * (x[held].T * each[held]) @ x[held], slope)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1]


def _with_letter(word: str, i: int) -> str:
    """The word with one letter put in near its middle."""
    middle = len(word) // 2
    return word[:middle] + "xaneuro"[i % 7] + word[middle:]


def _calibrate(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from score to probability."""
    x = np.stack([margin.clip(-50, 50), np.ones(len(margin))], axis=1)
    w = np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-2 * w
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-2 * np.eye(2), slope)
        w += step.clip(-3, 3)
    return float(w[0]), float(w[1])


def fit_insults(docs: DataFrame, labels: DataFrame, toxic: int = TOXIC, clean: int = CLEAN) -> InsultModel:
    """Fits on documents labelled in ``labels`` (doc_id, toxic): at most ``toxic`` and ``clean`` of
    them, chosen by a hash of their id."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    some = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(n)
            for label, n in ((1, toxic), (0, clean))]
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    rows = (docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id")
            .select("text", "toxic").collect())
    return InsultModel([r["text"] or "" for r in rows], np.array([r["toxic"] == 1 for r in rows], bool), share)


def toxicity(docs: DataFrame, model: InsultModel) -> Column:
    """Column over ``docs.text``: the probability that the text is toxic.  Null and empty texts have
    no word that could be, and get the lowest value."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = held.value
        best, _ = strongest([t or "" for t in texts], model.weights)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * best.clip(-50, 50) + model.shift, -30, 30))))

    return score("text")


def toxic_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted): the probability, and 1 where it reaches ``least``, for each row
    of ``docs``.  The model is fitted on ``labels``."""
    scored = docs.select("doc_id", toxicity(docs, fit_insults(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
