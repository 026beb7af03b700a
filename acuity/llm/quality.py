"""Text quality as an ordinal grade: one set of weights over hashed text, ordered thresholds.

The cumulative-link model P(grade > g) = logistic(w.x - t_g) shares w between all grades, so the
thresholds t_g are ordered and every rating helps to learn every weight.  The text is hashed by its
shape: runs of letters, capitals, digits and marks in threes, and words that repeat the word shortly
before them.  Markup residue, shouting, tables torn to text and stuttering show there in any language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from acuity.llm.words import slices, word_hashes

#: Rated documents that the model is fitted on, at most.
RATED = 10_000
_HASHED, _BACK = 256, 3
_SHAPE = np.ones(256, np.int64)  # lower case and all beyond ASCII
_SHAPE[:128] = np.arange(128) + 4
_SHAPE[[*range(33), 127]] = 0
_SHAPE[65:91], _SHAPE[48:58], _SHAPE[97:123] = 2, 3, 1


def features(texts: list[str]) -> np.ndarray:
    """For each text, every hashed feature's share of all and the logarithm of its count."""
    width = _HASHED + _BACK
    counts = np.zeros((len(texts), width))
    for part in slices(texts):
        raw = [t.encode("utf-8", "replace") for t in texts[part]]
        shape = _SHAPE[np.frombuffer(b" " + b" ".join(raw) + b"  ", np.uint8)]
        at = np.flatnonzero(shape[1:] != shape[:-1]) + 1
        runs = shape[at]
        mixed = (runs[:-2] * 17161 + runs[1:-1] * 131 + runs[2:]) * 2654435761 % 2**32 % _HASHED
        text = np.searchsorted(np.cumsum([1, *(len(r) + 1 for r in raw)]), at[:-2], "right") - 1
        inside = text < len(raw)
        counts[part, :_HASHED] = np.bincount(text[inside] * _HASHED + mixed[inside],
                                             minlength=len(raw) * _HASHED).reshape(-1, _HASHED)
        words, n = word_hashes(texts[part])
        owner = np.repeat(np.arange(len(raw)), n)
        for back in range(1, _BACK + 1):
            same = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
            counts[part, _HASHED + back - 1] = np.bincount(owner[back:][same], minlength=len(raw))
    total = np.maximum(counts[:, :_HASHED].sum(axis=1, keepdims=True), 1)
    return np.hstack([counts / total, np.log1p(counts)]).astype(np.float32)


class GradeModel:
    """Cumulative-link regression fitted by Newton steps with a ridge penalty."""

    def __init__(self, x: np.ndarray, grades: np.ndarray, ridge: float = 1.0, steps: int = 12):
        self.grades = np.unique(grades)
        self._mean, self._scale = x.mean(axis=0), x.std(axis=0) + 1e-2
        z = ((x - self._mean) / self._scale).astype(np.float64)
        cuts = len(self.grades) - 1
        self.weights, self.thresholds = np.zeros(z.shape[1]), np.zeros(cuts)
        for _ in range(steps if cuts else 0):
            gradient = np.concatenate([-ridge * self.weights, np.zeros(cuts)])
            curve = np.diag(np.concatenate([np.full(z.shape[1], ridge), np.full(cuts, 1e-6)]))
            bend = np.zeros(len(z))
            for k, grade in enumerate(self.grades[:-1]):
                p = _logistic(z @ self.weights - self.thresholds[k])
                off, weight = (grades > grade) - p, p * (1 - p)
                bend += weight
                gradient[:-cuts] += z.T @ off
                gradient[len(self.weights) + k] -= off.sum()
                curve[:-cuts, len(self.weights) + k] = -(z.T @ weight)
                curve[len(self.weights) + k, :-cuts] = -(z.T @ weight)
                curve[len(self.weights) + k, len(self.weights) + k] += weight.sum()
            curve[:-cuts, :-cuts] += (z * bend[:, None]).T @ z
            step = np.linalg.solve(curve, gradient)
            step *= min(1.0, 5 / np.abs(step).max(initial=1e-9))
            self.weights += step[:-cuts]
            self.thresholds += step[-cuts:]
        self.thresholds.sort()

    def tails(self, x: np.ndarray) -> np.ndarray:
        """P(grade > g) for every grade g but the highest, one column each."""
        score = ((x - self._mean) / self._scale) @ self.weights
        return _logistic(score[:, None] - self.thresholds)

    def expected(self, tails: np.ndarray) -> np.ndarray:
        return self.grades[0] + tails @ np.diff(self.grades)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(docs: DataFrame, ratings: DataFrame, rated: int = RATED) -> GradeModel:
    """Fits on documents of ``docs`` rated in ``ratings`` (doc_id, quality): at most ``rated`` of
    them, chosen by a hash of their id.  Without any rating every document gets grade 0."""
    some = (ratings.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
            .orderBy(F.xxhash64("doc_id"), "quality").limit(rated))

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in features([t or "" for t in texts])])

    rows = (docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
            .select(hashed("text").alias("x"), "quality").collect())
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows] or [features([""])[0]])
    return GradeModel(x, np.array([r["quality"] for r in rows] or [0]))


def grade(docs: DataFrame, model: GradeModel) -> Column:
    """Column over ``docs.text``: struct<expected, tail>, the expected grade and the probability of
    the highest grade.  A null text counts as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, tail double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        tails = held.value.tails(features([t or "" for t in texts]))
        last = tails[:, -1] if tails.shape[1] else np.ones(len(texts))
        return pd.DataFrame({"expected": held.value.expected(tails), "tail": last})

    return graded("text")


def graded(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, p_top, kept): the expected grade, the probability of the highest
    grade, and whether that reaches ``least``.  One row for each row of ``docs``."""
    column = grade(docs, fit_grades(docs, ratings))
    return docs.select("doc_id", column.alias("g")).select(
        "doc_id", F.col("g.expected").alias("expected_grade"), F.col("g.tail").alias("p_top"),
        (F.col("g.tail") >= least).alias("kept"))


def selected(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that reach the highest grade with at least that
    probability."""
    return docs.where(grade(docs, fit_grades(docs, ratings))["tail"] >= least)
