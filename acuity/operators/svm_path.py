"""Linear support vector machines with the model after every step of the fit.

A comparison of iteration limits needs the models after 50, 51, ... steps.  They all lie on one path, so
one fit yields them all, and several machines on subsets of the same inputs are fitted side by
side: each step is one pass over the rows for all of them and for all trial step lengths.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F

#: Trial step lengths along a direction, tried in one pass.
LENGTHS = 2.0 ** np.array([2, 1, 0, -1, -2, -3, -4, -5, -7, -10, -14])
#: Earlier steps that shape the next direction.
MEMORY = 10

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def hinge_loss(rows: DataFrame, mean: np.ndarray, scale: np.ndarray) -> Loss:
    """The mean hinge loss over ``rows`` (y, x) and its gradient, for many weight vectors at once.

    The last weight is the intercept.  Inputs are centred on ``mean`` and multiplied by ``scale``.  A
    task returns sums only, as many numbers as there are weights.
    """
    def loss(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = np.zeros((len(weights), weights.shape[1] + 1)), 0
            for batch in batches:
                if batch.num_rows:
                    y = batch.column("y").to_numpy()
                    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
                    signed = np.column_stack([(x - mean) * scale, np.ones(len(y))]) * y[:, None]
                    margin = signed @ weights.T
                    short = (margin < 1).astype(float)
                    total += np.column_stack([((1 - margin) * short).sum(0), -short.T @ signed])
                    seen += len(y)
            yield pa.RecordBatch.from_pydict({"n": [seen], "sums": [total.ravel()]})

        parts = rows.mapInArrow(sums, "n bigint, sums array<double>").collect()
        total = np.sum([p["sums"] for p in parts], axis=0).reshape(len(weights), -1) / sum(p["n"] for p in parts)
        return total[:, 0], total[:, 1:]

    return loss


def _direction(slope: np.ndarray, past: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill, bent by the curvature that earlier steps met (limited-memory BFGS)."""
    down, shares = -slope, []
    for moved, bent in reversed(past):
        shares.append((moved @ down) / (moved @ bent))
        down = down - shares[-1] * bent
    if past:
        moved, bent = past[-1]
        down = down * (moved @ bent) / (bent @ bent)
    for (moved, bent), share in zip(past, reversed(shares)):
        down = down + (share - (bent @ down) / (moved @ bent)) * moved
    return down


def svm_paths(train: DataFrame, label: str, inputs: str, subsets: Mapping[str, Sequence[int]], steps: int,
              reg: float, tolerance: float = 1e-7) -> dict[str, list[tuple[np.ndarray, float]]]:
    """For each subset of the ``inputs`` array (positions), the coefficients and intercept after 0, 1, ... steps.

    Minimises the mean hinge loss plus ``reg`` / 2 times the squared weights of the standardised
    inputs; the intercept is free, and an input that never varies gets no weight.  A path ends early
    where no step lowers the loss by more than ``tolerance`` of it; the last model then stands for all later
    steps.  Training rows should be cached; null labels are left out.  Without rows every path is one zero model.
    """
    rows = train.where(F.col(label).isNotNull()).select((2.0 * F.col(label) - 1.0).alias("y"), F.col(inputs).alias("x"))
    if rows.isEmpty():
        return {name: [(np.zeros(1 + max(held, default=0)), 0.0)] for name, held in subsets.items()}
    seen = rows.select(Summarizer.metrics("mean", "std").summary(array_to_vector("x")).alias("s")).select(
        vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("std")).first()
    mean, std = np.array(seen["mean"]), np.array(seen["std"])
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    hinge, free = hinge_loss(rows, mean, scale), np.append(np.zeros(len(mean)), 1.0)
    masks = {name: np.append(np.isin(np.arange(len(mean)), held), True) for name, held in subsets.items()}

    def loss(weights: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value, slope = hinge(weights)
        held = weights * (1 - free)
        return value + reg / 2 * (held**2).sum(-1), (slope + reg * held) * mask

    names = list(subsets)
    mask = np.array([masks[name] for name in names], float)
    at = np.zeros_like(mask)
    value, slope = loss(at, mask)
    paths, past = {name: [w.copy()] for name, w in zip(names, at)}, {name: deque(maxlen=MEMORY) for name in names}
    moving = list(range(len(names)))
    for _ in range(steps):
        if not moving:
            break
        down = {i: _direction(slope[i], past[names[i]]) for i in moving}
        first = {i: 1.0 if past[names[i]] else 1.0 / max(np.linalg.norm(slope[i]), 1e-12) for i in moving}
        tried = np.array([at[i] + first[i] * length * down[i] for i in moving for length in LENGTHS])
        values, slopes = loss(tried, np.repeat(mask[moving], len(LENGTHS), axis=0))
        for k, i in enumerate(list(moving)):
            here = slice(k * len(LENGTHS), (k + 1) * len(LENGTHS))
            gain = slope[i] @ down[i]
            low = values[here] <= value[i] + 1e-4 * first[i] * LENGTHS * gain
            flat = slopes[here] @ down[i] >= 0.9 * gain
            good = np.flatnonzero(low & flat) if (low & flat).any() else np.flatnonzero(low)
            if not len(good):
                moving.remove(i)
                continue
            best = k * len(LENGTHS) + good[np.argmin(values[here][good])]
            moved, bent = tried[best] - at[i], slopes[best] - slope[i]
            if moved @ bent > 1e-12:
                past[names[i]].append((moved, bent))
            if value[i] - values[best] <= tolerance * max(value[i], tolerance):
                moving.remove(i)
            at[i], value[i], slope[i] = tried[best], values[best], slopes[best]
            paths[names[i]].append(tried[best])
    return {name: [(w[:-1] * scale, float(w[-1] - (w[:-1] * scale) @ mean)) for w in path]
            for name, path in paths.items()}
