"""Nearest neighbours by inner product: multi-index hashing over learned binary codes.

Vectors are turned by a rotation that makes the signs of their coordinates keep as much of them as
possible (iterative quantization), and the signs are their code.  A block of codes is indexed by each
of its substrings.  If two codes differ in at most r bits, then at least one of m substrings differs
in at most r / m, so probing the index with all values that near finds every code within r.  Those
are ranked by their exact inner product.

The rotation and the radius are learned on a bounded sample: the radius is the smallest that holds
the wanted share of the sample's true neighbours.  In a larger table neighbours are nearer, so the
share there is at least as high.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors from which rotation and radius are learned.
LEARNED_FROM = 6_000
#: Rows of one indexed block, and queries that are held against it at once.
BLOCK, QUERIES = 8_192, 16_384


class Codes:
    """Rotation, radius and substrings of the binary codes."""

    def __init__(self, sample: np.ndarray, k: int, share: float = 0.97, substrings: int = 8):
        size = sample.shape[1]
        self.centre = sample.mean(axis=0)
        x = sample - self.centre
        axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :min(64, size)]
        x = x @ axes
        turn = np.linalg.qr(np.random.default_rng(3).normal(size=(x.shape[1],) * 2))[0]
        for _ in range(30):
            u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
            turn = (u @ v).T
        self.turn = axes @ turn
        self.parts = min(substrings, -(-self.turn.shape[1] // 8))
        code = self.encode(sample)
        asked = sample[:500]
        near = asked @ sample.T
        near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        best = np.argsort(-near, axis=1)[:, :min(k, len(sample) - 1)]
        apart = np.bitwise_count(code[:len(asked), None] ^ code[best]).sum(axis=2)
        self.radius = int(np.quantile(apart, share)) if apart.size else 64

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One byte for each substring."""
        return np.packbits((vectors - self.centre) @ self.turn > 0, axis=1)


class CodeIndex:
    """For each substring and each of its values, the rows of a block that come near it, as bits."""

    def __init__(self, code: np.ndarray, radius: int):
        self._columns, self._radius = np.ascontiguousarray(code.T), radius
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values) <= radius // code.shape[1]
        self._rows = [np.packbits(near[:, column], axis=1) for column in code.T]

    def within(self, query: np.ndarray) -> np.ndarray:
        """All rows whose code differs from the query's in at most ``radius`` bits."""
        met = self._rows[0][query[0]].copy()
        for rows, value in zip(self._rows[1:], query[1:]):
            met |= rows[value]
        rows = np.flatnonzero(np.unpackbits(met, count=self._columns.shape[1]))
        apart = np.bitwise_count(self._columns ^ query[:, None]).sum(axis=0, dtype=np.uint8)
        return rows[apart[rows] <= self._radius]


def may_lead(x: np.ndarray, vector: np.ndarray, k: int, largest: float) -> np.ndarray:
    """Rows of ``x`` that can be among the ``k`` with the largest inner product with ``vector``.

    A matrix product is fast, but it rounds otherwise than a sum for each row.  So rows stay that
    come as near to the k-th as rounding can matter, and those without a comparable product.
    No number in ``x`` is larger than ``largest``, whatever its sign.
    """
    rough = x @ vector
    rounding = 4 * np.finfo(float).eps * len(vector) * largest * np.abs(vector).sum() + np.finfo(float).tiny
    return np.flatnonzero(~(rough < np.partition(rough, -k)[-k] - rounding))


def usable(column: str = "embedding") -> Column:
    """Whether a vector can be compared: not null, not zero, and finite throughout."""
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.col(column).isNotNull() & F.forall(column, number) & F.exists(column, lambda v: v != 0)


def _once(frame: pd.DataFrame) -> pd.DataFrame:
    """One row for each vec_id; of different vectors under one id, the first by their bytes."""
    if not frame["vec_id"].duplicated().any():
        return frame
    order = sorted(range(len(frame)), key=lambda i: frame["embedding"].iloc[i].tobytes())
    return frame.iloc[order].drop_duplicates("vec_id")


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product with each row
    of ``vectors`` (vec_id, embedding) for which ``queries`` holds, itself left out.

    Ranks start at 1; equal scores go by the smaller vec_id.  Vectors that are null or zero, or hold a
    null or a number that is not finite, take no part, as query or as neighbour.  Vectors are compared
    with those of their own length, and repeated rows of one vec_id count once.  A query with fewer than ``k`` codes within the radius in a block sees all of the
    block.  With fewer than ``k`` other rows all are returned, and none for an empty table.
    """
    good = vectors.where(usable() & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asked"))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().collect()
    found = [_nearest(good.where(F.size("embedding") == s["size"]), s["size"], s["count"], k) for s in sizes]
    return reduce(DataFrame.unionByName, found or [_nearest(good, 0, 0, k)])


def _nearest(good: DataFrame, size: int, rows: int, k: int) -> DataFrame:
    """``nearest`` among vectors of one length."""
    sample = np.array([r[0] for r in good.orderBy(F.xxhash64("vec_id")).select("embedding")
                       .limit(LEARNED_FROM).collect()], float).reshape(-1, max(1, size))
    codes = Codes(sample, k) if len(sample) > 1 else None
    held = good.sparkSession.sparkContext.broadcast(codes)
    blocks, groups = -(-rows // BLOCK) or 1, -(-good.where("asked").count() // QUERIES) or 1

    def dealt(frame: DataFrame, own: str, count: int, other: str, times: int) -> DataFrame:
        """Rows in ``count`` blocks by a hash of their id, once for each block of the other side."""
        return frame.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(times - 1).cast("bigint"))).alias(other))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out, asked, block = [], _once(asked), _once(block)
        if len(asked) and len(block):
            ids, x = block["vec_id"].to_numpy(), np.vstack(block["embedding"])
            q, largest = np.vstack(asked["embedding"]), np.abs(x).max()
            index = CodeIndex(held.value.encode(x), held.value.radius)
            for name, vector, code in zip(asked["vec_id"].to_numpy(), q, held.value.encode(q)):
                near = index.within(code)
                near = near[ids[near] != name]
                if len(near) < k:
                    near = np.flatnonzero(ids != name)
                if len(near) > k:
                    near = near[may_lead(x.take(near, axis=0), vector, k, largest)]
                # summed row by row, so that equal vectors get equal scores
                score = (x[near] * vector).sum(axis=1)
                if len(near) > k:
                    stays = score >= np.partition(score, -k)[-k]
                    near, score = near[stays], score[stays]
                best = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(best), name), ids[near[best]], score[best]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    if codes is None:
        return good.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score").limit(0)
    found = (dealt(good.where("asked"), "queries", groups, "block", blocks).groupBy("block", "queries")
             .cogroup(dealt(good, "block", blocks, "queries", groups).groupBy("block", "queries"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
