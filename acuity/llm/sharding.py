"""A uniform shuffle of documents into shards of exact sizes.

Every arrangement of the documents is equally likely, though no task sees more than a part of them:

    1. the documents are stored once, with the partition they stand in and their place there
    2. a random matrix says how many rows each partition sends to each block of each shard; its rows
       add up to what the partitions hold and its columns to what the blocks hold, and it is drawn
       as a uniform shuffle would have filled it (a multivariate hypergeometric law)
    3. every partition permutes its rows and deals them out by its row of the matrix
    4. the blocks are exchanged, and each permutes what has arrived

A task draws only its own row of the matrix, by halving the partitions down to its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from acuity.session import shared_folder

#: Rows in one block of a shard, at most; a block is put in order by one task.
ORDERED_AT_ONCE = 50_000
#: monotonically_increasing_id holds the partition above this bit and the row's place below it.
PARTITION_BIT = 33


def drawn(held: np.ndarray, taken: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each kind are among ``taken`` things drawn without replacement, where ``held`` says
    how many of each kind there are.

    Each thing is taken or left by a toss of its own; then as many as were taken too many or too
    few, drawn evenly from that side, change sides.  That is exact for any number of things.
    """
    total = int(held.sum())
    if total == 0:
        return held.copy()
    took = rng.binomial(held, taken / total)
    over = int(took.sum()) - taken
    side = took if over > 0 else held - took
    moved = rng.choice(int(side.sum()), abs(over), replace=False, shuffle=False) if over else np.zeros(0, int)
    change = np.bincount(np.searchsorted(np.cumsum(side), moved, "right"), minlength=len(held))
    return took - change if over > 0 else took + change


def matrix_row(sent: np.ndarray, room: np.ndarray, part: int, seed: int) -> np.ndarray:
    """Row ``part`` of the random matrix whose rows add up to ``sent`` and whose columns to ``room``.
    Rows that different tasks draw with one seed fit together."""
    before, low, high = np.concatenate([[0], np.cumsum(sent)]), 0, len(sent)
    while high - low > 1:
        middle = (low + high) // 2
        left = drawn(room, int(before[middle] - before[low]), np.random.default_rng([seed, low, high]))
        room, low, high = (left, low, middle) if part < middle else (room - left, middle, high)
    return room


def blocks(rows: int, shards: int, at_once: int = ORDERED_AT_ONCE) -> pd.DataFrame:
    """(shard, first, rows): the blocks of all shards.  Shards differ by one row at most."""
    found = []
    for shard in range(shards):
        held = rows // shards + (shard < rows % shards)
        cuts = np.linspace(0, held, max(1, -(-held // at_once)) + 1).astype("int64")
        found.append(pd.DataFrame({"shard": shard, "first": cuts[:-1], "rows": np.diff(cuts)}))
    return pd.concat(found, ignore_index=True)


def sharded(docs: DataFrame, shards: int, seed: int = 17, at_once: int = ORDERED_AT_ONCE) -> DataFrame:
    """All columns of ``docs``, and each row's ``shard`` (from 0) and ``slot`` (its place there,
    without gaps from 0).

    The numbers of rows in two shards differ by one at most.  The same stored rows and seed give the
    same shards.  Only a row's place counts: null ids and texts, repeated rows and very long texts are
    dealt like any other row.  Columns of ``docs`` named ``shard`` or ``slot`` give way to the new
    ones.  An empty table gives no rows; with fewer rows than shards some shards stay empty.
    """
    spark = docs.sparkSession
    path = f"{shared_folder(spark)}/unsharded-{uuid.uuid4().hex}"
    placed = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    parts = sorted((r[0], r[1]) for r in stored.groupBy(F.shiftright("place", PARTITION_BIT)).count().collect())
    names, sent = np.array([p for p, _ in parts], "int64"), np.array([n for _, n in parts], "int64")
    targets = blocks(int(sent.sum()), shards, at_once)
    room = targets["rows"].to_numpy()

    def dealt(part: int) -> np.ndarray:
        """The block that each row of a partition goes to."""
        out = np.repeat(np.arange(len(room)), matrix_row(sent, room, part, seed))
        return np.random.default_rng([seed, part]).permutation(out)

    @F.pandas_udf("struct<shard: int, first: bigint>")
    def block(places: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=2)(dealt)
        for place in places:
            part, index = np.divmod(place.to_numpy(), 1 << PARTITION_BIT)
            at, out = np.searchsorted(names, part), np.empty(len(part), "int64")
            for p in np.unique(at):
                out[at == p] = known(int(p))[index[at == p]]
            yield targets[["shard", "first"]].iloc[out].reset_index(drop=True)

    order = Window.partitionBy("to.shard", "to.first").orderBy(F.xxhash64(F.lit(seed), "place"), "place")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return (stored.withColumn("to", block("place"))
            .withColumn("slot", F.col("to.first") + F.row_number().over(order) - 1)
            .select(*kept, "to.shard", "slot"))
