"""Best-fit packing of tokenized documents into sequences of a fixed length.

The plan is made on the histogram of piece lengths, which has at most as many entries as a sequence
has tokens: best-fit decreasing places whole runs of equal lengths at once.  The pieces then take
the planned places by their rank within their length, so the documents themselves never meet.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from acuity.llm.bytepair import byte_pairs, vocabulary_json
from acuity.llm.words import slices
from acuity.session import shared_folder


def plan(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for every piece: runs (length, rank, count, sequence, offset).

    The pieces of ``length`` with ranks from ``rank`` on, ``count`` in all, go to as many sequences
    from ``sequence`` on, at ``offset``.  Best-fit decreasing: the longest pieces come first, each
    into the fullest sequence that still has room.
    """
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> runs (sequence, count)
    runs, used = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = min((r for r, held in open_.items() if r >= length and held), default=None)
            if room is None:
                fits = capacity // length
                room, some = capacity, -(-left // fits)
                first, used = used, used + some
            else:
                first, some = open_[room].pop()
            each = min(room // length, left)
            take = min(some, left // each)
            for i in range(each):
                runs.append((length, rank, take, first, capacity - room + i * length))
                rank += take
            left -= take * each
            open_[room - each * length].append((first, take))
            if some > take:
                open_[room].append((first + take, some - take))
    return pd.DataFrame(runs, columns=["length", "rank", "count", "sequence", "offset"], dtype="int64")


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids, part, rank): each document's ids with the end id, whole if
    they fit, else cut so that all pieces but the first are full.  ``rank`` numbers the pieces of one
    length within the partition ``part``, so store the rows before anything relies on it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, end = byte_pairs(vocabulary), np.array([end_id], "<u4").tobytes()
        part, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            names, texts = batch.column("doc_id"), [t or "" for t in batch.column("text").to_pylist()]
            for some in slices(texts):
                found = [pairs.encode(text) + end for text in texts[some]]
                sizes = np.array([len(ids) // 4 for ids in found])
                counts = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(found)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = (sizes - (counts - 1) * capacity)[owner]
                length = np.where(piece == 0, first, capacity)
                order, new = np.argsort(length, kind="stable"), np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) + (met - (np.cumsum(new) - new))[length[order]]
                met += new
                ids = pa.Array.from_buffers(pa.binary(), len(length), [
                    None, pa.py_buffer(np.cumsum([0, *(4 * length)]).astype("int32")), pa.py_buffer(b"".join(found))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": names.take(pa.array(owner + some.start)), "piece": piece.astype("int32"),
                    "start": np.where(piece == 0, 0, first + (piece - 1) * capacity), "length": length,
                    "ids": ids, "part": np.full(len(length), part, "int32"), "rank": rank})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, part int, rank bigint")


def packed(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): one row for each piece.

    Every document's ids, closed by id 0, lie in sequences of at most ``capacity`` ids without gaps:
    a sequence is the ``ids`` of its pieces, joined in the order of ``offset``.  ``ids`` are
    little-endian unsigned 32-bit numbers, as ``numpy.frombuffer(ids, "<u4")`` reads them.  The
    pieces are first written to a new folder that all executors share, numbered by length within
    each partition.  A small table of how many come before each partition makes these numbers
    ranks among all pieces; Spark sends it to the executors while it is below the session's
    broadcast threshold, so the ids are read in place, and joins by shuffle beyond.
    Null and empty texts are one piece of one id.  Repeated rows and null ids are packed like
    others.  An empty table gives no rows.
    """
    spark, stored = docs.sparkSession, f"{shared_folder(docs.sparkSession)}/pieces-{uuid.uuid4().hex}"
    pieces(docs, vocabulary or vocabulary_json(), capacity).write.parquet(f"{stored}/ids")
    cut = spark.read.parquet(f"{stored}/ids")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (cut.groupBy("part", "length").count()
     .withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
     .write.parquet(f"{stored}/counts"))
    counts = spark.read.parquet(f"{stored}/counts")
    slots = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()},
                 capacity)
    key = slots["length"].to_numpy() << 44 | slots["rank"].to_numpy()
    order = np.argsort(key)
    key, first = key[order], slots["rank"].to_numpy()[order]
    sequence, offset = slots["sequence"].to_numpy()[order], slots["offset"].to_numpy()[order]

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, length.to_numpy() << 44 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at],
                             "offset": offset[at]})

    return (cut.join(counts.drop("count"), ["part", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "ids", "place.*"))
