"""Token ids stored as a grammar: frequent pairs become symbols of their own (Re-Pair).

Documents in ascending doc_id order are cut into blocks of about ``BLOCK`` ids, and each block has a
grammar of its own.  A block keeps its rules, the length each rule expands to, where every document
ends and how many ids it has, so one document is decoded without its neighbours.

Layout, all little-endian: six unsigned 32-bit numbers (first rule symbol, rules, documents,
symbols, bytes of a symbol, bytes of an expansion length); each document's end among the symbols;
each document's number of ids; the rules' expansion lengths; the rules' left and right symbols; the
symbols.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from acuity.llm.bytepair import byte_pairs, vocabulary_json
from acuity.session import shared_folder

#: Ids in a block, to the end of the document that reaches it.
BLOCK = 1_000_000
#: Pairs replaced in one pass, and the fewest times that they occur.
PAIRS, LEAST = 4096, 16
#: Passes end when one shortens the block by less than this share.
SHORTENS = 0.004
_BUCKETS = 18
#: Words that a worker remembers while it encodes; a block needs little memory beside them.
REMEMBERED = 1_200_000


def compress(documents: list[np.ndarray]) -> bytes:
    """One block of documents as a grammar.

    Symbols stay within 16 bits where the ids do: a wider one would cost more than a rare pair saves.
    """
    counts = np.array([len(d) for d in documents], "<u4")
    symbols = np.concatenate([np.empty(0, "<u4"), *documents]).astype(np.uint32)
    last = np.zeros(len(symbols), bool)  # no pair reaches over a document's end
    last[np.cumsum(counts[counts > 0], dtype=np.int64) - 1] = True
    first = int(symbols.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    size = first
    limit = 65536 if size < 65536 else 2**32
    while pairs_now := min(PAIRS, limit - size):
        left, right = symbols[:-1], symbols[1:]
        bucket = left * np.uint32(2654435761)
        bucket += right * np.uint32(2246822519)
        bucket >>= np.uint32(32 - _BUCKETS)
        bucket = bucket.astype(np.intp)  # the type that counting and looking up would convert to each time
        seen = np.bincount(bucket, minlength=1 << _BUCKETS)
        top = np.argpartition(seen, -pairs_now)[-pairs_now:]
        top = top[seen[top] >= LEAST]
        rank = np.full(1 << _BUCKETS, -1, np.int32)
        rank[top] = np.arange(len(top))
        at = np.flatnonzero(rank.take(bucket) >= 0)
        at = at[~last[at]]
        if not len(at):
            break
        # a bucket stands for the pair met last in it; other pairs that share it wait
        number = rank[bucket[at]]
        chosen = np.zeros(len(top), np.int64)
        chosen[number] = at
        same = (left[at] == left[chosen[number]]) & (right[at] == right[chosen[number]])
        at, number = at[same], number[same]
        # of overlapping pairs, every second one from the left is replaced
        opens = np.concatenate([[True], np.diff(at) > 1])
        index = np.arange(len(at))
        odd = (index - np.maximum.accumulate(np.where(opens, index, 0))) % 2 == 1
        at, number = at[~odd], number[~odd]
        rules.append(np.stack([left[chosen], right[chosen]], axis=1))
        symbols[at] = size + number
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last, size = symbols[stays], last[stays], size + len(top)
        if len(at) < SHORTENS * len(symbols):
            break
    pairs = np.concatenate([np.empty((0, 2), np.uint32), *rules])
    lengths = np.ones(size, "<u4")
    for i, (a, b) in enumerate(pairs.tolist()):
        lengths[first + i] = lengths[a] + lengths[b]
    ends = np.zeros(len(documents), "<u4")
    ends[counts > 0] = np.flatnonzero(last) + 1
    ends = np.maximum.accumulate(ends) if len(ends) else ends
    kind = "<u2" if size <= 65536 else "<u4"
    spans = lengths[first:].astype(np.min_scalar_type(int(lengths.max())).newbyteorder("<"))
    head = np.array([first, len(pairs), len(documents), len(symbols), int(kind[-1]), spans.itemsize], "<u4")
    return b"".join(x.tobytes() for x in (head, ends, counts, spans, pairs.astype(kind), symbols.astype(kind)))


class Block:
    """Reads a compressed block; ``block[i]`` decodes document i alone."""

    def __init__(self, data: bytes):
        first, rules, documents, symbols, width, span = np.frombuffer(data, "<u4", 6).tolist()
        self._ends, self.counts = np.frombuffer(data, "<u4", 2 * documents, 24).reshape(2, -1)
        at = 24 + 8 * documents
        lengths = np.frombuffer(data, f"<u{span}", rules, at)
        pairs, self._symbols = np.split(
            np.frombuffer(data, f"<u{width}", 2 * rules + symbols, at + span * rules), [2 * rules])
        self._lengths = np.concatenate([np.ones(first, np.int64), lengths])
        self._at = np.cumsum(self._lengths) - self._lengths
        self._ids = np.arange(self._lengths.sum(), dtype="<u4")  # every symbol's expansion in turn
        for i, (a, b) in enumerate(pairs.reshape(-1, 2).tolist(), first):
            at, middle = self._at[i], self._at[i] + self._lengths[a]
            self._ids[at:middle] = self._ids[self._at[a]:self._at[a] + self._lengths[a]]
            self._ids[middle:at + self._lengths[i]] = self._ids[self._at[b]:self._at[b] + self._lengths[b]]

    def __len__(self) -> int:
        return len(self.counts)

    def __getitem__(self, i: int) -> np.ndarray:
        symbols = self._symbols[self._ends[i - 1] if i else 0:self._ends[i]]
        lengths = self._lengths[symbols]
        shift = self._at[symbols] - (np.cumsum(lengths) - lengths)
        return self._ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def write_blocks(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0) -> None:
    """Writes the ids of all texts, each closed by ``end_id``, as Parquet rows
    (part, block, doc_ids, n_ids, data) in ascending doc_id order, nulls first."""
    vocabulary = vocabulary or vocabulary_json()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, end = byte_pairs(vocabulary, REMEMBERED), np.array([end_id], "<u4").tobytes()
        part, number, held, ids, names = TaskContext.get().partitionId(), 0, 0, [], []

        def row() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "block": [number], "doc_ids": [names],
                                 "n_ids": [held], "data": [compress(ids)]})

        for batch in batches:
            for name, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None),
                                  batch["text"]):
                ids.append(np.frombuffer(pairs.encode(text or "") + end, "<u4"))
                names.append(None if name is None else int(name))
                held += len(ids[-1])
                if held >= BLOCK:
                    yield row()
                    number, held, ids, names = number + 1, 0, [], []
        if ids:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, "part int, block int, doc_ids array<bigint>, n_ids bigint, data binary")
     .write.parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, decoded from its block.
    ``start`` counts the ids of all documents before it."""
    stored = spark.read.parquet(path)

    @F.pandas_udf("array<struct<doc_id: bigint, within: bigint, n_tokens: bigint, ids_crc32: bigint>>")
    def decode(names: pd.Series, data: pd.Series) -> pd.Series:
        out = []
        for ids, block in zip(names, map(Block, data)):
            counts = block.counts.astype(np.int64)
            out.append([{"doc_id": None if pd.isna(n) else int(n), "within": w, "n_tokens": c,
                         "ids_crc32": zlib.crc32(block[i].tobytes())}
                        for i, (n, w, c) in enumerate(zip(ids, (np.cumsum(counts) - counts).tolist(),
                                                          counts.tolist()))])
        return pd.Series(out)

    earlier = (Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    starts = stored.select("part", "block", F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("block_start"))
    return (stored.select("part", "block", F.explode(decode("doc_ids", "data")).alias("d"))
            .join(starts, ["part", "block"]).join(parts, "part")
            .select("d.doc_id", (F.col("part_start") + F.col("block_start") + F.col("d.within")).alias("start"),
                    "d.n_tokens", "d.ids_crc32"))


def stored_ids(docs: DataFrame, folder: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """Writes ``docs`` to a new folder below ``folder``, by default the one that the cluster's
    executors share, and reads it back with :func:`read_blocks`.

    Null and empty texts are one id.  Repeated rows are stored like others.  An empty table gives no
    rows.
    """
    folder = folder or shared_folder(docs.sparkSession)
    path = f"{folder.rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    write_blocks(docs, path, vocabulary)
    return read_blocks(docs.sparkSession, path)
