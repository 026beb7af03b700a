"""Tokens of two tokenizers, matched where they cover the same bytes.

Every text is encoded by a byte-level BPE (A) and by a sentencepiece model (B).  All tokens of both
are sorted by their first byte, and a running maximum of their ends shows where a group is complete:
where the next token starts at or beyond it.  Inside a group each token is linked to every token of
the other side that shares a byte with it.

The links of a text are kept as one byte each, in the order of the text: 1 where a new A token
begins, 2 where a new B token does, 3 where both do, which is where a group begins.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from acuity.llm.bytepair import byte_pairs, vocabulary_json
from acuity.llm.words import slices
from acuity.session import shared_folder

#: Characters of the texts whose links are counted together before they are shuffled.
COUNTED_AT_ONCE = 1_000_000
#: A worker remembers so many words at once, of at most so many characters.
REMEMBERED, LONGEST = 300_000, 100

_WORDS = re.compile(" +[^ ]*")


def piece_model(path: str | None = None) -> bytes:
    """The sentencepiece file's content, to send to the executors; by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Pieces(dict):
    """Ids of words under a sentencepiece model, as little-endian unsigned 32-bit bytes, and None for a
    word whose pieces spell something else.  No piece of the model goes on after a space that follows
    a letter, so a text has the pieces of its words."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self._model = SentencePieceProcessor(model_proto=model)
        self._space = self._model.piece_to_id("▁")
        self._bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i in range(self._model.get_piece_size()) for piece in [self._model.id_to_piece(i)]]
        self.sizes = np.array([len(b) for b in self._bytes])

    def __missing__(self, word: str) -> bytes | None:
        """``word`` without the one space before it, which the model adds."""
        ids = self._model.encode(word) if word else [self._space]
        spelt = b"".join([self._bytes[i] for i in ids]) == b" " + word.encode()
        found = array("I", ids).tobytes() if spelt else None
        if len(word) <= LONGEST:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes | None:
        """Ids of a text, or None if its pieces don't spell it."""
        if len(self) > REMEMBERED:
            self.clear()
        words = text.split(" ")
        if "" in words:
            words = [word[1:] for word in _WORDS.findall(" " + text)]
        try:
            return b"".join([self[word] for word in words])
        except TypeError:
            return None


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: str, model: bytes):
    """The worker's own tokenizers and the bytes of each A id, kept between tasks."""
    letters = json.loads(vocabulary)["model"]["vocab"]
    sizes = np.zeros(max(letters.values()) + 1, "int64")
    sizes[list(letters.values())] = [len(token) for token in letters]
    return byte_pairs(vocabulary, REMEMBERED), sizes, Pieces(model)


def link_steps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links' bytes and first text bytes, for tokens that cover the same text without gaps."""
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    side = np.repeat([1, 2], [len(a_sizes), len(b_sizes)])
    order = np.lexsort((side, starts))
    starts, reach, side = starts[order], np.maximum.accumulate(ends[order]), side[order]
    first = np.flatnonzero(np.diff(starts, prepend=-1))
    begins = np.concatenate([[True], starts[1:] >= reach[:-1]])[first] if len(first) else first.astype(bool)
    return np.where(begins, 3, side[first]).astype("uint8"), starts[first]


def linked(a_ids: np.ndarray, b_ids: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The id pair of every link: the A id above bit 32, the B id below it."""
    a, b = a_ids[np.cumsum(steps & 1) - 1], b_ids[np.cumsum(steps >> 1) - 1]
    return a.astype("int64") << 32 | b


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(cuts.astype("int32"), pa.array(values))


def _width(pairs: int) -> str:
    """The number type that tells so many id pairs apart."""
    return "<u2" if pairs <= 1 << 16 else "<u4"


@dataclass
class Tokens:
    """The tokens of a block of texts, one text after the other, and where each text's begin and end."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    links: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    link_cuts: np.ndarray


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    ends = pa.py_buffer((cuts * values.dtype.itemsize).astype("int32"))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, ends, pa.py_buffer(values)])


def whole(tokens: Tokens) -> dict[str, pa.Array]:
    """The ids of each text and its links."""
    return {"a_ids": _lists(tokens.a_ids, tokens.a_cuts), "b_ids": _lists(tokens.b_ids, tokens.b_cuts),
            "links": _binary(tokens.links, tokens.link_cuts)}


def alignments(docs: DataFrame, vocabulary: str, model: bytes, describe: Callable[[Tokens], dict], columns: str
               ) -> DataFrame:
    """(doc_id, *columns, block, spots, pairs, counts): what ``describe`` says of every text, and its links.

    Texts of some million characters make a block.  Its first row holds the block's distinct id
    pairs, the most frequent first, and ``spots`` says where each link's pair stands among them.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_tokens, a_sizes, b_tokens = _tokenizers(vocabulary, model)
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in slices(texts, COUNTED_AT_ONCE):
                b_found = [b_tokens.encode(t) or b"" if t else b"" for t in texts[part]]
                a_found = [a_tokens.encode(" " + t) if b else b"" for t, b in zip(texts[part], b_found)]
                a, b = (np.frombuffer(b"".join(ids), "<i4") for ids in (a_found, b_found))
                n_a, n_b = ([len(ids) // 4 for ids in found] for found in (a_found, b_found))
                covered = np.concatenate([[0], np.cumsum(a_sizes[a])])[np.cumsum([0, *n_a])]
                steps, starts = link_steps(a_sizes[a], b_tokens.sizes[b])
                links = linked(a, b, steps)
                pairs, counts = np.unique(links, return_counts=True)
                order = np.argsort(-counts)
                place = np.empty(len(pairs), _width(len(pairs)))
                place[order] = np.arange(len(pairs))
                spots = place[np.searchsorted(pairs, links)]
                once = np.minimum(np.arange(len(n_a) + 1), 1) * len(pairs)
                tokens = Tokens(a, b, steps, np.cumsum([0, *n_a]), np.cumsum([0, *n_b]),
                                np.searchsorted(starts, covered))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[part], **describe(tokens), "block": np.full(len(n_a), block),
                    "spots": _binary(spots, tokens.link_cuts),
                    "pairs": _lists(pairs[order], once), "counts": _lists(counts[order], once)})
                block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, {columns}, block bigint, spots binary, pairs array<bigint>, counts array<bigint>")


def aligned(docs: DataFrame, describe: Callable[[Tokens], dict] = whole,
            columns: str = "a_ids array<int>, b_ids array<int>, links binary",
            vocabulary: str | None = None, model: bytes | None = None) -> DataFrame:
    """(doc_id, a_ids, b_ids, links, best, count_sum): one row for each document.

    A link counts as often as its id pair is linked in all documents: ``count_sum`` adds that up over
    the document's links, and ``best`` is the number of links whose pair is the most frequent one of
    its B id, ties included.  ``describe`` may say something else of each document in place of a_ids,
    b_ids and links, under the names and types of ``columns``; the ids then need not be shuffled.

    A null or empty text, and one that B can't spell, has no tokens.  Repeated rows and null ids are
    aligned like others, and all of them count.  An empty table gives no rows.

    The documents' links are first written to a folder that all executors share.  The counts then go
    back to each block of documents, so an id pair is shuffled once for a block and not once for a link.
    """
    spark = docs.sparkSession
    found = alignments(docs, vocabulary or vocabulary_json(), model or piece_model(), describe, columns)
    path = f"{shared_folder(spark)}/alignments-{uuid.uuid4().hex}"
    found.write.parquet(path)
    stored, texts = (spark.read.schema(found.schema).parquet(path) for _ in range(2))
    held = (stored.where(F.size("pairs") > 0)
            .select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
            .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n")))
    counts = held.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(2**32 - 1))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    back = held.select("block", "place", "pair").join(counts, "pair").select("block", "place", "n", "best")

    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        spots, order = texts["spots"].to_pylist(), np.argsort(known["place"].to_numpy())
        at = np.frombuffer(b"".join(spots), width := _width(len(order)))
        ends = np.cumsum([0, *map(len, spots)]) // np.dtype(width).itemsize
        for name, source in (("best", "best"), ("count_sum", "n")):
            value = known[source].to_numpy()[order].astype("int64")
            total = np.diff(np.concatenate([[0], np.cumsum(value[at])])[ends])
            texts = texts.append_column(name, pa.array(total))
        return texts.drop_columns(["block", "spots"])

    texts = texts.drop("pairs", "counts")
    schema = StructType([f for f in texts.schema if f.name not in ("block", "spots")])
    return (texts.groupBy("block").cogroup(back.groupBy("block"))
            .applyInArrow(weigh, schema.add("best", "long").add("count_sum", "long")))


@lru_cache(maxsize=1)
def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of the numbers below ``size`` with room for one more character, and how many."""
    written = np.arange(size).astype(f"S{len(str(size - 1)) + 1}")
    return written.view("uint8").reshape(size, -1).copy(), np.char.str_len(written)


def written_groups(a_ids: np.ndarray, b_ids: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as the characters of ``a1,a2|b1;a3|b2,b3;``, and the character after each token."""
    group = np.cumsum(links == 3)
    key = np.concatenate([group[links & 1 == 1] * 2, group[links >> 1 == 1] * 2 + 1])
    order = np.argsort(key, kind="stable")
    ids, key = np.concatenate([a_ids, b_ids])[order], key[order]
    more = np.diff(key, append=key[-1:] + 1) == 0
    digits, widths = _digits(1 << 16 if not len(ids) else max(1 << 16, int(ids.max()) + 1))
    text, width = digits[ids], widths[ids]
    text[np.arange(len(ids)), width] = np.where(more, ord(","), np.where(key % 2 == 0, ord("|"), ord(";")))
    return text[np.arange(text.shape[1]) <= width[:, None]], np.cumsum(width + 1)


#: What ``digests`` says of a text.
DIGEST_COLUMNS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def digests(tokens: Tokens) -> dict[str, pa.Array]:
    """Numbers of tokens, groups and links, and SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``
    ('' without any)."""
    text, ends = written_groups(tokens.a_ids, tokens.b_ids, tokens.links)
    cuts, written = np.concatenate([[0], ends])[tokens.a_cuts + tokens.b_cuts], text.tobytes()
    groups = np.concatenate([[0], np.cumsum(tokens.links == 3)])[tokens.link_cuts]
    sha = [hashlib.sha256(written[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]
    return {"n_a": pa.array(np.diff(tokens.a_cuts)), "n_b": pa.array(np.diff(tokens.b_cuts)),
            "n_groups": pa.array(np.diff(groups)), "n_links": pa.array(np.diff(tokens.link_cuts)),
            "groups_sha256": pa.array(sha, pa.string())}
