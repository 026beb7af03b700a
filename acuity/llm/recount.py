"""Token counts that follow edits without encoding the document again.

A document is cut into leaves of whole pieces (see ``bytepair``), each with its characters and
tokens, and a segment tree holds their sums.  An edit finds its leaves by descent, encodes those it
touches together with a neighbour wherever the cut between them may no longer hold, and updates the
sums above.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from acuity.llm.bytepair import WHITE, BytePairs, byte_pairs, vocabulary_json

#: Characters of a leaf, to the next cut.
LEAF = 128
_CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
TREE = "struct<chars: array<int>, tokens: array<int>>"


class CountTree:
    """Segment tree over a text's leaves; node 1 is the root and node i has 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.width = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, pairs: BytePairs) -> CountTree:
        chars, tokens, start = [], [], 0
        while start < len(text):
            cut = _CUT.search(text, start + LEAF)
            end = cut.start() if cut else len(text)
            chars.append(end - start)
            tokens.append(len(pairs.encode(text[start:end])) // 4)
            start = end
        width = 1 << max(0, len(chars) - 1).bit_length()
        tree = cls([0] * width + chars + [0] * (width - len(chars)),
                   [0] * width + tokens + [0] * (width - len(chars)))
        for node in range(width - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, put: str, pairs: BytePairs) -> tuple[str, int]:
        """Replaces text[start:end]; the new text and how many characters were encoded for it."""
        # a cut holds if the characters on both of its sides are untouched
        first, low = self._leaf(max(0, start - 1))
        last, high = self._leaf(min(max(end, start), max(0, len(text) - 1)))
        high += self.chars[last]
        part = text[low:start] + put + text[end:high]
        for node in range(first, last + 1):
            self.chars[node] = len(part) if node == first else 0
            self.tokens[node] = len(pairs.encode(part)) // 4 if node == first else 0
        left, right = first // 2, last // 2
        while left:
            for node in range(left, right + 1):
                self._sum(node)
            left, right = left // 2, right // 2
        return text[:start] + put + text[end:], len(part)


def with_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the count tree of each text in column ``tree`` (a column of that name is
    replaced).  Null texts count as empty."""
    vocabulary = vocabulary or vocabulary_json()

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [CountTree.of(t or "", byte_pairs(vocabulary)) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("tree", build("text"))


def _after_edits(text: str | None, tree: CountTree, edits, pairs: BytePairs) -> tuple[int, int, int, int]:
    text, encoded, before = text or "", 0, tree.tokens[1]
    for change in edits if edits is not None else ():
        start = min(max(0, change["start"]), len(text))
        end = min(max(start, change["end"]), len(text))
        text, n = tree.edit(text, start, end, change["put"] or "", pairs)
        encoded += n
    return before, tree.tokens[1], len(text), encoded


def recounted(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, tokens_before, n_tokens, n_chars, encoded_chars) after each document's edits.

    ``docs`` has doc_id, text and ``edits``, an array<struct<start, end, put>> applied in order, each
    to the text that the last one left.  Its column ``tree`` from :func:`with_trees` is used if it is
    there; else the trees are built first.  Positions beyond the text mean its end, an end before the
    start inserts, and a null array or a null ``put`` changes or adds nothing.
    """
    vocabulary = vocabulary or vocabulary_json()
    columns = ["tokens_before", "n_tokens", "n_chars", "encoded_chars"]
    result = ", ".join(f"{c} bigint" for c in columns)

    @F.pandas_udf(result)
    def follow(texts: pd.Series, edits: pd.Series, trees: pd.DataFrame) -> pd.DataFrame:
        pairs = byte_pairs(vocabulary)
        held = (CountTree(list(c), list(t)) for c, t in zip(trees["chars"], trees["tokens"]))
        return pd.DataFrame([_after_edits(*row, pairs) for row in zip(texts, held, edits)], columns=columns)

    @F.pandas_udf(result)
    def build_and_follow(texts: pd.Series, edits: pd.Series) -> pd.DataFrame:
        pairs = byte_pairs(vocabulary)
        built = (CountTree.of(t or "", pairs) for t in texts)
        return pd.DataFrame([_after_edits(*row, pairs) for row in zip(texts, built, edits)], columns=columns)

    counts = follow("text", "edits", "tree") if "tree" in docs.columns else build_and_follow("text", "edits")
    return docs.select("doc_id", counts.alias("r")).select("doc_id", "r.*")
