"""The prefix trie of conversations: which of them begin with the same turns, and what that saves.

A node of depth d stands for a distinct sequence of d first turns.  Conversations are not compared
turn by turn:

    1. each is cut into blocks of a fixed number of turns, and a block has one digest
    2. conversations are grouped by their successive block digests, so a group of copies is one row
       from here on, however large it is
    3. where all that follows a group is one block, that block's turns are nodes as they stand; only
       where sibling blocks differ are they opened, to find the turn at which they part

A sequence is named by the exclusive or of its turns' hashes, each taken together with the turn's
place, so the name of a prefix follows from what stands before the block.

Sums over a subtree need no walk through the trie.  The conversation with a node's smallest id owns
the node, and so all of its own turns below it.  A subtree's distinct turns are then what its members
own, and its leaves the members whose last node is their own and has no child.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from acuity.llm.links import kept

#: Turns in one block.
BLOCK = 4
#: Turn numbers, or blocks, of one conversation that one task puts in order.
ORDERED_AT_ONCE = 1_000
#: Ids of one node that are joined before they are shuffled; a task then hashes the joined texts.
JOINED_AT_ONCE = 10_000

_EARLIER = (Window.unboundedPreceding, -1)


def _before(rows: DataFrame, part: str, totals: dict[str, Column]) -> DataFrame:
    """(conv_id, part, *totals): for each part of a conversation, the totals of the parts before it."""
    earlier = Window.partitionBy("conv_id").orderBy(part).rowsBetween(*_EARLIER)
    merged = {"n": F.sum, "chars": F.sum}
    return rows.groupBy("conv_id", part).agg(*[t.alias(c) for c, t in totals.items()]).select(
        "conv_id", part, *[F.coalesce(merged.get(c, F.bit_xor)(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                           for c in totals])


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, place, h1, h2, chars): the turns in order, from 1, with two hashes each."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.char_length(text).cast("bigint").alias("chars"),
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    rows = rows.withColumn("part", F.floor(F.col("turn") / ORDERED_AT_ONCE))
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "digest")
    before = _before(rows, "part", {"n": F.count(F.lit(1))})
    same = (F.col("r.conv_id") == F.col("b.conv_id")) & F.col("r.part").eqNullSafe(F.col("b.part"))
    rows = (rows.withColumn("place", F.row_number().over(order)).alias("r").join(before.alias("b"), same)
            .select("r.conv_id", (F.col("place") + F.col("n_before")).alias("place"), "digest", "chars"))
    return rows.select("conv_id", "place", F.xxhash64(F.lit(1), "place", "digest").alias("h1"),
                       F.xxhash64(F.lit(2), "digest", "place").alias("h2"), "chars")


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, before, turns, path, chars_before, total, length): one row for each block of a
    conversation, with its turns, the names of the sequences before it and up to its end, the
    characters before it, and the conversation's characters and turns."""
    block = F.floor((F.col("place") - 1) / BLOCK)
    cut = (_numbered(turns).groupBy("conv_id", block.alias("block"))
           .agg(F.array_sort(F.collect_list(F.struct("place", "h1", "h2", "chars"))).alias("turns"),
                F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.sum("chars").alias("chars"))
           .withColumn("part", F.floor(F.col("block") / ORDERED_AT_ONCE)))
    sums = {"h1": F.bit_xor("h1"), "h2": F.bit_xor("h2"), "chars": F.sum("chars")}
    earlier = Window.partitionBy("conv_id", "part").orderBy("block").rowsBetween(*_EARLIER)
    inner = {c: F.coalesce((F.sum if c == "chars" else F.bit_xor)(c).over(earlier), F.lit(0)) for c in sums}
    whole = cut.groupBy("conv_id").agg(F.sum("chars").alias("total"),
                                       F.sum(F.size("turns")).cast("bigint").alias("length"))
    rows = (cut.withColumns({f"{c}_inner": v for c, v in inner.items()})
            .join(_before(cut, "part", sums), ["conv_id", "part"]).join(whole, "conv_id"))
    one, two = (F.col(f"{c}_before").bitwiseXOR(F.col(f"{c}_inner")) for c in ("h1", "h2"))
    return rows.select(
        "conv_id", F.struct(one.alias("h1"), two.alias("h2")).alias("before"), "turns",
        F.struct(one.bitwiseXOR(F.col("h1")).alias("h1"), two.bitwiseXOR(F.col("h2")).alias("h2")).alias("path"),
        (F.col("chars_before") + F.col("chars_inner")).alias("chars_before"), "total", "length")


def _opened(group: DataFrame, measures: list[str]) -> DataFrame:
    """A row for each turn of grouped blocks: its sequence's name, its parent's, its depth, the
    characters of the sequence without and with the turn, and the block's measures."""
    step = lambda at, turn: F.struct(
        F.struct(at["node"]["h1"].bitwiseXOR(turn["h1"]).alias("h1"),
                 at["node"]["h2"].bitwiseXOR(turn["h2"]).alias("h2")).alias("node"),
        at["node"].alias("parent"), turn["place"].alias("depth"),
        (at["chars_before"] + at["chars"]).alias("chars_before"), turn["chars"].alias("chars"))
    start = F.array(F.struct(F.col("before").alias("node"), F.col("before").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
                             F.col("chars_before"), F.lit(0).cast("bigint").alias("chars")))
    path = F.aggregate("turns", start, lambda found, turn: F.concat(found, F.array(step(F.element_at(found, -1), turn))))
    return group.select(F.explode(F.slice(path, 2, BLOCK)).alias("t"), *measures).select("t.*", *measures)


def _nodes(blocks: DataFrame, measures: dict[str, tuple[Column, Column]]) -> DataFrame:
    """(node, parent, depth, chars_before, chars, *measures): one row for each sequence of first turns.
    A measure has an aggregate over conversations and one that merges such aggregates."""
    group = blocks.groupBy("before", "path").agg(
        F.first("turns").alias("turns"), F.first("chars_before").alias("chars_before"),
        *[of.alias(c) for c, (of, _) in measures.items()])
    siblings = group.groupBy("before").agg((F.count(F.lit(1)) > 1).alias("part"))
    group = group.join(siblings, "before")
    shared = ["parent", "depth", "chars_before", "chars"]
    parted = (_opened(group.where("part"), list(measures)).groupBy("node")
              .agg(*[F.first(c).alias(c) for c in shared], *[merge.alias(c) for c, (_, merge) in measures.items()]))
    return parted.unionByName(_opened(group.where("NOT part"), list(measures)))


def _id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending ids of the conversations that end at a node.
    The ids stream through one task's hash, joined to longer texts before; they are never gathered."""
    joined = ends.groupBy("node", F.floor(F.col("conv_id") / JOINED_AT_ONCE).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    rows = joined.repartition("node").sortWithinPartitions("node", "part").select("node.h1", "node.h2", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, found = None, None, []
        for batch in batches:
            for h1, h2, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (h1, h2) != node:
                    found += [(*node, running.hexdigest())] if node else []
                    node, running = (h1, h2), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["h1", "h2", "ends_sha256"])
                found = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, running.hexdigest())],
                                             ["h1", "h2", "ends_sha256"])

    return (rows.mapInArrow(digest, "h1 bigint, h2 bigint, ends_sha256 string")
            .select(F.struct("h1", "h2").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest id among the conversations that begin with the node's turns, and with
    ``depth`` it names the node; ``parent_conv_id`` is the parent's, null for the root.  ``n_convs``
    counts those conversations, ``n_children`` the nodes one turn longer, ``n_leaves`` the childless nodes of the
    subtree.  ``saved_tokens`` adds up, over the subtree, the characters of a node's last text for every
    conversation but the first.  ``ends_sha256`` is the SHA-256 of the ascending, comma-joined
    ids of the conversations that end at the node.

    Turns are taken in the order of ``turn``, null first, and equal ones in a fixed order of their
    content.  A null role or text is an empty one.  Rows without a conv_id belong to no
    conversation.  ``conversations`` may name ids that have no turn; they end at the root.  Other
    columns are ignored.  An empty table gives no rows.
    """
    blocks = kept(_blocks(turns))
    ids = blocks.select("conv_id", F.col("total"), F.col("length")).distinct()
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
        ids = named.join(ids, "conv_id", "full").na.fill(0, ["total", "length"])
    nodes = kept(_nodes(blocks, {"owner": (F.min("conv_id"), F.min("owner")),
                                 "longest": (F.max("length"), F.max("longest"))}))
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("chars_before").alias("chars_shared"), F.max((F.col("longest") == F.col("depth")).cast("bigint")).alias("leaf"))
    ids = kept(ids.join(owned, "conv_id", "left").select(
        "conv_id", "total", "length", F.coalesce(F.col("total") - F.col("chars_shared"), F.lit(0)).alias("own"),
        F.coalesce("leaf", F.lit(0)).alias("leaf")))
    first = F.struct("conv_id", "own", "total")
    sums = {"first": (F.min(first), F.min("first")), "n_convs": (F.count(F.lit(1)), F.sum("n_convs"))} | {
        f"all_{c}": (F.sum(c), F.sum(f"all_{c}")) for c in ("total", "own", "leaf")}
    below = _nodes(blocks.drop("total", "length").join(ids, "conv_id"), sums)
    zero = F.lit(0).cast("bigint")
    top = F.struct(zero.alias("h1"), zero.alias("h2"))
    root = ids.agg(*[of.alias(c) for c, (of, _) in sums.items()]).where("n_convs > 0").select(
        top.alias("node"), F.lit(None).cast(below.schema["parent"].dataType).alias("parent"),
        *[zero.alias(c) for c in ("depth", "chars_before", "chars")], *sums)
    rows = below.unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("owner").alias("parent_conv_id")).unionByName(
        ids.agg(F.min("conv_id").alias("parent_conv_id")).select(top.alias("parent"), "parent_conv_id"))
    ends = _id_digests(blocks.where("element_at(turns, -1).place = length").select("conv_id", F.col("path").alias("node"))
                       .unionByName(ids.where("length = 0").select("conv_id", top.alias("node"))))
    saved = (F.col("all_total") - F.col("n_convs") * F.col("chars_before")
             - (F.col("all_own") - F.col("first.own") + F.col("first.total") - F.col("chars_before")))
    leaves = F.when(F.col("n_children").isNull(), 1).otherwise(F.col("all_leaf"))
    return (rows.join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
            .select(F.col("first.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), leaves.cast("bigint").alias("n_leaves"),
                    saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
