"""The prefix trie against a plain dictionary of prefixes.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from acuity.llm import prefix_trie as pt

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def trie_of(conversations):
    """Every field of every node, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, held in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(held) - 1) * (len(path[-1][1]) if path else 0)
    digest = lambda path: hashlib.sha256(
        ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path)).encode()).hexdigest()
    return sorted((held[0], len(path), members[path[:-1]][0] if path else -1, len(held), children[path], leaves[path],
                   saved[path], digest(path)) for path, held in members.items())


def in_order(rows):
    """(role, text) of each conversation from rows (conv_id, turn, role, text)."""
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            key = hashlib.md5(f"{len(role or '')}:{role or ''}{text or ''}".encode()).hexdigest()
            found[c].append((turn is not None, turn or 0, key, role or "", text or ""))
    return {c: [t[3:] for t in sorted(turns)] for c, turns in found.items()}


def rows_of(frame):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in frame.collect())


def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch):
    monkeypatch.setattr(pt, "ORDERED_AT_ONCE", 3)
    monkeypatch.setattr(pt, "JOINED_AT_ONCE", 7)
    rng, rows = random.Random(3), []
    for c in range(-5, 120):
        same = c % 3 == 0  # a third of the conversations are copies
        turns = 13 if same else rng.randint(1, 11)
        rows += [(c, 2 * t, "user" if t % 2 == 0 else "assistant", "hi" * t if same else rng.choice(["a", "bb é"]), "x")
                 for t in range(turns)]
    rows += [(500, None, None, None, None), (500, 1, "", "end", None), (501, 1, "user", "a", None),
             (501, 1, "user", "a", None), (None, 0, "user", "a", None), (502, 0, "us", "era", None), (502, 1, "use", "ra", None)]
    long = [(600, t, "user", "a", None) for t in range(60)]
    turns = spark.createDataFrame(rows + long, SCHEMA).repartition(5)
    assert rows_of(pt.prefix_trie(turns)) == trie_of(in_order(rows + long))
    named = spark.createDataFrame([(-9, ), (7, ), (None, )], "conv_id bigint")
    assert rows_of(pt.prefix_trie(turns, named)) == trie_of(in_order(rows + long) | {-9: []})


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pt.prefix_trie(none).collect() == []
    named = spark.createDataFrame([(4, ), (2, )], "conv_id bigint")
    assert rows_of(pt.prefix_trie(none, named)) == trie_of({4: [], 2: []})
