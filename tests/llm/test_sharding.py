"""The uniform shuffle: exact sizes, every row once, and counts as a uniform shuffle gives them.
All rows are made up for the test."""

from collections import Counter

import numpy as np

from acuity.llm import sharding

SCHEMA = "doc_id bigint, text string, Shard string, place int"


def test_matrix_keeps_its_margins_for_all_tasks():
    sent, room = np.array([3, 0, 10**12, 40]), np.array([10**12 - 50, 0, 90, 3])
    rows = np.array([sharding.matrix_row(sent, room, part, 5) for part in range(4)])
    assert (rows >= 0).all() and (rows.sum(1) == sent).all() and (rows.sum(0) == room).all()


def test_counts_follow_the_hypergeometric_law():
    held, taken, runs = np.array([5, 3, 4]), 6, 20_000
    rng, other = np.random.default_rng(1), np.random.default_rng(2)
    found = Counter(tuple(sharding.drawn(held, taken, rng)) for _ in range(runs))
    plain = Counter(map(tuple, other.multivariate_hypergeometric(held, taken, runs)))
    assert found.keys() == plain.keys()
    assert all(abs(found[k] - plain[k]) < 5 * (2 * plain[k]) ** 0.5 + 5 for k in plain)


def test_every_place_is_equally_likely():
    """Where one row of an uneven partition lands, over many seeds."""
    sent, room, runs = np.array([2, 5, 1]), np.array([3, 3, 2]), 8_000
    landed = np.zeros(3)
    for seed in range(runs):
        out = np.repeat(np.arange(3), sharding.matrix_row(sent, room, 1, seed))
        landed[np.random.default_rng([seed, 1]).permutation(out)[0]] += 1
    assert np.abs(landed / runs - room / 8).max() < 0.03


def test_shards_hold_every_row_once(spark):
    rows = [(i, f"t{i}", "old", i) for i in range(500)] + [(1, "t1", "old", 1)] * 300 + [(None, None, None, None), (7, "é" * 9000, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sharding.sharded(docs, 7, at_once=40)
    assert found.columns == ["doc_id", "text", "place", "shard", "slot"]
    got = found.collect()
    assert Counter((r.doc_id, r.text, r.place) for r in got) == Counter((r[0], r[1], r[3]) for r in rows)
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    # neighbours in the table end up apart
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert abs(np.corrcoef(order[:-1], order[1:])[0, 1]) < 0.2


def test_few_and_no_rows(spark):
    few = sharding.sharded(spark.createDataFrame([(1, "a", "", 0), (2, "b", "", 0)], SCHEMA), 5).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(0, 0), (1, 0)]
    assert sharding.sharded(spark.createDataFrame([], SCHEMA), 5).collect() == []
