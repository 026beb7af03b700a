"""Near-duplicate groups: SimHash fingerprints that differ in a few bits, linked transitively.

Fingerprints within ``distance`` bits are found by a generalised pigeonhole: the bits are dealt to
``distance + 1`` partitions, correlated bits together, and partition i gets a threshold t_i, where
the thresholds add up to ``distance - partitions + 1``.  Two fingerprints within the distance then
agree up to t_i bits in at least one partition; a threshold of -1 switches its partition off.  The
thresholds are those with the fewest expected candidates, found by dynamic programming on a sample.
The sample only steers the cost: any choice finds every pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from acuity.llm.links import components, kept

#: Fingerprints sampled to estimate correlations and candidate counts.
SAMPLED = 1_500


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if more than half of the
    shingles' hashes have it, repeats included.  A text without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), seed) for r in runs], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed number) of every row, null texts counting as empty."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", hashed("text").alias("fingerprint"))


def partition_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the 64 bits to equal partitions so that correlated bits share one."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    like = np.abs(bits.T @ bits) / (np.sqrt(np.outer((bits**2).sum(0), (bits**2).sum(0))) + 1e-9)
    left, out = list(range(64)), []
    for i in range(parts):
        size = -(-len(left) // (parts - i))
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(like[np.ix_(left, group)].sum(axis=1)))))
        out.append(sorted(group))
    return out


def allot_thresholds(sample: np.ndarray, parts: list[list[int]], distance: int,
                     rows: int) -> list[int]:
    """Thresholds, one for each partition, with the fewest expected candidates and probes."""
    def cost(bits: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        mask = np.uint64(sum(1 << b for b in bits))
        near = np.bitwise_count((sample[:, None] ^ sample) & mask) <= t
        share = (near.sum() - len(sample)) / max(1, len(sample) * (len(sample) - 1))
        return share * rows * rows / 2 + rows * sum(_choose(len(bits), k) for k in range(t + 1))

    want = distance - len(parts) + 1
    best = {0: (0.0, [])}
    for bits in parts:
        step: dict[int, tuple[float, list[int]]] = {}
        costs = {t: cost(bits, t) for t in range(-1, distance + 1)}
        for used, (spent, chosen) in best.items():
            for t, c in costs.items():
                if used + t not in step or spent + c < step[used + t][0]:
                    step[used + t] = (spent + c, [*chosen, t])
        best = step
    return best[want][1]


def _choose(n: int, k: int) -> int:
    return len(list(combinations(range(n), k))) if k < 3 else n**k


def _flips(bits: list[int], most: int) -> list[int]:
    """Signed masks that flip up to ``most`` of the bits."""
    masks = [sum(1 << b for b in some) for k in range(most + 1) for some in combinations(bits, k)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints within ``distance`` bits of each other,
    directly or over others.  ``prints``: distinct fingerprints (fingerprint, id).

    Where many different fingerprints meet in one bucket, comparing them in pairs would grow with
    the square of their number.  For an even distance such fingerprints list everything within half
    the distance instead: two are near if and only if their lists meet, and all that meet in one
    entry hang on its smallest id.
    """
    rows = prints.count()
    sample = np.array([r[0] for r in prints.select("fingerprint").orderBy(F.xxhash64("fingerprint"))
                       .limit(SAMPLED).collect()], np.int64).view(np.uint64)
    if rows < 2:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    parts = partition_bits(sample, distance + 1)
    homes, probes = [], []
    for i, (bits, t) in enumerate(zip(parts, allot_thresholds(sample, parts, distance, rows))):
        if t < 0:
            continue
        mask = int(np.uint64(sum(1 << b for b in bits)).view(np.int64))
        own = F.col("fingerprint").bitwiseAND(F.lit(mask))
        homes.append(F.struct(F.lit(i).alias("part"), own.alias("bucket")))
        probes += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(F.lit(m)).alias("bucket"))
                   for m in _flips(bits, t)]

    def dealt(keys: list) -> DataFrame:
        return prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))

    home, probe = dealt(homes), dealt(probes)
    ball = _flips(list(range(64)), distance // 2)
    crowd = 2 * len(ball) if distance % 2 == 0 else 2**62
    crowded = kept(home.groupBy("key").count().where(F.col("count") > crowd).select("key"))
    a, b = home.alias("a"), probe.join(crowded, "key", "left_anti").alias("b")
    pairs = (a.join(b, F.col("a.key") == F.col("b.key"))
             .where(F.col("a.id") < F.col("b.id"))
             .where(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance)
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    members = probe.join(crowded, "key", "left_semi").select("id", "fingerprint").distinct()
    around = members.select("id", F.explode(F.array(
        *[F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in ball])).alias("entry"))
    least = around.groupBy("entry").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("most > b")
    met = around.join(least, "entry").select(F.col("id").alias("a"), "b")
    return pairs.unionByName(met).where("a != b").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text, ...).

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links, a document's own included.
    Exact copies, empty and null texts share a fingerprint and are one node of the search, however
    many they are.  Repeated rows stay; a null doc_id takes its group's id; an empty table gives
    no rows.
    """
    hashed = kept(fingerprints(docs, words))
    prints = kept(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(near_links(prints.where("id IS NOT NULL"), distance))
    named = prints.join(found, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
