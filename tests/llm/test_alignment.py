"""Aligned tokens against both tokenizers and a plain search for overlaps.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest

from acuity.llm.bytepair import byte_letters
from acuity.llm import alignment
from acuity.llm.alignment import DIGEST_COLUMNS, aligned, digests


@pytest.fixture(scope="module")
def tokens():
    """For a text, (id, first byte, end) of its tokens under each tokenizer, or none."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: i for i, c in byte_letters().items()}

    def spans(ids, spelt):
        found, at = [], 0
        for i, s in zip(ids, spelt):
            found.append((i, at, at + len(s)))
            at += len(s)
        return found

    def both(text):
        if not text:
            return [], []
        found = a.encode(" " + text, add_special_tokens=False)
        a_spelt = [bytes(letters[c] for c in t) for t in found.tokens]
        b_ids = b.encode(text)
        b_spelt = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b_ids for p in [b.id_to_piece(i)]]
        if not b"".join(a_spelt) == b"".join(b_spelt) == (" " + text).encode():
            return [], []
        return spans(found.ids, a_spelt), spans(b_ids, b_spelt)

    return both


def by_hand(texts, tokens):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of every text."""
    found, links = [tokens(t) for t in texts], []
    for a, b in found:
        links.append([(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)])
    counts = Counter(pair for pairs in links for pair in pairs)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    out = []
    for (a, b), pairs in zip(found, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        parts = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                 for low, high in zip([0, *cuts], cuts)]
        out.append((len(a), len(b), len(cuts), len(pairs), sum(counts[p] == most[p[1]] for p in pairs),
                    sum(counts[p] for p in pairs), hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else ""))
    return out


def test_alignment_of_no_texts(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert aligned(none).collect() == []
    blank = aligned(spark.createDataFrame([(1, None), (1, "")], "doc_id bigint, text string")).collect()
    assert [(r.a_ids, r.best, r.count_sum) for r in blank] == [([], 0, 0)] * 2
