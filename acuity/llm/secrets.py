"""Secrets in texts: keys that stand for themselves, and credential parts that count together.

Assigned passwords, cloud access ids and long hexadecimal keys are reported wherever they stand.
A bare user name, a short password, a random-looking string or a service address alone says little.
These weak candidates are joined by paragraph: an identifier and a secret in one paragraph make a
credential, however far apart, and only then are its weak parts reported, with the paragraph's
addresses.  An assigned secret must look like a value: a plain word after a colon is prose.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, functions as F

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
_WEAK = {
    "identifier": re.compile(r"""(?<![a-z0-9])(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]+""",
                             re.IGNORECASE | re.ASCII),
    # an assigned value of any length, up to the next assignment or the end of its quotes, or a random-looking string
    "key": re.compile(r"""(?i:passw(?:or)?d|passphrase|pwd|token|secret(?:[_-]?access)?(?:[_-]?key)?|(?:api|access|private)[_-]?key)"""
                      r"""["']?\x20*[:=]\x20*(?:"[^"\n]+(?=")|'[^'\n]+(?=')|["']?(?:(?![,;&][\w-]+=)[^\s"'<>])+(?<![.,;:)\]}]))"""
                      r"""|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"""
                      r"""[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])"""),
    "endpoint": re.compile(r"\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|redis|amqp)://[^\s\"'<>]+"),
}
#: A colon and one plain word, as prose has it ("the token: field"), is no assigned value.
_PROSE = re.compile(r"[\w-]+\x20*:\x20*[A-Za-z][a-z]*", re.ASCII)
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", *_WEAK)

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def strong_spans(text: str) -> list[Span]:
    """Secrets that stand for themselves, leftmost and not overlapping within a kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak candidates that complete each other within a paragraph."""
    def weak(kind: str) -> list[Span]:
        return [(m.start(), KINDS.index(kind), m.end()) for m in _WEAK[kind].finditer(text)]

    ids = [s for s in strong if s[1] == 1] + weak("identifier")
    if not ids:
        return []
    begins, reached = [s[0] for s in strong], [0, *accumulate((s[2] for s in strong), max)]
    keys = [s for s in strong if s[1] != 1] + [
        s for s in weak("key") if reached[bisect_right(begins, s[0])] < s[2]  # not inside a strong one
        and not _PROSE.fullmatch(text, s[0], s[2])]
    breaks = [m.start() for m in re.finditer(r"\n\s*\n", text)]

    def beside(spans: list[Span], others: list[Span]) -> list[Span]:
        """The spans with another part in their paragraph that does not overlap them."""
        edges: dict[int, tuple[int, int]] = {}  # paragraph -> first end and last start of the others
        for start, _, end in others:
            first, last = edges.get(at := bisect_left(breaks, start), (end, start))
            edges[at] = min(first, end), max(last, start)
        return [s for s in spans if (e := edges.get(bisect_left(breaks, s[0]))) and (e[0] <= s[0] or e[1] >= s[2])]

    pairs = beside(ids, keys) + beside(keys, ids)
    if not pairs:
        return []
    taken = set(strong)
    return [s for s in pairs if s not in taken] + beside(weak("endpoint"), pairs)


def secret_spans(text: str | None) -> list[Span]:
    strong = strong_spans(text or "")
    return sorted(strong + linked_spans(text or "", strong))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def secret_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): one row for each document.

    ``spans`` lists every finding as kind:start:end in code points, end exclusive, by start.
    ``base_sha256`` is the digest of that list without the linked weak parts.  Null and empty texts
    have no findings; repeated rows each get theirs.
    """
    @F.pandas_udf("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = secret_spans(text)
            base = [s for s in spans if s[1] < 3]
            rows.append((*(sum(s[1] == k for s in base) for k in range(3)),
                         hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with every finding replaced by the mask, overlapping ones by one."""
    out, done = [], 0
    for start, _, end in secret_spans(text):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars``, if there, brought up to date.
    Other columns, null texts and texts without secrets stay as they are."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    masked = docs.withColumn("text", mask("text").alias("text"))
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("bigint"), "n_chars")) \
        if "n_chars" in docs.columns else masked
