"""Main text of web pages from flat text blocks.

A page is read as a flat run of text blocks, cut at block-level tags.  Each block is described by its
number of words and its link density, those of the blocks before and after it, and the kind of
element it stands in.  A small decision tree, learned from the labelled pages in ``page_examples``,
tells main text from the rest.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from acuity.llm.page_examples import PAGES

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # as in browsers, quotes hold a value together only right after an equals sign
    r"""|<(/?)([a-z][a-z0-9-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                    "q s samp small span strike strong sub sup time tt u var wbr".split())
_HOLDERS = frozenset("nav header footer aside form menu article main section div ul ol table".split())
_ASIDE = frozenset("nav header footer aside menu".split())
_MAIN = frozenset(("article", "main"))
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|nav|navbar|navigation|newsletter"
         r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)\d*")
_WHERE = (r"(?:site|page|post|article|blog|main|global|primary|secondary|left|right|top|bottom|area|bar|block|body|box|buttons?"
          r"|container|content|form|inner|items?|links?|lists?|section|slot|text|unit|wrap|wrapper|\d\w*)")
#: A whole class name that says what an element is; others, as in has-sidebar, say what it is near.
_NAMED = re.compile(rf"(?:{_WHERE}[-_]+)*{_PART}(?:[-_]+(?:{_PART}|{_WHERE}))*", re.IGNORECASE)

#: A name for the head of something, which inside an article is its title.
_HEAD = re.compile(rf"(?:{_WHERE}[-_]+)*header(?:[-_]+{_WHERE})*", re.IGNORECASE)

Block = tuple[str, int, int, int]  # text, words, words in links, place: 0 aside, 1 neither, 2 main


def _named_aside(attributes: str, inside: bool) -> bool:
    names = [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    return any(_NAMED.fullmatch(name) and not (inside and _HEAD.fullmatch(name)) for name in names)


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space joined.

    A main element is main text wherever it stands, and so is an article, except in an aside element
    or in one that is named as an aside and follows an earlier article.  A form is aside unless it
    holds most of the page's words, as one around the whole page does.
    """
    out: list[Block] = []
    held: list[tuple[str, bool]] = []
    open_: list[tuple[str, int, bool, int]] = []  # elements that may hold blocks: name, the place they make,
    forms: list[tuple[int, int]] = []             # whether articles in them stay aside, and their first block
    linked, at, seen = False, 0, False

    def close() -> None:
        text = " ".join(unescape("".join(t for t, _ in held)).split())
        if text:
            links = sum(len(unescape(t).split()) for t, link in held if link)
            out.append((text, len(text.split()), links, open_[-1][1] if open_ else 1))
        held.clear()

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            held.append((html[at:m.start()], linked))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "a":
            linked = not m[2]
        if name in _INLINE:
            if name == "br":
                held.append((" ", linked))
            continue
        close()
        linked = False
        if name not in _HOLDERS:
            continue
        if m[2]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    forms += [(o[3], len(out)) for o in open_[i:] if o[0] == "form"]
                    del open_[i:]
                    break
        else:
            if name == "form" and any(o[0] == "form" for o in open_):
                continue  # as in browsers, forms do not nest
            place, firm = open_[-1][1:3] if open_ else (1, False)
            inside = any(o[0] in _MAIN for o in open_)
            aside = name in _ASIDE and not (name == "header" and inside)
            if aside or _named_aside(m[4], inside):
                place, firm = 0, firm or aside or seen
            elif name == "main" or name == "article" and not firm:
                place, firm = 2, False
            seen = seen or name in _MAIN
            open_.append((name, place, firm, len(out)))
    if at < len(html):
        held.append((html[at:], linked))
    close()
    forms += [(o[3], len(out)) for o in open_ if o[0] == "form"]
    words = sum(b[1] for b in out)
    for first, end in forms:
        if 2 * sum(b[1] for b in out[first:end]) <= words:
            out[first:end] = [(*b[:3], 0) for b in out[first:end]]
    return out


def describe(found: list[Block]) -> np.ndarray:
    """Words, link density and place of each block, and words and link density of its neighbours."""
    own = np.array([(w, min(1.0, links / w)) for _, w, links, _ in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([own, np.vstack([edge, own[:-1]])[:len(own)], np.vstack([own[1:], edge])[:len(own)],
                      np.array([p for *_, p in found], float).reshape(-1, 1)])


class Tree:
    """A binary decision tree that splits where the Gini impurity falls most."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 4):
        self.value, self.split = float(y.mean()), None
        if not depth or self.value in (0.0, 1.0):
            return
        best = self.value * (1 - self.value) * len(y) - 1e-9
        for column in range(x.shape[1]):
            values = np.unique(x[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                left = x[:, column] <= cut
                impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[left], y[~left]))
                if impurity < best:
                    best, self.split = impurity, (column, cut)
        if self.split:
            left = x[:, self.split[0]] <= self.split[1]
            self.left, self.right = Tree(x[left], y[left], depth - 1), Tree(x[~left], y[~left], depth - 1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.split is None:
            return np.full(len(x), self.value)
        left = x[:, self.split[0]] <= self.split[1]
        out = np.empty(len(x))
        out[left], out[~left] = self.left.predict(x[left]), self.right.predict(x[~left])
        return out


@lru_cache(maxsize=1)
def block_tree() -> Tree:
    """The tree learned from the labelled pages."""
    x, y = [], []
    for page in PAGES:
        x.append(describe(blocks("".join(markup for _, markup in page))))
        y += [label for label, markup in page for _ in blocks(markup)]
    return Tree(np.vstack(x), np.array(y, float))


def main_text(html: str | None) -> str:
    """The page's main blocks, one a line; empty if there is none."""
    found = blocks(html or "")
    if not found:
        return ""
    return "\n".join(b[0] for b, p in zip(found, block_tree().predict(describe(found))) if p >= 0.5)


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page.

    Null and empty pages, and pages without main text, give an empty text.  Unclosed elements end
    with the page.  Repeated rows each give theirs.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
