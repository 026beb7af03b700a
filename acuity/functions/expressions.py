"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from acuity.functions.codebook import Band, Concept

#: A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: White space that the source text uses: space, tab, CR, LF, form feed, vertical tab, no-break space.
WHITESPACE_CLASS = "[ \\t\\r\\n\\f\\x0B\\u00A0]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text → double when the trimmed text is a plain decimal number, else NULL.

    NULL, '', 'NaN', 'Infinity' and any other text give NULL.
    """
    trimmed = F.regexp_replace(col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def present(c: str | Column) -> Column:
    """True when a text value is neither NULL nor ''."""
    return col(c).isNotNull() & (col(c) != F.lit(""))


def seconds(n: float) -> Column:
    """A day-time interval of ``n`` seconds, for timestamp arithmetic."""
    return F.expr(f"INTERVAL {int(n)} SECONDS")


def shifted(ts: str | Column, n_seconds: float) -> Column:
    return col(ts) + seconds(n_seconds) if n_seconds else col(ts)


def within(t: str | Column, anchor: str | Column, start_s: float, end_s: float) -> Column:
    """``t`` lies in the closed range [anchor + start_s, anchor + end_s]."""
    return (col(t) >= shifted(anchor, start_s)) & (col(t) <= shifted(anchor, end_s))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (fractions dropped)."""
    return F.unix_timestamp(col(ts))


def in_range(v: Column, concept: Concept) -> Column:
    """Whether a number lies in a concept's plausible range."""
    cond = F.lit(True)
    if concept.low is not None:
        cond = cond & ((v > concept.low) if concept.low_open else (v >= concept.low))
    if concept.high is not None:
        cond = cond & ((v < concept.high) if concept.high_open else (v <= concept.high))
    return cond


def first_match(pairs: Iterable[tuple[Column, Column | object]], default=None) -> Column:
    """A ``CASE WHEN`` chain: the first true condition gives its value."""
    expr = None
    for cond, value in pairs:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def band_score(band: Band) -> Column:
    """Points of a score component: NULL check, then the first matching rule."""
    pairs = [(F.expr(cond), F.lit(points).cast("int")) for cond, points in band.rules]
    if band.null_when is not None:
        pairs.insert(0, (F.expr(band.null_when), F.lit(None).cast("int")))
    return first_match(pairs, F.lit(band.default).cast("int"))


def band_value(band: Band) -> Column:
    """The value a band's deciding rule tested, or its default expression."""
    pairs = [(F.expr(cond), F.expr(shown)) for (cond, _), shown in zip(band.rules, band.shown)]
    if band.null_when is not None:
        pairs.insert(0, (F.expr(band.null_when), F.lit(None).cast("double")))
    return first_match(pairs, F.expr(band.shown_default))


def total(columns: Sequence[str]) -> Column:
    """Sum of components, a missing one counting 0."""
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def flatten_text(c: str | Column) -> Column:
    """Line breaks → the token NEWLINE; white space collapsed to single spaces, trimmed."""
    marked = F.regexp_replace(col(c), "\\r?\\n", " NEWLINE ")
    collapsed = F.regexp_replace(marked, f"{WHITESPACE_CLASS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")
