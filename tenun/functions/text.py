"""Text cleaning and matching as native column expressions.

Exports carry stray case and white space (tabs, no-break spaces, byte-order
marks). Spark's plain ``trim`` strips spaces only, so every "trimmed" value
here strips the full set below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of text: tab, line feed, vertical tab,
# form feed, carriage return, every Unicode space separator (space, no-break
# space, ogham space, en quad through hair space, narrow no-break space,
# medium mathematical space, ideographic space), the line and paragraph
# separators, and the byte-order mark.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value without surrounding white space; null stays null."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def clean(c: str | Column) -> Column:
    """Trimmed text, with text left empty turned into null."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def is_blank(c: str | Column) -> Column:
    """True when the value is null or empty after trimming (never null)."""
    return F.coalesce(trimmed(c) == F.lit(""), F.lit(True))


def norm(c: str | Column) -> Column:
    """Lower-cased trimmed text, for matching enumerations such as status or currency."""
    return F.lower(trimmed(c))


def number_key(c: str | Column) -> Column:
    """Upper-cased trimmed text, the join key of document numbers."""
    return F.upper(trimmed(c))


def is_value(c: str | Column, value: str) -> Column:
    """Null-safe test that an enumeration equals ``value`` after trimming, ignoring case."""
    return F.coalesce(norm(c) == F.lit(value.lower()), F.lit(False))


def is_idr(currency: str | Column) -> Column:
    """Rupiah documents; any other currency, null included, is treated as dollars."""
    return is_value(currency, "idr")


def contains_text(c: str | Column, q: str) -> Column:
    """Literal, case-insensitive substring test; a null column gives null (no match)."""
    return F.lower(as_col(c)).contains(F.lower(F.lit(q)))


def any_contains(columns: list[str | Column], q: str) -> Column:
    """OR of :func:`contains_text` over columns, false instead of null; an empty text is in every row."""
    if not q:
        return F.lit(True)
    test = None
    for c in columns:
        one = F.coalesce(contains_text(c, q), F.lit(False))
        test = one if test is None else (test | one)
    return test
