"""Text measures and the review tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \\t\\n\\x0B\\f\\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points; NULL for NULL, 0 for the empty string."""
    return F.length(_col(text))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of characters that are not ASCII whitespace."""
    return F.regexp_count(_col(text), F.lit(f"[^{ASCII_SPACE}]+"))


def token_array(text: Column | str, keep: str = "a-z") -> Column:
    """Whitespace-separated pieces of a review text after cleaning.

    Lower-cases by Unicode rules, deletes every character outside ``keep``
    and ASCII whitespace, and splits on runs of ASCII whitespace, so
    ``don't`` becomes ``dont`` and ``pésimo`` becomes ``psimo``. Short and
    empty pieces are kept; callers filter by length after exploding, which
    stays inside generated code. The whole text is tokenized.
    """
    cleaned = F.regexp_replace(F.lower(_col(text)), f"[^{keep}{ASCII_SPACE}]", "")
    return F.split(cleaned, f"[{ASCII_SPACE}]+")


def tokens(text: Column | str, min_length: int = 4, keep: str = "a-z") -> Column:
    """Array of the word tokens of a text with at least ``min_length`` characters."""
    return F.filter(token_array(text, keep), lambda w: F.length(w) >= min_length)
