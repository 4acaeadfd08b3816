"""Helpful-vote parsing.

Votes arrive as text such as ``"12"``, ``" 12 "``, ``"7.0"``, ``"1,709"`` or
junk. A vote counts when it is optional blanks, an optional sign, digits, an
optional dot with digits and optional blanks; its value is the integer before
the dot. Anything else is NULL rather than an error, whatever the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import ASCII_SPACE

VOTE_PATTERN = f"^[{ASCII_SPACE}]*([+-]?[0-9]+)(\\.[0-9]+)?[{ASCII_SPACE}]*\\z"


def parse_vote(vote: Column | str, strip_separators: bool = False) -> Column:
    """Integer vote count, or NULL when the text is not a plain number.

    With ``strip_separators`` every comma is removed first, so ``"1,234"``
    counts as 1234.
    """
    v = F.col(vote) if isinstance(vote, str) else vote
    if strip_separators:
        v = F.regexp_replace(v, ",", "")
    digits = F.regexp_extract(v, VOTE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
