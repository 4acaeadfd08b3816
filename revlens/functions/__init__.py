"""Column expressions shared by the operators; each takes and returns a Column.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from revlens.functions.calendar import utc_date, utc_timestamp
from revlens.functions.text import ASCII_SPACE, code_points, token_array, tokens, word_count
from revlens.functions.votes import parse_vote

__all__ = [
    "ASCII_SPACE",
    "code_points",
    "parse_vote",
    "token_array",
    "tokens",
    "utc_date",
    "utc_timestamp",
    "word_count",
]
