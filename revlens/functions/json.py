"""JSON values in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The value of a text that is one JSON value and nothing else, or NULL.

    The parser ignores what follows a value. So the text is read as the only
    element of an array, and as the first of two: text that follows the value breaks one or the other.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    one = F.try_variant_get(alone, "$[1]", "variant").isNull()
    two = F.try_variant_get(followed, "$[1]", "variant").isNotNull()
    return F.when(one & two, F.try_variant_get(alone, "$[0]", "variant"))
