"""Text-field expressions shared by the text readers and writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with optional leading zeros, nothing else.
INTEGER_PATTERN = r"^[0-9]+$"
# A decimal number with optional sign, fraction and exponent (e.g. 1.0, .5, 6.3E-4).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A comma-separated list of decimal integers. Possessive, as a match that can go back overflows
# the stack on the list of a page with thousands of links.
INTEGER_LIST_PATTERN = r"^[0-9]++(?:,[0-9]++)*+$"


def field(parts: Column, i: int) -> Column:
    """The ``i``-th element (0-based) of a split array, null when absent."""
    return F.get(parts, i)


def is_integer(text: Column) -> Column:
    """True when the text is a non-empty run of decimal digits."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def to_id(text: Column) -> Column:
    """Decimal digits to BIGINT (leading zeros dropped), null when not an integer."""
    return F.when(is_integer(text), text.try_cast("bigint"))


def rank_text(rank: Column) -> Column:
    """Shortest decimal text that reads back as the same double (``0.15``, ``1.0E-5``)."""
    return rank.cast("string")


def outlinks_text(outlinks: Column) -> Column:
    """Out-link array to its ``o1,o2,...`` text; an empty array gives the empty string."""
    return F.array_join(F.transform(outlinks, lambda x: x.cast("string")), ",")


def parse_outlinks(text: Column) -> Column:
    """``o1,o2,...`` text to ``ARRAY<BIGINT>`` in text order; null or empty gives ``[]``."""
    return F.when(
        F.coalesce(F.length(text), F.lit(0)) == 0, F.array().cast("array<bigint>")
    ).otherwise(F.transform(F.split(text, ","), lambda x: x.cast("bigint")))
