"""Numeric parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_text

# Optional sign, digits, optional point with digits, optional exponent.
# Anything else (decimal commas, units, 'inf', 'NaN', hex) is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

INFINITY = float("inf")


def is_number_text(c: Column) -> Column:
    """True when the stripped text is written as a plain decimal number."""
    return strip_text(c).rlike(NUMBER_PATTERN)


def coerce_numeric(c: Column, dtype: str = "double") -> Column:
    """Parse text as a number of ``dtype``; text that is not a number becomes null.

    Casting to a decimal rounds half-up to its scale; values that overflow it are
    null. Spark's own cast accepts forms such as ``1500d`` and ``NaN``, so the text
    is checked against :data:`NUMBER_PATTERN` first.
    """
    s = strip_text(c)
    value = s.try_cast(dtype)
    if dtype in ("double", "float"):
        value = F.when(F.abs(value) < F.lit(INFINITY), value)
    return F.when(s.rlike(NUMBER_PATTERN), value)
