"""Text cleaning expressions.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV export writes for "no value". A field whose whole
# value is one of these tokens is read as null (the default missing-value
# list of the pandas 1.5 CSV reader, which the original exports were read with).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# The characters Python's str.strip() treats as white space: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Spark's trim() removes only the ASCII space.
WHITESPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖòóôõöÙÚÛÜùúûüÝýÿ"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOoooooUUUUuuuuYyy"


def null_if_missing(c: Column) -> Column:
    """Null when the whole value is a missing-value token; other values unchanged."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; case is kept."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_text(c: Column) -> Column:
    """Upper-case, then strip. Inner spaces and accents are kept; null stays null."""
    return strip_text(F.upper(c))


def strip_accents(c: Column) -> Column:
    """Fold accented Latin letters to their plain letter (``Í`` to ``I``, ``Ñ`` to ``N``)."""
    return F.translate(c, ACCENTED, UNACCENTED)


def fold_text(c: Column) -> Column:
    """Upper-case, strip and remove accents: the form used to compare coded values."""
    return strip_accents(normalize_text(c))


def code_prefix(c: Column, length: int = 2, start: int = 1) -> Column:
    """The ``length`` characters from position ``start`` (1-based); shorter values pass whole."""
    return F.substring(c, start, length)


def decode(c: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map a code through a literal list; unknown codes and null give ``default``."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))
