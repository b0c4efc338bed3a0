"""Column expressions for cleaning and deriving attributes."""

from starmart.functions.buckets import bucketize
from starmart.functions.dates import (
    DAY_FIRST,
    MONTH_FIRST_FIRST,
    calendar_columns,
    date_readings,
    file_date,
    parse_date,
    quarter_label,
    weekday_name,
    weekend_flag,
)
from starmart.functions.numbers import NUMBER_PATTERN, coerce_numeric, is_number_text
from starmart.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    code_prefix,
    decode,
    fold_text,
    normalize_text,
    null_if_missing,
    strip_accents,
    strip_text,
)

__all__ = [
    "DAY_FIRST",
    "MISSING_TOKENS",
    "MONTH_FIRST_FIRST",
    "NUMBER_PATTERN",
    "WHITESPACE",
    "bucketize",
    "calendar_columns",
    "code_prefix",
    "coerce_numeric",
    "date_readings",
    "decode",
    "file_date",
    "fold_text",
    "is_number_text",
    "normalize_text",
    "null_if_missing",
    "parse_date",
    "quarter_label",
    "strip_accents",
    "strip_text",
    "weekday_name",
    "weekend_flag",
]
