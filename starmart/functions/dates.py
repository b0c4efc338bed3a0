"""Date parsing and calendar attributes.

Registration dates arrive as text in several layouts. One ``regexp_replace`` recognises all of
them and rewrites the date as ``YYYY-M-D``, which Spark's cast reads and checks: impossible days
are null. The expression is a linear chain, so each text is matched once, also where a filter and
a projection both use it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_text

# An optional clock time after the date, which is ignored: " HH:MM", " HH:MM:SS[.fff]".
TIME_SUFFIX = r"(?: +[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
# A/B/YYYY and A/B/YY: A and B are day and month in either order.
SLASH_LAYOUTS = r"([0-9]{1,2})/([0-9]{1,2})/(?:([0-9]{4})|([0-9]{2}))"
# YYYY-M-D and YYYY/M/D.
YEAR_FIRST_LAYOUTS = r"([0-9]{4})([-/])([0-9]{1,2})\6([0-9]{1,2})"
NO_TEXT = "(?!)"

DAY_FIRST = "day_first"
MONTH_FIRST_FIRST = "month_first_first"


def _read_date(
    c: Column, *, day: int = 1, slash: bool = True, year_first: bool = True, century_pivot: int | None = None
) -> Column:
    """The date of a text in one of the chosen layouts; ``day`` is the place of the day in slash dates."""
    layouts = f"{'' if slash else NO_TEXT}{SLASH_LAYOUTS}|{'' if year_first else NO_TEXT}{YEAR_FIRST_LAYOUTS}"
    # Text in no layout matches too and leaves no date. A two-digit year is put between < and >.
    pattern = rf"^(?:(?:{layouts}){TIME_SUFFIX}|(?s:.+))\z"
    s = F.regexp_replace(strip_text(c), pattern, f"<$4>$3$5-${3 - day}$7-${day}$8")
    s = F.replace(s, F.lit("<>"), F.lit(""))
    if century_pivot is not None:
        old = "|".join(f"{y:02d}" for y in range(century_pivot, 100))
        s = F.regexp_replace(s, f"^<({old})>", "19$1")
    return F.replace(F.replace(s, F.lit("<"), F.lit("20")), F.lit(">"), F.lit("")).try_cast("date")


def date_readings(c: Column, century_pivot: int | None = None) -> tuple[Column, Column, Column]:
    """Three readings of a date text: slash form day-first, slash form month-first, year-first.

    Each is null when the text is not in that layout or names no real day. A
    two-digit year ``YY`` means 20YY; with ``century_pivot`` P it means 19YY when
    YY >= P.
    """
    return (
        _read_date(c, year_first=False, century_pivot=century_pivot),
        _read_date(c, day=2, year_first=False, century_pivot=century_pivot),
        _read_date(c, slash=False),
    )


def parse_date(c: Column, order: str = DAY_FIRST, century_pivot: int | None = None) -> Column:
    """Parse a registration date; anything unparseable or impossible is null.

    Accepted after stripping: D/M/YYYY, D/M/YY, YYYY-M-D and YYYY/M/D, day and
    month of one or two digits, optionally followed by a space and a clock
    time, which is ignored. ``order`` is ``"day_first"`` (the declared
    ``DD/MM/AA`` layout) or ``"month_first_first"``, which tries the
    month-first reading of slash dates before the day-first one, as a parser
    without a declared format does.
    """
    if order == DAY_FIRST:
        return _read_date(c, century_pivot=century_pivot)
    if order == MONTH_FIRST_FIRST:
        month_first = _read_date(c, day=2, century_pivot=century_pivot)
        return F.coalesce(month_first, _read_date(c, year_first=False, century_pivot=century_pivot))
    raise ValueError(f"unknown date order: {order!r}")


def is_exact_short_date(c: Column) -> Column:
    """True when the text is exactly ``DD/MM/YY`` (zero-padded) and names a real day."""
    layout = r"^([0-9]{2})/([0-9]{2})/([0-9]{2})\z"
    real = F.regexp_replace(c, layout, "20$3-$2-$1").try_cast("date").isNotNull()
    return F.coalesce(c.rlike(layout) & real, F.lit(False))


def quarter_label(d: Column) -> Column:
    """``Q1`` to ``Q4`` by calendar month."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def weekday_name(d: Column) -> Column:
    """Full English day name, ``Monday`` to ``Sunday``."""
    return F.date_format(d, "EEEE")


def weekend_flag(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(d) >= 5


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date, named as in the time dimension."""
    return {
        "anio": F.year(d),
        "mes": F.month(d),
        "dia": F.dayofmonth(d),
        "trimestre": quarter_label(d),
        "dia_semana": weekday_name(d),
        "es_fin_semana": weekend_flag(d),
    }


def file_date(name: Column) -> Column:
    """The ``YYYYMMDD`` date embedded in a delivery file name, or null."""
    return F.try_to_date(F.regexp_extract(name, r"([0-9]{8})", 1), "yyyyMMdd")
