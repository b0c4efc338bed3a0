"""Dimension building: distinct members in first-seen order with dense surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import ranking
from starmart.operators.lookup import lookup_key
from starmart.operators.ranking import sequence_number
from starmart.sources.workspace import cut_lineage

FIRST_SEEN = "first_seen"
PLACE = "_sm_place"


@dataclass(frozen=True)
class Dimension:
    """A keyed dimension and an upper bound on its rows (exact when it was counted)."""

    frame: DataFrame
    rows: int | None


def stored_dimension(frame: DataFrame) -> Dimension:
    """A dimension read back from storage, counted there, so that lookups can tell whether it is small."""
    return Dimension(frame, frame.count())


def with_place(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add one number per row that sorts as the ``order`` columns do, nulls first, unless ``df`` has it.

    The last column is a line number and the others name its delivery. There are few deliveries, so
    they are numbered and joined to the rows. Add it once where several dimensions share their rows.
    The number is a long, which is much cheaper to compare than a decimal, unless the lines span too far.
    """
    if PLACE in df.columns:
        return df
    *delivery, line = order
    found = cut_lineage(df.groupBy(*delivery).agg(F.min(line).alias("_sm_first"), F.max(line).alias("_sm_last")))
    count, first, last = found.agg(F.count(F.lit(1)), F.min("_sm_first"), F.max("_sm_last")).first()
    numbered = ranking.sequence_number(found, delivery, "_sm_delivery", rows=count)
    rows = lookup_key(df, numbered, [(c, c) for c in delivery], "_sm_delivery", dim_rows=count)
    first, last = first or 0, last or 0
    # A delivery takes one place for each line number in use, and one before them for rows without any.
    step = last - first + 2
    if (count + 1) * step < 2**63:
        line_place = F.coalesce(F.col(line).cast("long") - F.lit(first) + F.lit(1), F.lit(0))
        place = F.col("_sm_delivery") * F.lit(step) + line_place
    else:
        # Steps of 2**64 leave room for any line number.
        delivery_place = F.col("_sm_delivery").cast("decimal(12,0)") * F.lit(Decimal(2**64))
        place = delivery_place + F.coalesce(F.col(line).cast("decimal(20,0)"), F.lit(Decimal(-(2**63) - 1)))
    return rows.withColumn(PLACE, place).drop("_sm_delivery")


def distinct_first_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` tuples, each with the place of its first row in ``order``.

    Nulls in ``keys`` compare equal, so tuples holding nulls are members. The
    aggregation combines map-side, so only one row per member and partition is
    shuffled. A place is a number, so members are found by hashing; the smallest of
    tuples that hold text would sort all rows.
    """
    return with_place(df, order).groupBy(*keys).agg(F.min(PLACE).alias(FIRST_SEEN))


def build_dimension(
    df: DataFrame,
    keys: Sequence[str],
    key_name: str,
    order: Sequence[str],
    derived: Mapping[str, Column] | None = None,
    *,
    member_keys: Sequence[str] | None = None,
    rows_bound: int | None = None,
) -> Dimension:
    """Members of ``df`` on ``keys`` numbered 1..N by first appearance in ``order``.

    Ties in first appearance (possible only when rows share their order tuple)
    are broken by the natural key, so the numbering is reproducible. ``derived``
    columns are computed once per member, after deduplication. ``member_keys``
    are the output columns holding the natural key (``keys`` by default).

    ``rows_bound`` is an upper bound on the members, such as the input's row
    count. When it already shows the dimension small enough for the one-task
    numbering path, the members are not counted; otherwise they are written to
    the checkpoint folder once and counted there, so numbering them does not
    aggregate the input again.
    """
    members = distinct_first_seen(df, keys, order)
    if rows_bound is not None and rows_bound <= ranking.SINGLE_TASK_MAX_ROWS:
        rows = rows_bound
    else:
        members = cut_lineage(members)
        rows = members.count()
    keyed = sequence_number(members, [FIRST_SEEN, *keys], key_name, rows=rows)
    extra = [expr.alias(name) for name, expr in (derived or {}).items()]
    out_keys = list(member_keys) if member_keys is not None else list(keys)
    out = keyed.select(key_name, *keys, *extra).select(key_name, *out_keys, *(derived or {}).keys())
    return Dimension(out, rows)
