"""Surrogate-key lookups from fact rows into dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension of at most this many rows is broadcast to every task, so the
# fact side is never shuffled for the lookup: at up to two hundred bytes per member
# that is at most about a hundred megabytes per executor. Larger ones are left to
# the planner (sort-merge join, with adaptive execution splitting skewed keys
# and switching to a broadcast if the runtime size turns out small).
BROADCAST_MAX_ROWS = 500_000


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    key: str,
    *,
    dim_rows: int | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join ``dim`` and attach its ``key`` column, matching null to null.

    ``on`` pairs a column of ``df`` with a column of ``dim``. A fact row whose
    attributes match no member gets a null key; one matching several members is
    repeated, as an equi-join does. The dimension's columns are renamed before
    the join, so it may derive from the same frame as ``df``.
    """
    right = dim.select(F.col(key).alias("_sm_key"), *[F.col(r).alias(f"_sm_on{i}") for i, (_, r) in enumerate(on)])
    if dim_rows is not None and dim_rows <= broadcast_max_rows:
        right = F.broadcast(right)
    cond = [F.col(left).eqNullSafe(F.col(f"_sm_on{i}")) for i, (left, _) in enumerate(on)]
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_sm_on{i}" for i in range(len(on))]).withColumnRenamed("_sm_key", key)


def drop_unresolved(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows missing any of ``keys``; null measures stay."""
    return df.dropna(how="any", subset=list(keys))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The rows are counted first, so the hint is only given behind a size check;
    a larger frame is returned unchanged and joined by shuffling.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
