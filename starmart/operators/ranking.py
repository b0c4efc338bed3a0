"""Global numbering and running counts that do not funnel rows through one task.

Spark evaluates an unpartitioned window (``Window.orderBy``) in a single task.
That is fine for a few hundred thousand rows, but a dimension or a value
distribution that grows with the data needs the distributed form used here:
range-partition on the sort key, number rows inside each partition, and add the
sizes of all earlier partitions. The per-partition table has one row per
partition, so its size is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.workspace import cut_lineage

# Up to this many rows, a single ordered window is cheaper than the distributed path.
SINGLE_TASK_MAX_ROWS = 1_000_000

_PART = "_sm_part"
_POS = "_sm_pos"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, order: Sequence[str | Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort ``df``; tag each row with its partition and position.

    The result is materialised, so every later use sees the same partition ids
    even though range bounds come from a sample.
    """
    n = _partition_count(df, partitions)
    part = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, part)
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    )
    return cut_lineage(ranged)


def sequence_number(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    *,
    rows: int | None = None,
    single_task_max_rows: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows 1..N without gaps in ``order``.

    ``order`` must be a total order (break ties with a unique key) for the
    numbering to be reproducible. ``rows`` is the row count when the caller
    already knows it; otherwise it is counted.
    """
    if rows is None:
        rows = df.count()
    limit = SINGLE_TASK_MAX_ROWS if single_task_max_rows is None else single_task_max_rows
    if rows <= limit:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_sm_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_sm_rows").over(before), F.lit(0)).alias("_sm_offset"))
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_sm_offset") + F.col(_POS) + 1).cast("long"))
        .drop(_PART, _POS, "_sm_offset")
    )


def cumulative_weights(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    weight: str,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Running totals of ``weight`` within each group in ascending ``value`` order.

    ``df`` holds one row per distinct (groups, value) with a positive ``weight``.
    Adds ``cum_before`` (weight of smaller values in the group), ``cum_through``
    (that plus this row's weight) and ``group_total``. A group larger than a
    partition is spread over several partitions by the range split, so a hot
    group never lands in one task.
    """
    keys = [*groups, value]
    ranged = _ranged(df, keys, partitions)
    g = [F.col(c) for c in groups]
    running = Window.partitionBy(_PART, *g).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_sm_local", F.sum(weight).over(running))
    per_part = ranged.groupBy(_PART, *g).agg(F.sum(weight).alias("_sm_part_total"))
    earlier = Window.partitionBy(*g).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_part.select(
        F.col(_PART).alias("_sm_o_part"),
        *[F.col(c).alias(f"_sm_o{i}") for i, c in enumerate(groups)],
        F.coalesce(F.sum("_sm_part_total").over(earlier), F.lit(0)).alias("_sm_offset"),
        F.sum("_sm_part_total").over(whole).alias("group_total"),
    )
    # Group values may be null; a null group is still one group.
    cond = [F.col(_PART) == F.col("_sm_o_part")]
    cond += [F.col(c).eqNullSafe(F.col(f"_sm_o{i}")) for i, c in enumerate(groups)]
    joined = local.join(offsets, cond)
    through = F.col("_sm_offset") + F.col("_sm_local")
    return joined.select(
        *groups,
        value,
        weight,
        (through - F.col(weight)).alias("cum_before"),
        through.alias("cum_through"),
        "group_total",
    )
