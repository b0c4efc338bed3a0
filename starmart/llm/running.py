"""Row positions inside groups of any size, without sending a group to one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_position(df: DataFrame, groups: list[str], unique: str, rows: int) -> DataFrame:
    """Add ``position``, which numbers each group's rows from 0 in a hashed order of ``unique``.

    Hashes are cut into about sqrt(``rows``) ranges, which hold as many rows each on
    average. Small windows number the rows of a range, and a table of range sizes gives
    what comes before it. ``df`` is read twice and must give the same rows each time.
    """
    bits = max(0, math.ceil(math.log2(max(rows, 1)) / 2))
    order = F.xxhash64(unique)
    part: Column = F.shiftright(order, 64 - bits) if bits else F.lit(0).cast("long")
    cut = df.withColumn("_part", part)
    keys = [*groups, "_part"]
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(*keys).agg(F.count("*").alias("_n"))
    offsets = offsets.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(order, unique))
    numbered = cut.join(offsets, keys).withColumn("position", F.col("_before") + inside - 1)
    return numbered.select(*df.columns, "position")
