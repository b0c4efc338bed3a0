"""Filtering on expensive computed columns without computing them twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(df: DataFrame, column: str, condition: Column | None = None) -> DataFrame:
    """Keep the rows of ``df`` whose computed ``column`` meets ``condition`` (default: not null).

    The optimizer moves a filter below the projection that computes the
    column it tests, substituting the column's expression, so a costly
    expression (date parsing, say) would run once in the filter and again in
    the projection, and before any redistribution of the rows. Tying the
    column to the task's partition id, which the optimizer cannot move, keeps
    the filter above its projection: each row is computed once, then tested.
    Unused columns are still pruned from the scan.
    """
    pinned = df.withColumn(column, F.when(F.spark_partition_id() >= 0, F.col(column)))
    return pinned.where(F.col(column).isNotNull() if condition is None else condition)
