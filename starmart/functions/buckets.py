"""Range labels for numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(c: Column, edges: Sequence[float], labels: Sequence[str], null_label: str) -> Column:
    """Label a number by upper-inclusive ranges.

    ``labels[i]`` covers values above ``edges[i-1]`` up to and including
    ``edges[i]``; the last label covers everything above the last edge.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    expr = F.when(c.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(c <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
