"""One index over a table of vectors, for exact searches by inner product.

Vectors are sorted into cells around centres. A cell's centre and radius bound every inner
product with its vectors, so a search looks through the query's own cell first, and then only
through the cells that could still hold something better than what it found there. Cells and
queries meet in blocks of limited size, however many vectors a cell has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import bounded_broadcast
from starmart.sources.workspace import cut_lineage

VECTOR_BLOCK = 4096
QUERY_BLOCK = 2048
# Centres are fitted on at most this many vectors each, and are at most so many.
SAMPLE = 16
MOST_CENTRES = 512
# Inner products of whole numbers are exact; bounds on them are raised by this against rounding.
ROUNDING = 0.5


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fitted_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of a sample: its first rows, moved a few times to the middle of what lies nearest."""
    centres = np.unique(sample[:count], axis=0)
    for _ in range(5):
        nearest = (sample @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for k in np.unique(nearest):
            centres[k] = sample[nearest == k].mean(axis=0)
    return centres


def keep_best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each row's ids the ``k`` with the highest scores, best first, smaller ids first among equals."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], ids[order][kept], scores[order][kept]


@dataclass
class Cells:
    """Vectors sorted into cells, which carry their cell and are stored once.

    Vectors of another length than most share one cell for each length, numbered below 0.
    """

    vectors: DataFrame
    centres: np.ndarray
    radii: np.ndarray

    def nearest(self, vector: str | Column) -> Column:
        """The cell of a vector, and the distance to its centre."""
        return _nearest(self.centres)(vector)

    def within_reach(self, vector: str, cell: str, least: str) -> Column:
        """The other cells that may hold a vector whose inner product with this one is at least ``least``."""
        centres, radii = self.centres, self.radii

        def reach(vectors: pa.Array, cells: pa.Array, least: pa.Array) -> pa.Array:
            own, least = cells.to_numpy(), least.to_numpy(zero_copy_only=False)
            found: list[list[int]] = [[] for _ in own]
            rows = np.flatnonzero(own >= 0)
            if len(rows):
                points = matrix(vectors.take(pa.array(rows)))
                most = points @ centres.T + np.sqrt((points**2).sum(axis=1))[:, None] * radii + ROUNDING
                near = (most >= least[rows, None]) & (radii >= 0)
                near[np.arange(len(rows)), own[rows]] = False
                for row, cells_near in zip(rows, near, strict=True):
                    found[row] = np.flatnonzero(cells_near).tolist()
            return pa.array(found, pa.list_(pa.int32()))

        return F.arrow_udf(reach, "array<int>")(vector, cell, least)

    def meet(self, queries: DataFrame, unique: str, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Search each query's ``cell``: ``search`` gets a block of queries and a block of that cell's vectors.

        ``unique`` names the column by whose hash the queries of a cell are dealt over blocks.
        """
        asked = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("query_blocks"))
        held = self.vectors.groupBy("cell").agg(F.ceil(F.count("*") / VECTOR_BLOCK).alias("vector_blocks"))
        blocks = bounded_broadcast(cut_lineage(asked.join(held, "cell")))

        def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
            mine = F.pmod(F.xxhash64(key), F.col(own)).alias(own)
            copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
            return df.join(blocks, "cell").select(*df.columns, mine, copies).groupBy("cell", "query_blocks", "vector_blocks")

        left = dealt(queries, unique, "query_blocks", "vector_blocks")
        # Queries may derive from the same frame, so the vectors' columns are named anew.
        right = dealt(self.vectors.toDF(*self.vectors.columns), "vec_id", "vector_blocks", "query_blocks")

        def found(asks: pa.Table, vectors: pa.Table) -> pa.Table:
            if len(asks) and len(vectors):
                return search(asks, vectors)
            return pa.Table.from_pylist([], schema=kinds)

        kinds = pa.schema([(name, pa.int64()) for name in (part.split()[0] for part in schema.split(","))])
        return left.cogroup(right).applyInArrow(found, schema)


def _nearest(centres: np.ndarray) -> Callable[[str | Column], Column]:
    def nearest(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        cells, away = -1 - lengths.astype(np.int64), np.zeros(len(lengths))
        rows = np.flatnonzero(lengths == centres.shape[1])
        if len(rows) and len(centres):
            points = matrix(vectors.take(pa.array(rows)))
            cells[rows] = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            away[rows] = np.sqrt(((points - centres[cells[rows]]) ** 2).sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(cells, pa.int32()), pa.array(away)], ["cell", "away"])

    return F.arrow_udf(nearest, "cell int, away double")


def into_cells(vectors: DataFrame) -> Cells:
    """Sort vectors (vec_id, vector and others) into cells, with centres fitted on a bounded sample."""
    count = min(MOST_CENTRES, -(-vectors.count() // VECTOR_BLOCK))
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = lengths.n if lengths else 0
    drawn = vectors.where(F.size("vector") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE * count)
    sample = [r.vector for r in drawn.select("vector").collect()]
    centres = fitted_centres(np.array(sample), count) if sample else np.zeros((0, width))
    placed = vectors.select("*", _nearest(centres)("vector").alias("at")).select(*vectors.columns, "at.cell", "at.away")
    placed = cut_lineage(placed)
    radii = np.full(len(centres), -np.inf)
    for row in placed.where("cell >= 0").groupBy("cell").agg(F.max("away").alias("radius")).collect():
        radii[row.cell] = row.radius
    return Cells(placed.drop("away"), centres, radii)
