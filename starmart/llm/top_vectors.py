"""Exact top-k inner products by a dual-tree search over cover trees.

All vectors are indexed once, in cells around centres; below a cell, its vectors are
arranged in a tree of nested balls, and so are the queries that search it. For two balls,
centres and covering radii bound every inner product between them. The search walks pairs of
balls, the most promising first, and drops a pair as soon as its bound is below the worst
k-th score in the query ball. A query searches its own cell first. The k-th score found
there goes with it to the other cells, and cells that cannot beat it are never visited.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.vector_cells import ROUNDING, into_cells, keep_best, matrix
from starmart.sources.workspace import cut_lineage

# Balls with up to this many points are not divided; others have at most so many parts.
LEAF = 256
PARTS = 16
_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    """A centre that is one of its points, the radius that covers all of them, and smaller balls within."""

    rows: np.ndarray
    centre: np.ndarray
    length: float
    radius: float
    parts: list[Ball]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Nested balls: below each, the parts' centres are spread out until they cover its points closely."""
    rows = np.arange(len(points)) if rows is None else rows
    inside = points[rows]
    away = np.sqrt(((inside - inside[0]) ** 2).sum(axis=1))
    ball = Ball(rows, inside[0], float(np.sqrt(inside[0] @ inside[0])), float(away.max()), [])
    if len(rows) <= LEAF or ball.radius == 0:
        return ball
    owner, nearest, count = np.zeros(len(rows), np.int64), away, 1
    while nearest.max() > ball.radius / 2 and count < PARTS:
        far = int(nearest.argmax())
        distance = np.sqrt(((inside - inside[far]) ** 2).sum(axis=1))
        owner[distance < nearest], nearest = count, np.minimum(nearest, distance)
        count += 1
    for k in range(count):
        part = np.flatnonzero(owner == k)
        if len(part):
            ball.parts.append(cover_tree(points, rows[part[np.argsort(nearest[part], kind="stable")]]))
    return ball


class Search:
    """The k best vectors of one block for each query of another, none worse than the query's ``least`` score."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None
    ) -> None:
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids, vectors, k
        self.least = np.full(len(queries), -np.inf) if least is None else least.copy()
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(cover_tree(queries), cover_tree(vectors))

    def bound(self, a: Ball, b: Ball) -> float:
        """No inner product between the balls exceeds this; slightly raised against rounding."""
        return float(a.centre @ b.centre) + a.length * b.radius + b.length * a.radius + a.radius * b.radius + ROUNDING

    def visit(self, a: Ball, b: Ball) -> None:
        if self.bound(a, b) < self.least[a.rows].min():
            return
        if not a.parts and not b.parts:
            self.compare(a.rows, b.rows)
        elif a.parts and (not b.parts or a.radius > b.radius):
            for part in a.parts:
                self.visit(part, b)
        else:
            for part in sorted(b.parts, key=lambda p: -self.bound(a, p)):
                self.visit(a, part)

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Look at all pairs of two small balls, and sort only what can enter a query's k best."""
        scores = self.queries[a] @ self.vectors[b].T
        row, column = np.nonzero((scores >= self.least[a, None]) & (self.ids[b] != self.query_ids[a, None]))
        if not len(row):
            return
        changed = np.unique(row)
        own = np.repeat(changed, self.k)
        row, ids, scores = keep_best(
            np.concatenate([own, row]),
            np.concatenate([self.found[a[changed]].ravel(), self.ids[b[column]]]),
            np.concatenate([self.scores[a[changed]].ravel(), scores[row, column]]),
            self.k,
        )
        # There were k entries before, so every changed query has k again.
        self.scores[a[changed]] = scores.reshape(-1, self.k)
        self.found[a[changed]] = ids.reshape(-1, self.k)
        self.least[a] = np.maximum(self.least[a], self.scores[a, -1])


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both frames have ``vec_id`` and ``vector``, an array of whole numbers as doubles; sums of products
    must stay below 2**53 to be exact. Ties go to the smaller vec_id. A vector never matches a query
    with its own id, and only vectors as long as the query are compared. Ids are unique; rows with a
    null take no part, and an empty table gives an empty result.
    """
    given = "vec_id is not null and size(vector) > 0"
    cells = into_cells(vectors.where(given).select("vec_id", "vector"))
    asked = queries.where(given).select(F.col("vec_id").alias("query_id"), "vector", cells.nearest("vector").alias("at"))
    asked = cut_lineage(asked.select("query_id", "vector", F.col("at.cell").alias("home"), F.lit(float("-inf")).alias("least")))

    def search(asks: pa.Table, block: pa.Table) -> pa.Table:
        ids, vec_ids = asks["query_id"].to_numpy(), block["vec_id"].to_numpy()
        made = Search(ids, matrix(asks["vector"]), vec_ids, matrix(block["vector"]), k, asks["least"].to_numpy())
        real = np.isfinite(made.scores)
        found = [np.repeat(ids, real.sum(axis=1)), made.found[real], made.scores[real].astype(np.int64)]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    near = cut_lineage(ranked(cells.meet(asked.withColumn("cell", F.col("home")), "query_id", search, _FOUND)))
    worst = near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("worst"))
    left = asked.join(worst, "query_id", "left").withColumn("least", F.greatest("least", "worst")).drop("worst")
    left = cut_lineage(left.withColumn("cell", F.explode(cells.within_reach("vector", "home", "least"))))
    found = ranked(near.drop("rank").unionByName(cells.meet(left, "query_id", search, _FOUND)))
    return found.select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """Each component times 256, rounded down; vectors with null or non-finite components are left out."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & usable).select("vec_id", *others, parts.alias("vector"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest stored embeddings of every embedding whose vec_id is divisible by 50."""
    vectors = whole_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return top_vectors(vectors.where("vec_id % 50 = 0"), vectors, 5)
