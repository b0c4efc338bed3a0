"""Hard negatives for contrastive training: vectors close to an anchor that carry another label.

Anchors are clustered by direction. For a cluster, all candidates are sorted once by an upper
bound on their score with any of its members: the angle to the cluster's centre, less the
widest angle of a member, bounds the angle to every member. Each member then walks down that
one list and stops where the bound falls below the worst score it still keeps, so nothing
further down can matter. The same walk finds an anchor's positives, among equal labels, and
the negatives of each positive, within limits set by the positive's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.vector_cells import ROUNDING, Cells, into_cells, keep_best, matrix
from starmart.sources.workspace import cut_lineage

# Candidates that all members look at together, at first and at most.
FIRST_STEP, LONGEST_STEP = 256, 1024
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def upper_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, a bound on its score with any member of length 1."""
    sizes = np.sqrt((candidates**2).sum(axis=1))
    lengths = np.sqrt((members**2).sum(axis=1))
    directions = members[lengths > 0] / lengths[lengths > 0, None]
    centre = directions.sum(axis=0)
    if not centre.any():
        return sizes
    centre /= np.sqrt((centre**2).sum())
    widest = np.arccos(np.clip(directions @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(candidates @ centre / np.maximum(sizes, 1e-300), -1, 1))
    return sizes * np.cos(np.maximum(angles - widest, 0))


class Walk:
    """The ``k`` best candidates of every query in one cluster of anchors.

    A query is an anchor with its label and the least and the highest score it accepts.
    """

    def __init__(self, queries: dict[str, np.ndarray], candidates: dict[str, np.ndarray], k: int, same_label: bool) -> None:
        _, first, owner = np.unique(queries["anchor_id"], return_index=True, return_inverse=True)
        anchors = queries["vector"][first]
        lengths = np.sqrt((anchors**2).sum(axis=1))[owner]
        bounds = upper_bounds(anchors, candidates["vector"])
        order = np.argsort(-bounds, kind="stable")
        least = queries["least"].copy()
        self.rows, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        walking, at, step = np.arange(len(owner)), 0, FIRST_STEP
        while at < len(order):
            walking = walking[lengths[walking] * bounds[order[at]] + ROUNDING >= least[walking]]
            if not len(walking):
                break
            next_ones = order[at : at + step]
            members, mine = np.unique(owner[walking], return_inverse=True)
            scores = (anchors[members] @ candidates["vector"][next_ones].T)[mine]
            fits = (scores >= least[walking, None]) & (scores <= queries["most"][walking, None])
            fits &= (candidates["label"][next_ones] == queries["label"][walking, None]) == same_label
            fits &= candidates["vec_id"][next_ones] != queries["anchor_id"][walking, None]
            row, column = np.nonzero(fits)
            self.rows, self.ids, self.scores = keep_best(
                np.concatenate([self.rows, walking[row]]),
                np.concatenate([self.ids, candidates["vec_id"][next_ones[column]]]),
                np.concatenate([self.scores, scores[row, column]]),
                k,
            )
            # Whoever has k candidates accepts only what is at least as good as the last of them.
            last = np.flatnonzero(np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows) == k - 1)
            least[self.rows[last]] = self.scores[last]
            at, step = at + step, min(2 * step, LONGEST_STEP)


def _columns(rows: pa.Table) -> dict[str, np.ndarray]:
    return {c: matrix(rows[c]) if c == "vector" else rows[c].to_numpy() for c in rows.column_names}


def best_matches(queries: DataFrame, cells: Cells, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best candidates of each query: anchor_id, positive_id, vec_id, score and rank.

    Each query (anchor_id, positive_id, vector, label, home, least and most) searches its home cell
    first, and then the cells where it could still find something better.
    """

    def walk(asks: pa.Table, vectors: pa.Table) -> pa.Table:
        asked, candidates, found = _columns(asks), _columns(vectors), []
        for home in np.unique(asked["home"]):
            cluster = {c: x[asked["home"] == home] for c, x in asked.items()}
            done = Walk(cluster, candidates, k, same_label)
            ids = [cluster[c][done.rows] for c in ("anchor_id", "positive_id")]
            found.append(pa.table([*ids, done.ids, done.scores.astype(np.int64)], names=["anchor_id", "positive_id", "vec_id", "score"]))
        return pa.concat_tables(found)

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    queries = cut_lineage(queries)
    near = cut_lineage(ranked(cells.meet(queries.withColumn("cell", F.col("home")), "anchor_id", walk, _FOUND)))
    worst = near.where(F.col("rank") == k).select("anchor_id", "positive_id", F.col("score").cast("double").alias("worst"))
    left = queries.join(worst, ["anchor_id", "positive_id"], "left").withColumn("least", F.greatest("least", "worst")).drop("worst")
    left = left.withColumn("cell", F.explode(cells.within_reach("vector", "home", "least")))
    far = cells.meet(cut_lineage(left), "anchor_id", walk, _FOUND)
    return ranked(near.drop("rank").unionByName(far))


def hard_negatives(
    vectors: DataFrame, anchors: str, *, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels within limits.

    ``vectors`` has vec_id, which is unique, label, and vector, an array of whole numbers as doubles;
    rows with a null are left out. ``anchors`` is a condition that chooses the anchors. Scores are inner
    products, which must stay below 2**45; equal ones are ordered by vec_id. A positive is one of the
    best other vectors of the anchor's label. Its negatives score between ``shares`` hundredths of what it
    scores; a positive with a score below 0 has none. Only vectors as long as the anchor are compared.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    usable = vectors.where("vec_id is not null and label is not null and size(vector) > 0")
    cells = into_cells(usable.select("vec_id", F.col("label").cast("long").alias("label"), "vector"))
    chosen = cells.vectors.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector", F.col("cell").alias("home"))
    limits = [F.lit(x).cast("double").alias(n) for n, x in (("least", float("-inf")), ("most", float("inf")))]
    alike = best_matches(chosen.select("*", F.lit(0).cast("long").alias("positive_id"), *limits), cells, positives, True)
    alike = alike.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    alike = cut_lineage(alike)
    low, high = (F.col("positive_score") * share / 100 for share in shares)
    asked = alike.join(chosen, "anchor_id").select(
        *chosen.columns, "positive_id", F.ceil(low).cast("double").alias("least"), F.floor(high).cast("double").alias("most")
    )
    found = best_matches(asked.where("least <= most"), cells, negatives, False)
    return found.join(alike, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
