"""Quality scores for documents: kernel ridge regression on text statistics, then calibration.

Each text is reduced to a short vector of statistics (letter case, symbols,
repetition, word lengths). Random Fourier features turn that vector into one whose
inner products approximate a Gaussian kernel, so a linear ridge fit learns curved
boundaries. The fit needs only the normal equations, which every partition sums for
itself; one matrix of fixed size reaches the driver. Isotonic calibration on
labelled rows kept out of the fit maps raw scores to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import WHITE_SPACE, text_runs, word_hashes, word_spans
from starmart.sources.workspace import cut_lineage

FEATURES = 256
BANDWIDTH = 2.0
RIDGE = 1e-3
# Raw scores are counted in this many bins per unit for calibration.
BINS = 1000
KEEP_AT = 0.3

# Byte classes: other, lower, upper, digit, white space, sentence marks, bars, beyond ASCII.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[np.flatnonzero(WHITE_SPACE)] = 4
_CLASS[[ord(c) for c in ".,;:!?'\"-()"]] = 5
_CLASS[ord("|")] = 6
_CLASS[128:] = 7
STATISTICS = 14


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers per text; an empty or null text gives the same row as any other empty one."""
    rows = [np.zeros((0, STATISTICS))]
    for _, raw, offsets in text_runs(texts):
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(n) * 8, sizes)
        shares = np.bincount(owner + _CLASS[raw], minlength=n * 8).reshape(n, 8) / np.maximum(sizes, 1)[:, None]
        starts, ends, first = word_spans(raw, offsets)
        hashes = word_hashes(raw, starts, ends)
        words = np.diff(first)
        some = np.maximum(words, 1)
        lengths = np.concatenate([[0], np.cumsum(ends - starts)])
        odd_end = np.isin(_CLASS[raw[ends - 1]], (0, 6)) if len(ends) else np.zeros(0, bool)
        odd = np.concatenate([[0], np.cumsum(odd_end)])
        again = np.zeros(len(hashes) + 1)
        again[2:] = np.cumsum(hashes[1:] == hashes[:-1])
        repeats = again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
        # A long text repeats common words, so distinct words are set against a power of the length.
        rows.append(
            np.column_stack(
                [
                    shares,
                    np.log1p(words),
                    (lengths[first[1:]] - lengths[first[:-1]]) / some / 10,
                    (odd[first[1:]] - odd[first[:-1]]) / some,
                    repeats / some,
                    distinct / some**0.8,
                    sizes == 0,
                ]
            )
        )
    return np.concatenate(rows)


def _statistics_lists(texts: pa.Array) -> pa.Array:
    values = statistics(texts)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * STATISTICS, values.ravel())


@dataclass
class QualityModel:
    """A fitted scorer; small enough to travel with every task."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        turned = ((values - self.mean) / self.scale) @ self.waves + self.phases
        return np.column_stack([np.cos(turned) * np.sqrt(2 / FEATURES), np.ones(len(values))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def calibrated(self, values: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(values), self.knots, self.levels), 0.0, 1.0)

    def score(self, text: str | Column) -> Column:
        """The probability, 0 to 1, that a text is of good quality."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(self.calibrated(statistics(texts)))

        return scored(text)


def isotonic(scores: np.ndarray, counts: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of ones never falls; returns each pool's mean score and share."""
    pools: list[list[float]] = []
    for s, n, k in zip(scores, counts, ones, strict=True):
        pools.append([s * n, n, k])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    made = np.array(pools)
    return made[:, 0] / made[:, 1], made[:, 2] / made[:, 1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch["stats"].flatten().to_numpy().reshape(-1, STATISTICS), batch["label"].to_numpy()


def fit_quality(docs: DataFrame, labels: DataFrame, *, seed: int = 7) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    Labels that are null or contradict each other for one document are ignored. A
    third of the labelled rows, chosen by a hash of doc_id, calibrates the scores
    and the rest fits them. Without labels of both kinds every score is 0.5.
    """
    marks = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"), F.max("quality").alias("_most"))
        .where("label = _most")
        .select("doc_id", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates"))
    )
    known = cut_lineage(docs.select("doc_id", F.arrow_udf(_statistics_lists, "array<double>")("text").alias("stats")).join(marks, "doc_id"))
    picked = [F.col("stats")[i] for i in range(STATISTICS)]
    facts = known.agg(
        F.count("*"), F.sum("label"), *[F.avg(c) for c in picked], *[F.stddev_pop(c) for c in picked]
    ).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array([x or 0.0 for x in facts[2 : 2 + STATISTICS]]),
        scale=np.array([max(x or 0.0, 1e-3) for x in facts[2 + STATISTICS :]]),
        waves=rng.normal(size=(STATISTICS, FEATURES)) / (BANDWIDTH * np.sqrt(STATISTICS)),
        phases=rng.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        knots=np.zeros(1),
        levels=np.array([0.5]),
    )
    if not facts[0] or facts[1] in (0.0, float(facts[0])):
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for values, label in _rows(batches):
            x = model.features(values)
            total += x.T @ np.column_stack([x, label])
        yield pa.RecordBatch.from_pydict({"line": np.arange(FEATURES + 1), "sums": list(total)})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": rows["line"][:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    shape = "line long, sums array<double>"
    fitted = known.where("not calibrates").select("stats", "label").mapInArrow(sums, shape)
    lines = fitted.groupBy("line").applyInPandas(added, shape).collect()
    system = np.array([row.sums for row in sorted(lines)])
    equations = system[:, :-1] + RIDGE * max(system[-1, -2], 1.0) / FEATURES * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(equations, system[:, -1])

    @F.arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(stats.flatten().to_numpy().reshape(-1, STATISTICS)))

    bins = (
        known.where("calibrates")
        .select(F.round(F.greatest(F.lit(-1), F.least(F.lit(2), raw("stats"))) * BINS).alias("bin"), "label")
        .groupBy("bin")
        .agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
        .orderBy("bin")
        .toPandas()
    )
    if len(bins):
        model.knots, model.levels = isotonic(bins["bin"].to_numpy() / BINS, bins["n"].to_numpy(), bins["ones"].to_numpy())
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns labels from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_tables(spark: SparkSession, docs: DataFrame, source_dir: str) -> QualityModel:
    """Fit on ``docs`` and the stored labels, leaving out the held-out fifth."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return fit_quality(docs.where(~held_out()), labels)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every stored document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    score = fit_on_tables(spark, docs, source_dir).score("text")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that score below 0.3; the others keep all their columns."""
    return docs.where(fit_on_tables(spark, docs, source_dir).score("text") >= KEEP_AT)
