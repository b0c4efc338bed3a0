"""Training documents that contain benchmark passages, found with spaced seeds.

A spaced seed is a window of words in which a fixed mask ignores some positions, so
two passages still share a seed when words at those positions were replaced. Seeds of
benchmark passages are joined with those of all documents. Both sides carry the words around
the seed, laid over each other, and the overlap counts when a stretch of 13 words agrees in
at least 11. Passages of fewer than 11 words have one seed, the whole sequence.

Before the join, a bitmap of fixed size drops the windows of documents that share no seed with
the benchmark, which are nearly all. It holds no text, and only makes the join smaller.

Words are runs of ASCII letters, digits and characters beyond ASCII, in any case, so
punctuation and layout do not matter. In scripts without spaces every character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import PUNCTUATION, UNSPACED, mix, text_words, windows
from starmart.operators.lookup import bounded_broadcast
from starmart.sources.workspace import cut_lineage

# 1 marks the words that a seed compares. Whichever two words of a stretch are replaced,
# one of the masks fits into the stretch so that it ignores both.
MASKS = ("111010111", "11011001011", "101001110011")
STRETCH = 13
AGREEING = 11
_DRAWN = np.random.Generator(np.random.PCG64(3)).integers(1, 2**63, (len(MASKS), STRETCH), dtype=np.uint64)
SEEDS = [
    np.where(np.array(list(m)) == "1", w[: len(m)] | np.uint64(1), np.uint64(0)) for m, w in zip(MASKS, _DRAWN, strict=True)
]
# Words carried on either side of where a seed begins: every stretch that can hold the seed.
BEFORE, AFTER = STRETCH - 1, 2 * STRETCH - 1
# Shorter passages than this count only as the whole of a document.
FEWEST = 5
# Bits of the map of benchmark seeds; each seed sets two.
MAP_BITS = 1 << 24


def _readable(text: str | Column) -> Column:
    """A text in lower case, with spaces around the characters of scripts that have none."""
    lower = F.lower(text)
    # Texts in ASCII alone need no search for such characters.
    unspaced = (F.octet_length(lower) > F.length(lower)) & lower.rlike(UNSPACED)
    return F.when(unspaced, F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)


def _seeds(words: np.ndarray, lengths: list[int]) -> Iterator[np.ndarray]:
    """The seeds of all windows of a text, for each mask and each length of short passages."""
    for k, mask in enumerate(SEEDS):
        yield mix(windows(words, mask) + np.uint64(k))
    for length in lengths:
        fits = length >= FEWEST or len(words) == length
        weights = _DRAWN[0][:length] | np.uint64(1)
        yield mix(windows(words, weights) + np.uint64(100 + length)) if fits else np.zeros(0, np.uint64)


def _slots(seeds: np.ndarray) -> list[np.ndarray]:
    return [(seeds >> np.uint64(shift)) & np.uint64(MAP_BITS - 1) for shift in (0, 32)]


def _rows(key: pa.RecordBatch, found: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray | None]]) -> pa.RecordBatch:
    """One row for each seed in ``found``: (row of the key, length of a short passage or 0, seeds, where they begin, words)."""
    counts = [len(seeds) for _, _, seeds, _, _ in found]
    rows = np.repeat(np.array([f[0] for f in found], np.int64), counts)
    lengths = np.repeat(np.array([f[1] for f in found], np.int64), counts)
    seeds, around, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
    for _, _, made, at, words in found:
        seeds.append(made)
        sizes.append(0 if words is None else BEFORE + AFTER)
        if words is not None:
            padded = np.concatenate([np.zeros(BEFORE, np.uint64), words, np.zeros(AFTER, np.uint64)])
            around.append(padded[at[:, None] + np.arange(BEFORE + AFTER)].ravel())
    ends = np.concatenate([[0], np.cumsum(np.repeat(np.array(sizes, np.int64), counts))])
    words_around = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(around).view(np.int64)))
    columns = [*(c.take(pa.array(rows)) for c in key.columns), pa.array(lengths), pa.array(np.concatenate(seeds).view(np.int64)), words_around]
    return pa.RecordBatch.from_arrays(columns, [*key.schema.names, "length", "seed", "around"])


def _passage_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for i, words in enumerate(text_words(batch["text"], PUNCTUATION)):
            if len(words) >= AGREEING:
                found += [(i, 0, seeds, np.arange(len(seeds)), words) for seeds in _seeds(words, [])]
            elif len(words):
                found.append((i, len(words), list(_seeds(words, [len(words)]))[-1], np.zeros(1, np.int64), None))
        yield _rows(batch.select(["item_id"]), found)


def _document_seeds(batches: Iterator[pa.RecordBatch], marked: np.ndarray, lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """The seeds of documents that the map of benchmark seeds knows."""
    kinds = [0] * len(SEEDS) + lengths
    for batch in batches:
        found = []
        for i, words in enumerate(text_words(batch["text"], PUNCTUATION)):
            for length, seeds in zip(kinds, _seeds(words, lengths), strict=True):
                at = np.arange(len(seeds))
                for slots in _slots(seeds):
                    slots = slots[at]
                    at = at[(marked[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1]
                if len(at):
                    found.append((i, length, seeds[at], at, None if length else words))
        if found:
            yield _rows(batch.select(["text_a", "text_b"]), found)


def agreeing(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two runs of words, laid over each other, agree in a long enough stretch; empty ones do."""
    whole = np.ones(len(left), bool)
    rows = np.flatnonzero(left.value_lengths().to_numpy(zero_copy_only=False) > 0)
    if len(rows):
        a, b = (x.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1) for x in (left, right))
        same = np.cumsum((a == b) & (a != 0), axis=1)
        same = np.concatenate([np.zeros((len(rows), 1), same.dtype), same], axis=1)
        whole[rows] = (same[:, STRETCH:] - same[:, :-STRETCH]).max(axis=1) >= AGREEING
    return pa.array(whole)


def _text_keys(text: str | Column) -> list[Column]:
    """128 bits that stand for a text, so that rows without an id or with a repeated one are told apart."""
    return [F.xxhash64(text), F.xxhash64(text, F.lit(1))]


def overlapping_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The distinct texts of ``docs`` that overlap benchmark items (item_id, text), with the ids of those in order.

    Texts are given by their keys, text_a and text_b. Items of fewer than 11 words must occur word for
    word, and those of fewer than 5 must be the whole text. Items without id or words match nothing.
    """
    items = benchmark.where("item_id is not null").select("item_id", _readable("text").alias("text"))
    seeds = cut_lineage(items.mapInArrow(_passage_seeds, "item_id long, length long, seed long, around array<long>"))
    lengths = sorted(r.length for r in seeds.where("length > 0").select("length").distinct().collect())
    slots = F.explode(F.array(*[F.shiftrightunsigned("seed", n).bitwiseAND(MAP_BITS - 1) for n in (0, 32)])).alias("slot")
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    marked = np.zeros(MAP_BITS // 64, np.uint64)
    for row in seeds.select(slots).groupBy((F.col("slot") / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).collect():
        marked[row.at] = row.bits & (2**64 - 1)
    a, b = _text_keys("text")
    texts = docs.select(a.alias("text_a"), b.alias("text_b"), _readable("text").alias("text"))
    hits = texts.mapInArrow(
        lambda batches: _document_seeds(batches, marked, lengths),
        "text_a long, text_b long, length long, seed long, around array<long>",
    ).drop("length")
    known = bounded_broadcast(seeds.select("item_id", "seed", F.col("around").alias("passage")))
    alike = hits.join(known, "seed").where(F.arrow_udf(agreeing, "boolean")("around", "passage"))
    return alike.groupBy("text_a", "text_b").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with the benchmark items that it overlaps: doc_id, item_ids and contaminated."""
    found = bounded_broadcast(cut_lineage(overlapping_texts(docs, benchmark)))
    a, b = _text_keys("text")
    keyed = docs.select("doc_id", a.alias("text_a"), b.alias("text_b")).join(found, ["text_a", "text_b"], "left")
    items = F.coalesce("item_ids", F.array().cast("array<long>"))
    return keyed.select("doc_id", items.alias("item_ids")).withColumn("contaminated", F.size("item_ids") > 0)


def find_contaminated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored document with the benchmark items it overlaps."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{table}.parquet") for table in ("documents", "benchmark"))
    return contaminated_documents(docs, benchmark)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that overlap a stored benchmark item."""
    found = bounded_broadcast(cut_lineage(overlapping_texts(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))))
    a, b = _text_keys(docs["text"])
    return docs.join(found, (a == found["text_a"]) & (b == found["text_b"]), "left_anti")
