"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures.

Documents are compared as sets of five-word shingles. The steps:

1. Each text is reduced to its set's size, a 128-bit fingerprint of the set and its
   signature's posting keys. Equal sets collapse to one representative.
2. Representatives are posted under (coordinate, value) pairs, several coordinates to a
   key, so that a list holds only documents which agree on that whole prefix. Lists
   with the same members under several keys are kept once, so their merge is skipped.
3. Inside a list, collisions over all coordinates are counted. Pairs that reach the
   match threshold, and are not connected yet, are confirmed on their full sets.
   A long list is split into blocks and every pair of blocks is compared.
4. Connected components of the confirmed links give the groups.

A list yields at most one link per member, however many pairs are alike in it.

The least similarity, intersection over union in hundredths, sets the length of a prefix
and the collisions asked for, so that pairs at any such limit are found as reliably.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import mix, shingles, text_words
from starmart.operators.components import connected_components
from starmart.sources.workspace import cut_lineage

COORDINATES = 64
# How often a pair at the least similarity may share no posting key, or too few coordinates.
UNPOSTED = 1e-5
UNMATCHED = 2.5e-6
# Documents that share this much are near duplicates, and a corpus keeps one of those that share CORPUS_SIMILARITY.
SIMILARITY = 85
CORPUS_SIMILARITY = 80
# Lists longer than this are compared block by block.
BLOCK = 512

_SEEDS = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def prefix_length(similarity: int) -> int:
    """The most coordinates to a posting key with which pairs at ``similarity`` still meet in a list."""
    share = similarity / 100
    lengths = range(1, COORDINATES + 1)
    return max((n for n in lengths if (1 - share**n) ** (COORDINATES // n) <= UNPOSTED), default=1)


def least_matches(similarity: int) -> int:
    """The number of equal coordinates that pairs at ``similarity`` practically always reach."""
    share, below = similarity / 100, 0.0
    for n in range(COORDINATES):
        below += math.comb(COORDINATES, n) * share**n * (1 - share) ** (COORDINATES - n)
        if below > UNMATCHED:
            return n
    return COORDINATES


def signature(members: np.ndarray) -> np.ndarray:
    """The smallest of each coordinate's hashes over a set of shingles."""
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(members), 1 << 14):
        hashes = (members[at : at + (1 << 14), None] * _SEEDS) >> np.uint64(32)
        np.minimum(least, hashes.min(axis=0).astype(np.uint32), out=least)
    return least


def posting_keys(coordinates: np.ndarray, prefix: int) -> np.ndarray:
    """One key for each full run of ``prefix`` coordinates and their values."""
    runs = coordinates[: len(coordinates) // prefix * prefix].astype(np.uint64).reshape(-1, prefix)
    keys = np.arange(len(runs), dtype=np.uint64)
    for k in range(prefix):
        keys = mix(keys + runs[:, k])
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], prefix: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, left, right, keys = [], [], [], []
        for words in text_words(batch["text"]):
            members = np.unique(shingles(words))
            sizes.append(len(members))
            left.append(members.sum(dtype=np.uint64).view(np.int64))
            right.append(mix(members + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))
            keys.append(posting_keys(signature(members), prefix) if len(members) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, left, right)), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per list and block pair that a document takes part in, with its full set."""
    for batch in batches:
        for i, words in enumerate(text_words(batch["text"])):
            members = np.unique(shingles(words))
            lists = batch["lists"][i].values
            n = len(lists)
            yield pa.RecordBatch.from_arrays(
                [
                    *(lists.field(k) for k in ("list", "low", "high", "block")),
                    pa.array([batch["doc_id"][i].as_py()] * n, pa.int64()),
                    pa.array([members.tobytes()] * n, pa.binary()),
                ],
                ["list", "low", "high", "block", "doc_id", "members"],
            )


class Forest:
    """Disjoint sets over 0..n-1."""

    def __init__(self, n: int) -> None:
        self.up = np.arange(n)

    def roots(self) -> np.ndarray:
        while not np.array_equal(self.up, above := self.up[self.up]):
            self.up = above
        return self.up

    def join(self, a: int, others: np.ndarray) -> None:
        roots = self.roots()
        touched = np.append(roots[others], roots[a])
        roots[touched] = touched.min()


def confirmed_links(sets: list[np.ndarray], left: np.ndarray, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links between sets that are alike, enough to connect all that are connected.

    ``left`` marks the sets of the first block when two blocks are compared with each
    other; only pairs across the blocks count then. With no set or all sets marked,
    every pair counts.
    """
    coordinates = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    across = left.any() and not left.all()
    matches = least_matches(similarity)
    forest, links = Forest(len(sets)), []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        if across:
            rest = rest[left[rest] != left[i]]
        roots = forest.roots()
        rest = rest[roots[rest] != roots[i]]
        lengths = np.minimum(sizes[rest], sizes[i]) * 100 >= similarity * np.maximum(sizes[rest], sizes[i])
        rest = rest[lengths]
        rest = rest[(coordinates[rest] == coordinates[i]).sum(axis=1) >= matches]
        if not len(rest):
            continue
        every = np.concatenate([sets[j] for j in rest])
        at = np.minimum(np.searchsorted(sets[i], every), sizes[i] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        common = np.add.reduceat((sets[i][at] == every).astype(np.int64), starts)
        alike = rest[100 * common >= similarity * (sizes[i] + sizes[rest] - common)]
        if len(alike):
            alike = alike[np.unique(roots[alike], return_index=True)[1]]
            links += [(i, int(j)) for j in alike]
            forest.join(i, alike)
    return links


def _links(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Links of every list in a partition that is sorted by list and block pair."""

    def linked(key: tuple, rows: list[tuple]) -> pa.RecordBatch:
        ids = [r[0] for r in rows]
        left = np.array([key[1] != key[2] and r[1] == key[1] for r in rows])
        found = confirmed_links([r[2] for r in rows], left, similarity)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[a] for a, _ in found], pa.int64()), pa.array([ids[b] for _, b in found], pa.int64())], ["src", "dst"]
        )

    current, rows = None, []
    for batch in batches:
        keys = zip(*(batch[c].to_pylist() for c in ("list", "low", "high")), strict=True)
        for i, key in enumerate(keys):
            if key != current:
                if len(rows) > 1:
                    yield linked(current, rows)
                current, rows = key, []
            members = np.frombuffer(batch["members"][i].as_py(), np.uint64)
            rows.append((batch["doc_id"][i].as_py(), batch["block"][i].as_py(), members))
    if len(rows) > 1:
        yield linked(current, rows)


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of every document (doc_id, text): n_shingles, component_id and kept.

    Two documents are linked when their shingle sets share at least ``similarity`` % of their union;
    component_id is the smallest doc_id that links lead to, and ``kept`` marks that
    document. A text without words, or null, has no shingles and no links. Rows that
    repeat a doc_id stay, and what resembles one of their texts may link to all. A row
    without doc_id is kept, with the group of equal sets if there is one, else null.
    """
    docs = docs.select("doc_id", "text")
    prefix = prefix_length(similarity)
    sketches = cut_lineage(
        docs.mapInArrow(lambda b: _sketches(b, prefix), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")
    )
    classes = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"))
    )
    classes = cut_lineage(classes)
    postings = classes.select("first_id", F.explode("keys").alias("key"))
    one = F.xxhash64("first_id")
    lists = (
        postings.groupBy("key")
        .agg(F.count("*").alias("n"), F.bit_xor(one).alias("x"), F.min("first_id").alias("least"))
        .where("n > 1")
        .select("key", F.xxhash64("n", "x", "least").alias("list"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("first_id", F.lit(1)), F.col("blocks"))
    placed = postings.join(lists, "key").select("first_id", "list", "blocks", block.alias("block")).distinct()
    pairs = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "first_id",
        F.struct("list", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block").alias("l"),
    )
    wanted = pairs.groupBy("first_id").agg(F.collect_list("l").alias("lists"))
    posted = docs.join(wanted, F.col("doc_id") == F.col("first_id")).select("doc_id", "text", "lists")
    members = posted.mapInArrow(_members, "list long, low long, high long, block long, doc_id long, members binary")
    keys = ["list", "low", "high"]
    sorted_members = members.repartition(*keys).sortWithinPartitions(*keys)
    links = sorted_members.mapInArrow(lambda b: _links(b, similarity), "src long, dst long")
    labels = connected_components(links).select(F.col("id").alias("first_id"), "label")
    known = sketches.select("doc_id", "n_shingles", "set_a", "set_b")
    grouped = known.join(classes.drop("keys"), ["set_a", "set_b"], "left").join(labels, "first_id", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("label", "first_id", "doc_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", group.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop every document but the first of each near-duplicate group; repeated rows of that one stay."""
    dropped = near_duplicate_groups(docs, CORPUS_SIMILARITY).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
