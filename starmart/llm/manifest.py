"""A Merkle manifest of a document table: one root digest, and a proof for every document.

The documents of a source are the leaves of a tree, in order of doc_id. Runs of three
neighbours become one node until one is left, the source's root; the roots of all sources,
in order, are the leaves of one more tree. A document's proof is the list of digests beside
its way up: with them, whoever holds the document alone can recompute the root.

Every node is labelled with the interval of leaf ranks that it covers. Intervals nest, so an
ancestor is found by containment, and a node's siblings are what its parent's interval
holds besides its own. Levels are joined in buckets of six: the leaves under one node six
levels up form a block, which is climbed, and later given its proofs, in one small group. No
group grows with a source, and each level up leaves a 729th of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.lookup import bounded_broadcast
from starmart.operators.ranking import sequence_number
from starmart.sources.workspace import cut_lineage

RUN = 3
# Levels that one block spans.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "tree long, leaves long, low long, high long, digest string"
_WAY = "tree long, low long, before array<string>, after array<string>, subroot string"


def record_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of fields in order, each as its length in bytes, a colon and its value, or ``-`` for null."""

    def written(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[written(f) for f in fields]), 256)


def joined_digest(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def height(leaves: int) -> int:
    """How many levels lie above the leaves."""
    levels = 0
    while RUN**levels < leaves:
        levels += 1
    return levels


def climb(digests: dict[int, str], width: int, levels: int) -> list[dict[int, str]]:
    """The nodes of a block, level by level, each keyed by where its interval begins.

    ``digests`` are the lowest nodes in order; each covers ``width`` leaf ranks.
    """
    block = [digests]
    for _ in range(levels):
        width *= RUN
        runs: dict[int, list[str]] = {}
        for low, digest in block[-1].items():
            runs.setdefault(low - low % width, []).append(digest)
        block.append({low: joined_digest(run) for low, run in runs.items()})
    return block


def _block(nodes: pa.Table, step: int) -> tuple[list[int], list[dict[int, str]]]:
    """Where the lowest nodes of a block begin, row by row, and all of its nodes."""
    lows = nodes["low"].to_pylist()
    digests = dict(sorted(zip(lows, nodes["digest"].to_pylist(), strict=True)))
    levels = min(LEVELS, height(nodes["leaves"][0].as_py()) - LEVELS * step)
    return lows, climb(digests, RUN ** (LEVELS * step), max(levels, 0))


def _block_key(step: int) -> list[Column]:
    """The tree, and where the interval of the node above the block begins."""
    return [F.col("tree"), (F.col("low") - F.col("low") % RUN ** (LEVELS * (step + 1))).alias("start")]


def _tops(nodes: DataFrame, step: int) -> DataFrame:
    """The one node above every block."""

    def top(rows: pa.Table) -> pa.Table:
        ((low, digest),) = _block(rows, step)[1][-1].items()
        tree, leaves = rows["tree"][0].as_py(), rows["leaves"][0].as_py()
        high = min(low + RUN ** (LEVELS * (step + 1)), leaves)
        return pa.Table.from_pylist([{"tree": tree, "leaves": leaves, "low": low, "high": high, "digest": digest}])

    return nodes.groupBy(*_block_key(step)).applyInArrow(top, _NODE)


def _climbed(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The leaves of all trees, then the nodes over their blocks, and so on up to one root for each tree."""
    steps = [leaves]
    for step in range(max(1, -(-height(most) // LEVELS))):
        steps.append(cut_lineage(_tops(steps[-1], step)))
    return steps


def ways_up(children: dict[int, str], width: int, above: dict[int, tuple]) -> dict[int, tuple]:
    """For each node, the digests beside its way to the root, those before it and those after it.

    ``above`` has the ways of the parents, whose intervals are ``width`` long. What a parent's
    interval holds besides a node's own interval are the node's siblings.
    """
    ways = {}
    for low in children:
        parent = low - low % width
        inside = [k for k in range(parent, parent + width, width // RUN) if k in children]
        before = "".join(children[k] for k in inside if k < low)
        after = "".join(children[k] for k in inside if k > low)
        ways[low] = ([before, *above[parent][0]], [after, *above[parent][1]])
    return ways


def _with_ways(nodes: DataFrame, above: DataFrame, step: int) -> DataFrame:
    """Add each node's way to the root, given the ways of the nodes above the blocks."""
    names = nodes.columns
    added = StructType.fromDDL("before array<string>, after array<string>, subroot string")

    def place(rows: pa.Table, over: pa.Table) -> pa.Table:
        lows, block = _block(rows, step)
        ways = dict.fromkeys(block[-1], (over["before"][0].as_py(), over["after"][0].as_py()))
        for level in range(len(block) - 2, -1, -1):
            ways = ways_up(block[level], RUN ** (LEVELS * step + level + 1), ways)
        sides = [pa.array([ways[low][side] for low in lows], pa.list_(pa.string())) for side in (0, 1)]
        subroot = pa.array(over["subroot"].to_pylist() * len(lows), pa.string())
        return pa.table([*(rows[n] for n in names), *sides, subroot], names=[*names, *added.names])

    schema = StructType([*nodes.schema.fields, *added.fields])
    return nodes.groupBy(*_block_key(step)).cogroup(above.groupBy(*_block_key(step))).applyInArrow(place, schema)


def _descended(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ways to the root, from the way of each tree's own root."""
    for step in range(len(steps) - 2, -1, -1):
        above = _with_ways(steps[step], above, step)
    return above


def prove(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root``, ``before`` and ``after`` to leaves (source, doc_id, leaf and others).

    ``before`` and ``after`` hold, level by level up to the root, the joined digests of the
    siblings on either side. Null sources form a source of their own, which comes first, as do
    null ids within a source. Repeated rows are leaves of their own, side by side. An empty table
    gives an empty one.
    """
    spark, given = leaves.sparkSession, leaves.columns
    leaves = cut_lineage(leaves)
    order = ["source", "doc_id", "leaf", *(c for c in given if c not in ("source", "doc_id", "leaf"))]
    placed = sequence_number(leaves, order, "place", rows=leaves.count(), single_task_max_rows=0)
    sources = placed.groupBy(F.col("source").alias("of")).agg(F.min("place").alias("first"), F.count("*").alias("leaves"))
    sources = cut_lineage(sequence_number(cut_lineage(sources), ["of"], "tree"))
    count, most = sources.agg(F.count("*"), F.coalesce(F.max("leaves"), F.lit(0))).first()
    low = F.col("place") - F.col("first")
    nodes = placed.join(bounded_broadcast(sources), F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "leaves", low.alias("low"), (low + 1).alias("high"), F.col("leaf").alias("digest"), *given
    )
    steps = _climbed(nodes, most)
    tops = steps[-1].select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(count).cast("long").alias("leaves"),
        (F.col("tree") - 1).alias("low"),
        F.col("tree").alias("high"),
        "digest",
    )
    upper = _climbed(tops, count)
    root = upper[-1].first()
    start = spark.createDataFrame([(0, 0, [], [], None)] if root else [], _WAY)
    subroots = _descended(upper, start).select(
        (F.col("low") + 1).alias("tree"), F.lit(0).cast("long").alias("low"), "before", "after", F.col("digest").alias("subroot")
    )
    proven = _descended(steps, cut_lineage(subroots))
    return proven.select(*given, "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "before", "after")


def fold(digest: str, before: str, after: str) -> Column:
    """The root that follows from a document's digest and the digests beside its way up."""
    ways = F.arrays_zip(F.col(before).alias("b"), F.col(after).alias("a"))
    return F.aggregate(ways, F.col(digest), lambda made, way: F.sha2(F.concat(way["b"], made, way["a"]), 256))


def verify_documents(docs: DataFrame, received: str | Column) -> DataFrame:
    """Check texts that were received against the manifest of the documents they should be.

    ``docs`` has FIELDS, of any value or null; other columns do not matter. Returns for each row
    doc_id, leaf, subroot, root, proof_sha256 (a digest of all siblings on the way up), folded_root,
    which follows from the received text, and whether that is the root.
    """
    original = record_digest(FIELDS)
    arrived = record_digest([*FIELDS[:-1], received])
    proven = prove(docs.select("source", "doc_id", original.alias("leaf"), arrived.alias("arrived")))
    siblings = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    checked = proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold("arrived", "before", "after").alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
