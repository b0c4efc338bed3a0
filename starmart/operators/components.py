"""Connected components and one-edit neighbourhoods, as iterated DataFrame joins.

Components are found by contracting the graph. In each round every vertex joins the first
vertex of its neighbourhood in an order drawn anew for that round, links are carried over to
the vertices that are left, and links that became loops or repeats go. About a third of the
vertices or more disappear in a round, whatever the graph looks like, so the joined rows
shrink from round to round, and long chains take few rounds. In the end the rounds' moves
are put together, from the last one back. Only one number per round, the links left, reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.workspace import cut_lineage


def _undirected(src: str, dst: str) -> list[Column]:
    return [F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")]


def contracted(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """One round: where each vertex (``id``) moves (``to``), and the distinct links between what is left.

    ``links`` has distinct pairs ``src`` < ``dst``; ``seed`` draws the order of the vertices.
    """

    def place(vertex: str) -> Column:
        return F.struct(F.xxhash64(vertex, F.lit(seed)).alias("at"), F.col(vertex).alias("id"))

    both = links.union(links.select("dst", "src"))
    moves = both.groupBy(F.col("src").alias("id")).agg(F.min(place("dst")).alias("first"))
    moves = cut_lineage(moves.select("id", F.least("first", place("id"))["id"].alias("to")))
    source = moves.select(F.col("id").alias("src"), F.col("to").alias("a"))
    target = moves.select(F.col("id").alias("dst"), F.col("to").alias("b"))
    left = links.join(source, "src").where("a is not null").join(target, "dst").where("a <> b")
    return moves, cut_lineage(left.select(*_undirected("a", "b")).distinct())


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Component label of every vertex: the smallest vertex id in its component.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``vertices`` (column
    ``id``) adds isolated vertices. Ids may be of any orderable type.
    """
    edges = cut_lineage(edges.select(*_undirected("src", "dst")).distinct())
    links, moves = edges.where("src <> dst"), []
    while not links.isEmpty():
        moved, links = contracted(links, len(moves))
        moves.append(moved)
    alone = edges.where("src = dst").select(F.col("src").alias("id"))
    if vertices is not None:
        alone = alone.union(vertices.select("id"))
    alone = alone.distinct()
    if not moves:
        return alone.select("id", F.col("id").alias("label"))
    ends = moves.pop()
    while moves:
        # Whoever moved to a vertex that moved on later ends where that one ends.
        further = ends.select(F.col("id").alias("to"), F.col("to").alias("end"))
        ends = moves.pop().join(further, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    ends = cut_lineage(ends)
    labels = ends.join(ends.groupBy("to").agg(F.min("id").alias("label")), "to").select("id", "label")
    return labels.unionByName(alone.join(labels, "id", "left_anti").select("id", F.col("id").alias("label")))


def one_edit_links(nodes: DataFrame, value: str) -> DataFrame:
    """Links (``src``, ``dst``) that connect exactly the values one edit apart.

    Two distinct strings are one substitution apart when deleting the same
    position from both gives the same string; each such (position, remainder)
    becomes a hub vertex linked to its strings, so no pair list is ever built.
    One insertion or deletion apart means deleting one character of the longer
    gives the shorter; those are linked directly. Vertex ids are strings:
    ``"v:" + value`` for values and ``"h:…"`` for hubs.
    """
    positions = nodes.select(
        F.col(value).alias("_sm_s"), F.explode(F.sequence(F.lit(1), F.length(value))).alias("_sm_i")
    )
    deleted = positions.select(
        "_sm_s",
        "_sm_i",
        F.concat(F.expr("substring(_sm_s, 1, _sm_i - 1)"), F.expr("substring(_sm_s, _sm_i + 1)")).alias("_sm_rest"),
    )
    vid = F.concat(F.lit("v:"), F.col("_sm_s"))
    hub = F.concat(F.lit("h:"), F.col("_sm_i").cast("string"), F.lit(":"), F.col("_sm_rest"))
    substitutions = deleted.select(vid.alias("src"), hub.alias("dst"))
    shorter = nodes.select(F.col(value).alias("_sm_rest"))
    indels = deleted.join(shorter, "_sm_rest").select(vid.alias("src"), F.concat(F.lit("v:"), F.col("_sm_rest")).alias("dst"))
    return substitutions.union(indels)
