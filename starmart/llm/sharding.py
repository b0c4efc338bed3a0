"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: linked documents start scattered, and in every round each
one asks to move to the shard where most of its neighbours are. Neighbours with the same
wish form a block. Every round seats all blocks anew, the largest first, so full shards
exchange rows and a block finds another shard when the wished one has no seats for all
of it. Only blocks that fit nowhere are split. Rounds go on while they bring linked
documents together. Documents without links then fill the remaining seats, which makes
the counts exact. Everything is joins, aggregations and windows; per round, the number of
blocks of each size reaches the driver, which grows with the square root of the rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.running import running_position
from starmart.sources.workspace import cut_lineage

SHARDS = 16


def _pick(values: list[float], index: Column) -> Column:
    """The value at a computed position of a short list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int") + 1)


def _by_shard(df: DataFrame, shards: int, column: str = "shard") -> list[int]:
    counts = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def seat_blocks(blocks: Iterable[tuple[int, int, int]], seats: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Seats for blocks, given as (wished shard, rows in a block, number of blocks).

    Returns (wish, size, begin, end, shard): the rows of all blocks with one wish and size
    are counted through, and those from ``begin`` to before ``end`` go to ``shard``. Fewer
    blocks than there are shards find no shard with room for all of their rows; these are
    split over the emptiest ones. A block larger than a shard is split before others are
    seated, so it fills whole shards and does not spread over all of them.
    """
    room, plan, late = list(seats), [], []

    def split(wish: int, size: int, begin: int, rows: int) -> None:
        while rows:
            some = min(rows, most := max(room))
            shard = room.index(most)
            plan.append((wish, size, begin, begin + some, shard))
            room[shard] -= some
            begin, rows = begin + some, rows - some

    for size, same in groupby(sorted(blocks, key=lambda b: (-b[1], b[0])), key=lambda b: b[1]):
        whole: Counter[tuple[int, int]] = Counter()
        left = {}
        for wish, _, n in same:
            whole[wish, wish] = stay = min(n, room[wish] // size)
            room[wish] -= stay * size
            left[wish] = n - stay
        for wish, n in left.items():
            while n and (most := max(room)) >= size:
                # A part of what fits, so that the blocks spread over all shards with room.
                some = min(n, max(1, most // size // len(room)))
                shard = room.index(most)
                whole[wish, shard] += some
                room[shard] -= some * size
                n -= some
            left[wish] = n
        at = dict.fromkeys(left, 0)
        for (wish, shard), n in whole.items():
            plan.append((wish, size, at[wish], at[wish] + n * size, shard))
            at[wish] += n * size
        rest = [(wish, size, at[wish], n * size) for wish, n in left.items() if n]
        if size > max(seats):
            for block in rest:
                split(*block)
        else:
            late += rest
    for block in late:
        split(*block)
    return plan


def _seated(wishes: DataFrame, linked: int, seats: list[int]) -> DataFrame:
    """The shard (node, lead, shard) of every row of ``wishes`` (node, lead, wish)."""
    blocks = cut_lineage(wishes.groupBy("lead", "wish").agg(F.count("*").alias("size")))
    plan = seat_blocks([tuple(r) for r in blocks.groupBy("wish", "size").count().collect()], seats)
    names = ["wish", "size", "begin", "end", "shard"]
    columns = [pa.array(c, pa.int64()) for c in zip(*plan, strict=True)]
    ranges = wishes.sparkSession.createDataFrame(pa.table(columns, names)).withColumn("shard", F.col("shard").cast("int"))
    before = running_position(blocks, ["wish", "size"], "lead", linked).withColumnRenamed("position", "before")
    rows = running_position(wishes, ["lead", "wish"], "node", linked).join(before, ["lead", "wish"])
    turn = F.col("before") * F.col("size") + F.col("position")
    rows = rows.withColumn("turn", turn).join(F.broadcast(ranges), ["wish", "size"])
    return rows.where("turn >= begin and turn < end").select("node", "lead", "shard")


def propagate(links: DataFrame, seats: list[int]) -> DataFrame:
    """The shard (node, shard) of every linked node; no shard gets more than its ``seats``.

    ``links`` lists memberships (node, link): nodes that share a link are neighbours, so a
    pair is a link of two and a group of any size needs one row per member.
    """
    start = F.pmod(F.xxhash64("node"), F.lit(len(seats))).cast("int")
    state = cut_lineage(links.groupBy("node").agg(F.min("link").alias("lead")).withColumn("shard", start))
    linked = state.count()
    if not linked:
        return state.select("node", "shard")

    def pairs(tallies: DataFrame) -> int:
        """Neighbours in one shard, counted as ordered pairs."""
        n = F.col("n").cast("decimal(19,0)")
        return int(tallies.agg(F.sum((n * n).cast("decimal(38,0)"))).first()[0])

    def tally(state: DataFrame) -> DataFrame:
        return cut_lineage(links.join(state, "node").groupBy("link", "shard").agg(F.count("*").alias("n")))

    tallies, together = tally(state), 0
    most = pairs(tallies.groupBy("link").agg(F.sum("n").alias("n")))
    while together < most:
        heard = tallies.groupBy("link").agg(F.collect_list(F.struct("shard", "n")).alias("votes"))
        votes = links.join(state.select("node", "lead"), "node").join(heard, "link")
        # Neighbours see the same order of equally popular shards, so two do not just swap places.
        tie = F.xxhash64("lead", "shard")
        wishes = (
            votes.select("node", "lead", F.inline("votes"))
            .groupBy("node", "lead", "shard")
            .agg(F.sum("n").alias("n"))
            .groupBy("node", "lead")
            .agg(F.max_by("shard", F.struct("n", tie)).alias("wish"))
        )
        moved = cut_lineage(_seated(cut_lineage(wishes), linked, seats))
        tallies = tally(moved)
        if (now := pairs(tallies)) <= together:
            break
        state, together = moved, now
    return state.select("node", "shard")


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``nodes`` (unique long column node).

    Shard sizes differ by one row at most; slots count from 0 without gaps in each shard.
    """
    rows = nodes.count()
    free = shards
    seats = [rows // shards + (s < rows % shards) for s in range(shards)]
    placed = nodes.join(propagate(links, seats), "node", "left")
    placed = cut_lineage(placed.withColumn("shard", F.coalesce("shard", F.lit(free))))
    kept = _by_shard(placed, shards)
    at = running_position(placed, ["shard"], "node", rows)
    seated = F.col("shard") < free
    # Rows without links take the seats that are left, shard by shard.
    turn = F.col("position")
    opened = [0]
    for s, k in zip(seats, kept, strict=True):
        opened.append(opened[-1] + s - k)
    target = sum(((turn >= F.lit(o)).cast("int") for o in opened[1:-1]), F.lit(0))
    shifts = [k - o for k, o in zip(kept, opened, strict=False)]
    return at.select(
        *nodes.columns,
        F.when(seated, F.col("shard")).otherwise(target).cast("int").alias("shard"),
        F.when(seated, F.col("position")).otherwise(turn + _pick(shifts, target)).cast("long").alias("slot"),
    )


def shard_by_text(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text), with equal texts as links.

    Returns doc_id, size (UTF-8 bytes plus one; null counts as none), text_crc32,
    shard and slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_hash"),
    )
    facts = cut_lineage(facts.withColumn("node", F.monotonically_increasing_id()))
    key = ["_hash", "text_crc32", "size"]
    repeated = facts.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1")
    links = cut_lineage(
        facts.join(repeated, key).select("node", F.xxhash64(*key).alias("link"))
    )
    return balanced_shards(facts.drop("_hash"), links, shards).drop("node")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put every stored document into one of 16 shards whose row counts differ by one at most."""
    placed = shard_by_text(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def add_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their ``shard`` and ``slot``; earlier columns of these names are replaced."""
    # Packed into one value, the columns may have any name.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    marked = docs.select("doc_id", F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("_crc"), row.alias("row"))
    placed = shard_by_text(docs).select("doc_id", F.col("text_crc32").alias("_crc"), F.struct("shard", "slot").alias("place"))
    # Texts meet their places in one shuffle; a join on the copies' numbers would send every text again.
    both = marked.unionByName(placed, allowMissingColumns=True).repartition("doc_id", "_crc")
    alike = Window.partitionBy("doc_id", "_crc", F.col("place").isNull()).orderBy("_crc")
    numbered = both.withColumn("_copy", F.row_number().over(alike))
    place = F.max("place").over(Window.partitionBy("doc_id", "_crc", "_copy"))
    return numbered.withColumn("place", place).where("row is not null").select("row.*", "place.*")
