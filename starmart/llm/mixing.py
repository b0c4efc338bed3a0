"""Mixtures of sources by temperature: small sources are repeated, within a limit.

A source's weight is its share of all tokens to the power of an exponent between 0
(all sources alike) and 1 (as they come). The exponent is found by bisection, as the
smallest that keeps every source's repetitions within a limit and the mixture's
entropy at or below a target. The token budget is such that the largest source is read once,
so no document is left out.

Each source is read in blocks. A block is one pass over the source in an order of its
own, and the last block stops when the source's budget is used up. Only the stopping
point of each source is looked up, so texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import UNSPACED
from starmart.operators.lookup import bounded_broadcast
from starmart.sources.workspace import cut_lineage

REPETITIONS = 2.0
# Exponents tried in one pass over the sources; four passes halve the range 16 times.
TRIED = 15
PASSES = 4
SEED = 17


def word_count(text: str | Column) -> Column:
    """Words of a text, as a measure of its tokens; null counts as none.

    In scripts without spaces between words, every character counts.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+"))
    characters = F.when(F.octet_length(text) > F.length(text), F.regexp_count(text, F.lit(UNSPACED))).otherwise(0)
    return F.coalesce(words + characters, F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, repetitions: float, entropy: float | None = None) -> float:
    """The smallest exponent that meets the limits, to within 2**-16; 1 if none does.

    ``shares`` has one row per source with its ``share`` of all tokens, above 0.
    """
    low, high = 0.0, 1.0
    log = F.ln("share")
    for number in range(PASSES):
        tried = [low + (high - low) * k / (TRIED + 1) for k in range(0 if number == 0 else 1, TRIED + 1)]
        sums = [c for t in tried for c in (F.sum(F.exp(log * t)), F.sum(F.exp(log * t) * log * t))]
        least, most, *found = shares.agg(F.min(log), F.max(log), *sums).first()
        if least is None:
            return 1.0
        for t, total, weighted in zip(tried, found[::2], found[1::2], strict=True):
            spread = math.log(total) - weighted / total
            if (most - least) * (1 - t) <= math.log(repetitions) and (entropy is None or spread <= entropy):
                high = t
                break
            low = t
        if low >= high:
            break
    return high


def mixture(docs: DataFrame, *, repetitions: float = REPETITIONS, entropy: float | None = None) -> DataFrame:
    """How often to read each source (source, tokens, weight, passes, whole, cut).

    ``docs`` has the columns key, source and tokens. A source is read ``whole`` times, and in a
    last block as far as the order value ``cut``. A source without tokens is read once.
    """
    sources = cut_lineage(docs.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    shares = sources.where("tokens > 0").select((F.col("tokens") / total).alias("share"))
    exponent = find_exponent(shares, repetitions, entropy)
    largest, scale = shares.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    share = F.col("tokens") / total
    planned = sources.select(
        "source",
        "tokens",
        (F.pow(share, F.lit(exponent)) / (scale or 1.0)).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(share / (largest or 1.0), F.lit(exponent - 1))).otherwise(1.0).alias("passes"),
    )
    planned = planned.withColumn("whole", F.floor(F.col("passes") + 1e-9))
    return planned.join(_cuts(docs, planned), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def order_value(key: Column | str, block: Column) -> Column:
    """Where a document comes in a block's order, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), block, key), 11) / float(1 << 53)


def _cuts(docs: DataFrame, planned: DataFrame) -> DataFrame:
    """The order value at which each source's last block has used its budget.

    A histogram of tokens over order values gives the range in which the budget ends, and
    the documents of that range alone are added up one by one.
    """
    bins = 1024
    plan = bounded_broadcast(
        planned.select(
            F.col("source").alias("_source"),
            F.col("whole").alias("_whole"),
            ((F.col("passes") - F.col("whole")) * F.col("tokens")).alias("_budget"),
        )
    )
    at = order_value("key", F.col("_whole"))
    placed = docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select("_source", "_budget", "tokens", at.alias("at"))
    placed = placed.where("_budget >= 1").withColumn("bin", F.floor(F.col("at") * bins))
    sizes = placed.groupBy("_source", "_budget", "bin").agg(F.sum("tokens").alias("n"))
    full = F.expr("sum(n) over (partition by _source order by bin)")
    ends = (
        sizes.withColumn("through", full)
        .where("through >= _budget")
        .groupBy("_source")
        .agg(F.min(F.struct("bin", "through", "n")).alias("end"))
        .select(F.col("_source").alias("_s"), F.col("end.bin").alias("_bin"), (F.col("end.through") - F.col("end.n")).alias("_before"))
    )
    last = placed.join(bounded_broadcast(ends), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_bin")))
    so_far = F.col("_before") + F.expr("sum(tokens) over (partition by _source order by at)")
    return last.withColumn("used", so_far).where("used <= _budget or used - tokens < _budget").groupBy("_source").agg(F.max("at").alias("cut"))


def mix_sources(docs: DataFrame, key: str, source: str, tokens: Column, **limits: float) -> DataFrame:
    """Repeat the rows of ``docs`` to the mixture; adds ``mix_block`` and ``mix_position``.

    Every row appears once or more. Reading in order of mix_position, 0 to 1, gives all sources in
    proportion to their weights at any time. A null source is a source of its own; rows
    that share a key are placed alike.
    """
    facts = cut_lineage(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), tokens.alias("tokens")))
    plan = cut_lineage(mixture(facts, **limits).select(F.struct("source", "passes", "whole", "cut").alias("_plan")))
    # An order value depends on the block, so the last block is decided by its own.
    again = order_value(docs[key], F.col("_plan.whole")) <= F.col("_plan.cut")
    blocks = F.col("_plan.whole") + F.coalesce(again, F.lit(False)).cast("long")
    joined = docs.join(bounded_broadcast(plan), docs[source].eqNullSafe(F.col("_plan.source")))
    repeated = joined.withColumn("mix_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    position = (F.col("mix_block") + order_value(docs[key], F.col("mix_block"))) / F.greatest("_plan.passes", F.lit(1.0))
    return repeated.withColumn("mix_position", F.least(position, F.lit(1.0))).drop("_plan")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored document as often as the mixture reads it: doc_id, source, block and position."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    mixed = mix_sources(docs, "doc_id", "source", word_count("text"))
    return mixed.select("doc_id", "source", F.col("mix_block").alias("block"), F.col("mix_position").alias("position"))


def repeat_to_mixture(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents, those of smaller sources repeated up to twice so that all sources weigh in."""
    # Packed into one value, the columns may have any name.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select("doc_id", "source", "text", row.alias("row"))
    return mix_sources(packed, "doc_id", "source", word_count("text")).select("row.*")
