"""Refreshing the whole star without renumbering it.

A plain refresh numbers every member by first appearance, so a file that arrives late can
move all keys, and whatever stored a key elsewhere then points to another member. Here the
members of the published star keep their keys, in all four dimensions, and only members that
are not in it yet get the next ones. The fact is rebuilt from all rows with those keys. A
refresh over the same rows again stores the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dimensions import stored_dimension, with_place
from starmart.operators.filters import filter_computed
from starmart.plans.incremental import DIMENSIONS, new_members, with_derived
from starmart.plans.registrations import ROW_ORDER, STAR_INPUT_COLUMNS, STAR_TABLES, _prepared, resolve_fact
from starmart.plans.warehouse import COUNTS_SCHEMA
from starmart.sources.storage import current_run, publish_tables, read_published

NATURAL_ATTRIBUTES = tuple(dict.fromkeys(a for _, attributes in DIMENSIONS.values() for a in attributes))


def refresh_keeping_keys(raw: DataFrame, target: str) -> DataFrame:
    """Rebuild and publish the five star tables under ``target``; members stored there keep their keys.

    Members that no row has any more stay, so their keys are never given to others. Returns
    table_name, rows_read and rows_written for each table. A run that stops changes nothing.
    """
    spark = raw.sparkSession
    published = current_run(spark, target) is not None
    prepared = _prepared(raw).select(*STAR_INPUT_COLUMNS).persist()
    try:
        rows_read = prepared.count()
        placed = with_place(prepared, ROW_ORDER)

        def dimension(name: str) -> DataFrame:
            key, attributes = DIMENSIONS[name]
            rows = placed
            if name == "dim_time":
                rows = filter_computed(placed, "fecha_proceso").withColumnRenamed("fecha_proceso", "fecha")
            stored = read_published(spark, target, name) if published else None
            added = with_derived(name, new_members(stored, rows, attributes, key))
            return added if stored is None else stored.unionByName(added)

        def fact(stored: Mapping[str, DataFrame]) -> DataFrame:
            return resolve_fact(prepared, *[stored_dimension(stored[name]) for name in DIMENSIONS])

        steps = [(name, lambda _, name=name: dimension(name)) for name in DIMENSIONS]
        _, written = publish_tables(spark, target, [*steps, ("fact_registrations", fact)])
    finally:
        prepared.unpersist()
    return spark.createDataFrame([(name, rows_read, written[name]) for name in STAR_TABLES], COUNTS_SCHEMA)


def members_with_registrations(star: Mapping[str, DataFrame]) -> DataFrame:
    """Every member of a stored star: its dimension, key, natural attributes and number of fact rows."""
    fact, members = star["fact_registrations"], []
    for name, (key, attributes) in DIMENSIONS.items():
        counted = fact.groupBy(F.col(key).alias("member_key")).agg(F.count("*").alias("registrations"))
        rows = star[name].select(F.col(key).alias("member_key"), *attributes).join(counted, "member_key", "left")
        registrations = F.coalesce("registrations", F.lit(0).cast("long")).alias("registrations")
        members.append(rows.select(F.lit(name.removeprefix("dim_")).alias("dimension"), "member_key", *attributes, registrations))
    whole = members[0]
    for rows in members[1:]:
        whole = whole.unionByName(rows, allowMissingColumns=True)
    return whole.select("dimension", "member_key", *NATURAL_ATTRIBUTES, "registrations")
