"""Incremental loads: merging delivery files into stored tables.

* The vehicle dimension is extended, never renumbered: members already stored
  keep their keys and new members get the next keys in order of first
  appearance. A log of merged files makes a repeated merge a no-op.
* Every load of the fact is stored apart, and a log names its delivery files. A
  file's rows are those of its newest load, so reloading a file replaces them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import FIRST_SEEN, distinct_first_seen
from starmart.operators.lookup import bounded_broadcast
from starmart.operators.ranking import sequence_number
from starmart.plans.registrations import (
    FACT_COLUMNS,
    ROW_ORDER,
    TECHNOLOGY_ATTRIBUTES,
    VEHICLE_ATTRIBUTES,
    _prepared,
    build_star,
    calendar_columns,
    displacement_class,
    province_code,
    province_name,
)
from starmart.sources.storage import APPEND, REPLACE, read_stored, write_table
from starmart.sources.tables import read_registrations
from starmart.sources.workspace import cut_lineage, run_folder

VEHICLE_COLUMNS = ("vehiculo_key", *VEHICLE_ATTRIBUTES)
VEHICLE_SCHEMA = "vehiculo_key long, " + ", ".join(f"{c} string" for c in VEHICLE_ATTRIBUTES)
LOAD_LOG = "lote string, load long"


# The key and the natural attributes of each dimension.
DIMENSIONS = {
    "dim_vehicle": ("vehiculo_key", VEHICLE_ATTRIBUTES),
    "dim_technology": ("tecnologia_key", TECHNOLOGY_ATTRIBUTES),
    "dim_location": ("ubicacion_key", ("canton",)),
    "dim_time": ("tiempo_key", ("fecha",)),
}


def with_derived(name: str, members: DataFrame) -> DataFrame:
    """Members of a dimension with the attributes that follow from their natural ones."""
    if name == "dim_technology":
        return members.withColumn("categoria_cilindraje", displacement_class(F.col("cilindraje")))
    if name == "dim_location":
        return members.withColumn("provincia_codigo", province_code(F.col("canton"))).withColumn(
            "provincia_nombre", province_name(F.col("canton"))
        )
    if name == "dim_time":
        cal = calendar_columns(F.col("fecha"))
        return members.select("*", *[e.alias(n) for n, e in cal.items()])
    return members


def new_members(
    stored: DataFrame | None, increment: DataFrame, attributes: Sequence[str], key: str
) -> DataFrame:
    """Members of ``increment`` not yet in ``stored``, keyed after the largest stored key.

    ``increment`` is cleaned rows carrying the row order columns. New members
    are numbered in order of their first row; null attributes match null. Members are
    found in one pass over the rows and then kept, and the stored ones are compared with
    them by shuffling both, so neither passes through the driver.
    """
    members = cut_lineage(distinct_first_seen(increment, attributes, ROW_ORDER))
    offset = 0
    if stored is not None:
        known = stored.select(*[F.col(a).alias(f"_k_{a}") for a in attributes])
        cond = [F.col(a).eqNullSafe(F.col(f"_k_{a}")) for a in attributes]
        members = members.join(known.hint("merge"), cond, "left_anti")
        offset = stored.agg(F.max(key)).first()[0] or 0
    numbered = sequence_number(members, [FIRST_SEEN, *attributes], "_sm_seq")
    return numbered.select((F.col("_sm_seq") + F.lit(offset)).cast("long").alias(key), *attributes)


def merge_vehicle_files(raw: DataFrame, dim_path: str, log_path: str) -> int:
    """Merge the delivery files of ``raw`` that are not in the merge log yet; return the number of new members.

    All of them are merged in one pass. Members are numbered in order of arrival,
    file and line, so the keys are those of merging one file at a time. If a run stops
    between storing members and logging, the rerun finds the members stored and adds none again.
    """
    spark = raw.sparkSession
    merged = read_stored(spark, log_path, "lote string")
    waiting = cut_lineage(raw.select("lote").distinct().join(merged, "lote", "left_anti"))
    rows = raw.join(bounded_broadcast(waiting), "lote", "left_semi")
    stored = read_stored(spark, dim_path, VEHICLE_SCHEMA)
    added = new_members(stored, _prepared(rows), VEHICLE_ATTRIBUTES, "vehiculo_key")
    count = write_table(added.select(*VEHICLE_COLUMNS), dim_path, APPEND)
    write_table(waiting, log_path, APPEND)
    return count


def upsert_vehicle_dimension_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivery files into a stored vehicle dimension, the first half year first, then the rest.

    The last merge is repeated to show that it adds nothing. The result equals
    the vehicle dimension built from all rows at once.
    """
    raw = read_registrations(spark, source_dir)
    folder = run_folder(spark, "vehicle_dimension")
    dim_path, log_path = f"{folder}/dim_vehicle", f"{folder}/_merged"
    # A file is merged whole: its first arrival decides.
    arrivals = raw.groupBy("lote").agg(F.min("recibido_en").alias("_first"))
    early = arrivals.where(F.col("_first") < F.lit("2024-07-01").cast("timestamp"))
    for rows in (raw.join(bounded_broadcast(early.select("lote")), "lote", "left_semi"), raw, raw):
        merge_vehicle_files(rows, dim_path, log_path)
    return spark.read.parquet(dim_path)


def fact_with_lines(raw: DataFrame) -> DataFrame:
    """Default-mode fact rows that also carry their delivery file and line."""
    return build_star(raw, carry=("lote", "linea")).fact


def load_files(fact: DataFrame, path: str, log_path: str, lotes: DataFrame) -> None:
    """Load the fact rows of the files in ``lotes``, replacing whatever those files had stored.

    Every load writes a folder of its own and then logs its files. Readers take each file's
    rows from its newest logged load, so a file that comes back empty leaves nothing behind,
    and a load that stops changes nothing: the next one overwrites its folder.
    """
    spark = fact.sparkSession
    files = cut_lineage(lotes.select("lote").distinct())
    number = (read_stored(spark, log_path, LOAD_LOG).agg(F.max("load")).first()[0] or 0) + 1
    rows = fact.join(bounded_broadcast(files), "lote", "left_semi")
    write_table(rows.hint("rebalance", "lote"), f"{path}/load={number}", REPLACE)
    write_table(files.select("lote", F.lit(number).cast("long").alias("load")), log_path, APPEND)


def loaded_fact(spark: SparkSession, path: str, log_path: str) -> DataFrame:
    """The stored fact: of every delivery file, the rows of its newest load."""
    newest = spark.read.schema(LOAD_LOG).parquet(log_path).groupBy("lote").agg(F.max("load").alias("load"))
    stored = spark.read.parquet(path).withColumn("load", F.col("load").cast("long"))
    return stored.join(bounded_broadcast(newest), ["lote", "load"], "left_semi").drop("load")


def merge_fact_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact by delivery files; reloading files replaces their rows.

    Every file is loaded once, then about a seventh of them (chosen by a hash of the name) again.
    """
    raw = read_registrations(spark, source_dir)
    fact = fact_with_lines(raw)
    folder = run_folder(spark, "fact_by_file")
    path, log_path = f"{folder}/fact", f"{folder}/_loaded"
    files = raw.select("lote").distinct()
    load_files(fact, path, log_path, files)
    again = files.where(F.abs(F.hash("lote")) % 7 == 0)
    load_files(fact, path, log_path, again)
    return loaded_fact(spark, path, log_path).select("lote", "linea", *FACT_COLUMNS)
