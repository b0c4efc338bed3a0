"""Loading delivery files as they arrive, with Structured Streaming.

Every job reads a folder of delivery files (Parquet, the registration schema)
as a file stream. Progress lives in a checkpoint folder, so a restarted job
neither skips nor repeats files. Jobs run with an ``availableNow`` trigger:
each run processes what has arrived, in micro-batches, and stops; a scheduler
reruns it as files land. Every micro-batch has a fixed cost, so by default its
size is bounded by bytes (``BATCH_BYTES``), however small the files are;
``max_files`` bounds it by files instead.

Sinks are written from ``foreachBatch`` so that replaying a micro-batch after a
failure is harmless:

* running counts keep their state in the stream's state store and rewrite
  their (small) result table each batch;
* deduplicated rows and fact rows are written into partitions owned by the
  batch id, so a replay overwrites, never appends twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.functions import normalize_text, null_if_missing, parse_date, strip_text
from starmart.operators.dimensions import Dimension, with_place
from starmart.operators.lookup import bounded_broadcast
from starmart.plans.audits import catalog_brands
from starmart.plans.incremental import DIMENSIONS, new_members, with_derived
from starmart.plans.registrations import (
    ROW_ORDER,
    VEHICLE_ATTRIBUTES,
    _prepared,
    province_name,
    resolve_fact,
)
from starmart.sources.storage import read_stored
from starmart.sources.tables import REGISTRATION_SCHEMA

# Bytes of delivery files that one micro-batch takes.
BATCH_BYTES = 1 << 30


def delivery_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Delivery files under ``folder`` as a stream of raw registration rows (declared schema)."""
    bound = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(REGISTRATION_SCHEMA)
        .option(*bound)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has processed everything."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


# Running counts -------------------------------------------------------------------------


def batch_row_counts(spark: SparkSession, folder: str, checkpoint: str, out: str, max_files: int | None = None) -> DataFrame:
    """Per delivery file: rows received, loaded (valid date), missing a date, with a bad date.

    The counts are stream state, so they stay right however files are split
    into micro-batches and however often the job restarts.
    """
    rows = delivery_stream(spark, folder, max_files)
    value = null_if_missing(F.col("fecha_proceso"))
    parsed = parse_date(value)
    counts = rows.groupBy("lote").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(parsed).alias("rows_loaded"),
        F.count(F.when(value.isNull(), 1)).alias("rows_missing_date"),
        F.count(F.when(value.isNotNull() & parsed.isNull(), 1)).alias("rows_bad_date"),
    )
    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite(out))
    )
    return spark.read.parquet(out)


def daily_counts_by_province(
    spark: SparkSession, folder: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Registrations per registration date and province, late rows counted into their own date.

    No watermark is used: a row may arrive months after its date, and the
    state is one counter per (date, province), bounded by the calendar.
    """
    rows = delivery_stream(spark, folder, max_files)
    fecha = parse_date(null_if_missing(F.col("fecha_proceso")))
    province = province_name(strip_text(null_if_missing(F.col("canton"))))
    counts = (
        rows.select(fecha.alias("fecha"), province.alias("provincia_nombre"))
        .where(F.col("fecha").isNotNull())
        .groupBy("fecha", "provincia_nombre")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite(out))
    )
    return spark.read.parquet(out)


def late_rows_by_lag(
    spark: SparkSession, folder: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Per delivery file, the rows that came so many days after their registration date.

    Files land on the day after their date, so up to two days are on time. Rows without a
    valid date are counted apart. The state holds one counter per file and bucket.
    """
    rows = delivery_stream(spark, folder, max_files)
    fecha = parse_date(null_if_missing(F.col("fecha_proceso")))
    arrived = F.to_date(F.to_utc_timestamp("recibido_en", F.current_timezone()))
    lag = F.date_diff(arrived, fecha)
    bucket = F.when(lag.isNull(), "no date").when(lag < 0, "<0")
    for first, last in ((0, 2), (3, 7), (8, 30), (31, 90)):
        bucket = bucket.when(lag <= last, f"{first}-{last}")
    counts = rows.groupBy("lote", bucket.otherwise(">90").alias("lag_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite(out))
    )
    return spark.read.parquet(out)


# Per-file outputs ------------------------------------------------------------------------


def dedup_deliveries(spark: SparkSession, folder: str, checkpoint: str, out: str, max_files: int | None = None) -> DataFrame:
    """Raw rows with repeated delivered lines dropped, all columns unchanged.

    The output is the memory of delivered lines: each batch stores, in a partition of
    its own, the lines that earlier batches have not. Only the stored lines of the batch's
    own files are compared. Replaying a batch overwrites its partition.
    """
    schema = StructType([*REGISTRATION_SCHEMA.fields, StructField("batch", LongType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        files = bounded_broadcast(batch.select("lote").distinct())
        stored = read_stored(spark, out, schema).where(F.col("batch") < batch_id).select("lote", "linea")
        known = stored.join(files, "lote", "left_semi")
        fresh = batch.dropDuplicates(["lote", "linea"]).join(known, ["lote", "linea"], "left_anti")
        # The join puts its keys first.
        fresh.select(*batch.columns).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_until_caught_up(
        delivery_stream(spark, folder, max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    )
    return spark.read.schema(schema).parquet(out).drop("batch")


def unknown_brand_alerts(
    spark: SparkSession, folder: str, brand_catalog: DataFrame, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Per delivery file, once it has arrived: rows, rows with unlisted brands, distinct unlisted brands.

    Each batch stores its counts by delivery file and unlisted brand, and a replayed
    batch overwrites its own. They are added up on reading, so a delivery whose
    part files fall into several batches is reported whole.
    """
    known = bounded_broadcast(catalog_brands(brand_catalog).withColumn("_listed", F.lit(True)))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("lote", normalize_text(null_if_missing(F.col("marca"))).alias("marca"))
        flagged = rows.join(known, "marca", "left")
        unknown = F.col("marca").isNotNull() & F.col("_listed").isNull()
        counts = flagged.groupBy("lote", F.when(unknown, F.col("marca")).alias("brand")).agg(F.count("*").alias("n"))
        counts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_until_caught_up(
        delivery_stream(spark, folder, max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    )
    return (
        spark.read.schema("lote string, brand string, n long, batch long")
        .parquet(out)
        .groupBy("lote")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("brand").isNotNull(), F.col("n"))), F.lit(0)).alias("unknown_rows"),
            F.count_distinct("brand").alias("unknown_brands"),
        )
    )


# Star loading -----------------------------------------------------------------------------

def load_star_stream(spark: SparkSession, folder: str, warehouse: str, checkpoint: str, max_files: int | None = None) -> None:
    """Extend the stored dimensions and append fact rows as delivery files arrive.

    For each micro-batch: members not yet stored get the next keys (existing
    members keep theirs), then the batch's rows with a valid date are resolved
    against the stored dimensions and written as the batch's own fact
    partition. A replayed batch adds no members (they are already stored) and
    rewrites its own fact partition.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        prepared = _prepared(batch).persist()
        try:
            placed = with_place(prepared, ROW_ORDER)
            dated = placed.where(F.col("fecha_proceso").isNotNull())
            sources = {
                "dim_vehicle": placed,
                "dim_technology": placed,
                "dim_location": placed,
                "dim_time": dated.withColumnRenamed("fecha_proceso", "fecha"),
            }
            stored = {}
            for name, (key, attrs) in DIMENSIONS.items():
                path = f"{warehouse}/{name}"
                schema = sources[name].select(F.lit(0).cast("long").alias(key), *attrs).schema
                added = with_derived(name, new_members(read_stored(spark, path, schema), sources[name], attrs, key))
                added.write.mode("append").parquet(path)
                stored[name] = Dimension(spark.read.parquet(path), None)
            fact = resolve_fact(prepared, *stored.values())
            (
                fact.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{warehouse}/fact_registrations")
            )
        finally:
            prepared.unpersist()

    run_until_caught_up(
        delivery_stream(spark, folder, max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    )


def stored_star_view(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored fact rows joined back to their members' natural attributes."""
    fact = spark.read.parquet(f"{warehouse}/fact_registrations")
    vehicle = spark.read.parquet(f"{warehouse}/dim_vehicle")
    technology = spark.read.parquet(f"{warehouse}/dim_technology").drop("categoria_cilindraje")
    location = spark.read.parquet(f"{warehouse}/dim_location").select("ubicacion_key", "canton")
    time = spark.read.parquet(f"{warehouse}/dim_time").select("tiempo_key", "fecha")
    joined = (
        fact.drop("cilindraje")
        .join(vehicle, "vehiculo_key")
        .join(technology, "tecnologia_key")
        .join(location, "ubicacion_key")
        .join(time, "tiempo_key")
    )
    return joined.select(
        "categoria", *VEHICLE_ATTRIBUTES, "tipo_combustible", "cilindraje", "canton", "fecha", "avaluo"
    )
