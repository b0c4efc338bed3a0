"""Reading the registration tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text fields of a registration, in export order.
REGISTRATION_FIELDS = (
    "codigo_vehiculo",
    "categoria",
    "tipo_transaccion",
    "marca",
    "modelo",
    "pais",
    "anio_modelo",
    "clase",
    "sub_clase",
    "tipo",
    "avaluo",
    "fecha_proceso",
    "tipo_servicio",
    "cilindraje",
    "tipo_combustible",
    "fecha_compra",
    "canton",
    "color_1",
    "color_2",
    "persona",
)

# Every field is text; the delivery file, line number and arrival time identify the row.
REGISTRATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in REGISTRATION_FIELDS]
    + [
        T.StructField("lote", T.StringType()),
        T.StructField("linea", T.LongType()),
        T.StructField("recibido_en", T.TimestampType()),
    ]
)

BRAND_CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("variable", "marca", "tipo", "categoria")]
)
CANTON_CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("codigo", "descripcion", "provincia", "tipo")]
)
CODE_LIST_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("variable", "valor", "definicion")])
FIELD_SPEC_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("campo", "encabezado", "formato")]
    + [T.StructField(c, T.IntegerType()) for c in ("longitud", "longitud_min", "longitud_max")]
)

SCHEMAS = {
    "vehicle_registrations": REGISTRATION_SCHEMA,
    "brand_catalog": BRAND_CATALOG_SCHEMA,
    "canton_catalog": CANTON_CATALOG_SCHEMA,
    "code_lists": CODE_LIST_SCHEMA,
    "field_specs": FIELD_SPEC_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the registration tables with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than task slots over all of them.

    A file with a single row group is read by one task, and cleaning is
    row-by-row work, so a scan that would leave cores idle is redistributed
    first. A large input already has more splits than slots and is left alone.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


# Rows that one task holds at once while it compares them.
ROWS_PER_TASK = 250_000


def deal_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many tasks as keep each at about ``ROWS_PER_TASK`` rows.

    For grouping by nearly unique keys: combining before the shuffle would hold a whole
    split of the input in memory and save nothing.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(slots, -(-df.count() // ROWS_PER_TASK)), *keys)


def read_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw registrations, every field as text."""
    return spread(read_source(spark, source_dir, "vehicle_registrations"))
