"""The vehicle-registration star: cleaning rules, four dimensions and the fact.

Two modes:

* default: clean once and use the same cleaned values on both sides of every
  lookup, so each row with a valid registration date lands in the fact once;
* ``as_written``: reproduce the original warehouse job, which normalised the
  country only in the dimension, deduplicated cantons before stripping them,
  never stripped the fact's canton, and read slash dates month-first when it
  could. It loses, repeats and re-dates rows; it exists to compare a migration
  against the old warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    DAY_FIRST,
    MONTH_FIRST_FIRST,
    bucketize,
    calendar_columns,
    code_prefix,
    coerce_numeric,
    decode,
    normalize_text,
    null_if_missing,
    parse_date,
    strip_text,
)
from starmart.operators.dimensions import Dimension, build_dimension, with_place
from starmart.operators.filters import filter_computed
from starmart.operators.lookup import BROADCAST_MAX_ROWS, drop_unresolved, lookup_key
from starmart.sources.tables import read_registrations
from starmart.sources.workspace import cut_lineage

# Rows are ordered by arrival: when the delivery file landed, the file, the line.
ROW_ORDER = ("recibido_en", "lote", "linea")

VEHICLE_ATTRIBUTES = ("marca", "modelo", "pais", "anio_modelo", "clase", "sub_clase", "tipo")
TECHNOLOGY_ATTRIBUTES = ("tipo_combustible", "cilindraje")

# Province codes (first two digits of a canton code) and their names.
PROVINCES = {
    "01": "AZUAY",
    "02": "BOLÍVAR",
    "03": "CAÑAR",
    "04": "CARCHI",
    "05": "COTOPAXI",
    "06": "CHIMBORAZO",
    "07": "EL ORO",
    "08": "ESMERALDAS",
    "09": "GUAYAS",
    "10": "IMBABURA",
    "11": "LOJA",
    "12": "LOS RÍOS",
    "13": "MANABÍ",
    "14": "MORONA SANTIAGO",
    "15": "NAPO",
    "16": "PASTAZA",
    "17": "PICHINCHA",
    "18": "TUNGURAHUA",
    "19": "ZAMORA CHINCHIPE",
    "20": "GALÁPAGOS",
    "21": "SUCUMBÍOS",
    "22": "ORELLANA",
    "23": "SANTO DOMINGO",
    "24": "SANTA ELENA",
}
UNKNOWN_PROVINCE = "NO IDENTIFICADA"

# Engine displacement classes: upper-inclusive edges in cc and their labels.
DISPLACEMENT_EDGES = (1000, 2000, 3000)
DISPLACEMENT_LABELS = (
    "PEQUEÑO (≤1000cc)",
    "MEDIANO (1001-2000cc)",
    "GRANDE (2001-3000cc)",
    "EXTRA GRANDE (>3000cc)",
)
DISPLACEMENT_UNKNOWN = "NO ESPECIFICADO"

CLEAN_COLUMNS = (
    "codigo_vehiculo",
    "categoria",
    "marca",
    "modelo",
    "pais",
    "anio_modelo",
    "clase",
    "sub_clase",
    "tipo",
    "avaluo",
    "fecha_proceso",
    "cilindraje",
    "tipo_combustible",
    "canton",
    "lote",
    "linea",
    "recibido_en",
)
FACT_KEYS = ("vehiculo_key", "tecnologia_key", "ubicacion_key", "tiempo_key")
FACT_COLUMNS = ("categoria", *FACT_KEYS, "avaluo", "cilindraje")
STAR_TABLES = ("dim_vehicle", "dim_technology", "dim_location", "dim_time", "fact_registrations")

APPRAISAL_TYPE = "decimal(18,2)"

# Cleaned columns the dimensions and the fact are built from.
STAR_INPUT_COLUMNS = (
    "categoria",
    *VEHICLE_ATTRIBUTES,
    "avaluo",
    "fecha_proceso",
    "cilindraje",
    "tipo_combustible",
    "canton",
    *ROW_ORDER,
)


def province_code(canton: Column) -> Column:
    """Province code of a canton code: its first two characters."""
    return code_prefix(canton, 2, 1)


def province_name(canton: Column) -> Column:
    """Province name of a canton code; unknown or null codes give ``NO IDENTIFICADA``."""
    return decode(province_code(canton), PROVINCES, UNKNOWN_PROVINCE)


def displacement_class(cc: Column) -> Column:
    """Displacement class label of a displacement in cc."""
    return bucketize(cc, DISPLACEMENT_EDGES, DISPLACEMENT_LABELS, DISPLACEMENT_UNKNOWN)


def _prepared(raw: DataFrame, as_written: bool = False) -> DataFrame:
    """Cleaned registrations plus the raw values that ``as_written`` lookups and repairs need."""
    m = {c: null_if_missing(F.col(c)) for c in raw.columns if c not in ROW_ORDER}
    order = MONTH_FIRST_FIRST if as_written else DAY_FIRST
    return raw.select(
        m["codigo_vehiculo"].alias("codigo_vehiculo"),
        m["categoria"].alias("categoria"),
        normalize_text(m["marca"]).alias("marca"),
        normalize_text(m["modelo"]).alias("modelo"),
        normalize_text(m["pais"]).alias("pais"),
        m["anio_modelo"].alias("anio_modelo"),
        m["clase"].alias("clase"),
        m["sub_clase"].alias("sub_clase"),
        m["tipo"].alias("tipo"),
        coerce_numeric(m["avaluo"], APPRAISAL_TYPE).alias("avaluo"),
        parse_date(m["fecha_proceso"], order).alias("fecha_proceso"),
        coerce_numeric(m["cilindraje"], "double").alias("cilindraje"),
        normalize_text(m["tipo_combustible"]).alias("tipo_combustible"),
        strip_text(m["canton"]).alias("canton"),
        "lote",
        "linea",
        "recibido_en",
        m["pais"].alias("pais_raw"),
        m["canton"].alias("canton_raw"),
        m["avaluo"].alias("avaluo_raw"),
    )


def clean_registrations(raw: DataFrame) -> DataFrame:
    """One typed, cleaned row per raw row; repeated rows are kept.

    Missing-value tokens become null; brand, model, country and fuel are
    upper-cased and stripped; the canton is stripped; appraisal and displacement
    are parsed as numbers and registration dates day-first; bad values are null.
    """
    return _prepared(raw).select(*CLEAN_COLUMNS)


def dim_vehicle(clean: DataFrame, rows_bound: int | None = None) -> Dimension:
    """Distinct vehicles on seven attributes, keyed by first appearance."""
    return build_dimension(clean, VEHICLE_ATTRIBUTES, "vehiculo_key", ROW_ORDER, rows_bound=rows_bound)


def dim_technology(clean: DataFrame, rows_bound: int | None = None) -> Dimension:
    """Distinct (fuel, displacement) pairs with their displacement class."""
    derived = {"categoria_cilindraje": displacement_class(F.col("cilindraje"))}
    return build_dimension(clean, TECHNOLOGY_ATTRIBUTES, "tecnologia_key", ROW_ORDER, derived, rows_bound=rows_bound)


def dim_location(clean: DataFrame, as_written: bool = False, rows_bound: int | None = None) -> Dimension:
    """Distinct cantons with province code and name.

    ``as_written`` takes members from the raw, unstripped codes and strips them
    afterwards, so one code can appear under several keys.
    """
    derived = {
        "provincia_codigo": province_code(F.col("canton")),
        "provincia_nombre": province_name(F.col("canton")),
    }
    if not as_written:
        return build_dimension(clean, ["canton"], "ubicacion_key", ROW_ORDER, derived, rows_bound=rows_bound)
    stripped = strip_text(F.col("canton_raw"))
    derived = {
        "canton": stripped,
        "provincia_codigo": province_code(stripped),
        "provincia_nombre": province_name(stripped),
    }
    return build_dimension(
        clean, ["canton_raw"], "ubicacion_key", ROW_ORDER, derived, member_keys=[], rows_bound=rows_bound
    )


def dim_time(clean: DataFrame, rows_bound: int | None = None) -> Dimension:
    """One row per observed valid registration date, with calendar attributes."""
    dated = filter_computed(clean, "fecha_proceso").withColumnRenamed("fecha_proceso", "fecha")
    cal = calendar_columns(F.col("fecha"))
    return build_dimension(dated, ["fecha"], "tiempo_key", ROW_ORDER, cal, rows_bound=rows_bound)


@dataclass(frozen=True)
class Star:
    """The four keyed dimensions and the fact of one build."""

    dim_vehicle: Dimension
    dim_technology: Dimension
    dim_location: Dimension
    dim_time: Dimension
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The five tables under their stored names."""
        return {
            "dim_vehicle": self.dim_vehicle.frame,
            "dim_technology": self.dim_technology.frame,
            "dim_location": self.dim_location.frame,
            "dim_time": self.dim_time.frame,
            "fact_registrations": self.fact,
        }


def resolve_fact(
    prepared: DataFrame,
    vehicle: Dimension,
    technology: Dimension,
    location: Dimension,
    time: Dimension,
    as_written: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Look up the four keys for every row with a valid date; drop rows lacking one.

    Nothing is deduplicated or aggregated: repeated rows stay repeated.
    ``carry`` names extra columns of ``prepared`` to keep in front of the fact's.
    """
    rows = filter_computed(prepared, "fecha_proceso")
    pais = "pais_raw" if as_written else "pais"
    canton = "canton_raw" if as_written else "canton"
    vehicle_on = [(pais if c == "pais" else c, c) for c in VEHICLE_ATTRIBUTES]
    rows = lookup_key(rows, vehicle.frame, vehicle_on, "vehiculo_key", dim_rows=vehicle.rows)
    tech_on = [(c, c) for c in TECHNOLOGY_ATTRIBUTES]
    rows = lookup_key(rows, technology.frame, tech_on, "tecnologia_key", dim_rows=technology.rows)
    rows = lookup_key(rows, location.frame, [(canton, "canton")], "ubicacion_key", dim_rows=location.rows)
    rows = lookup_key(rows, time.frame, [("fecha_proceso", "fecha")], "tiempo_key", dim_rows=time.rows)
    return drop_unresolved(rows, FACT_KEYS).select(*carry, *FACT_COLUMNS)


def build_star(raw: DataFrame, as_written: bool = False, carry: tuple[str, ...] = ()) -> Star:
    """Build the four dimensions, then the fact, from one raw registrations frame.

    The input is read and parsed once, into the checkpoint folder. Each dimension is
    a map-side-combined aggregation of that; the fact is the same rows joined to the
    dimensions, broadcast when their size allows.
    """
    needed = [*STAR_INPUT_COLUMNS, *(("pais_raw", "canton_raw") if as_written else ())]
    prepared = cut_lineage(with_place(_prepared(raw, as_written).select(*needed), ROW_ORDER))
    # The row count bounds every dimension's size.
    bound = prepared.count()
    vehicle = dim_vehicle(prepared, bound)
    technology = dim_technology(prepared, bound)
    location = dim_location(prepared, as_written, bound)
    time = dim_time(prepared, bound)
    fact = resolve_fact(prepared, vehicle, technology, location, time, as_written, carry)
    return Star(vehicle, technology, location, time, fact)


def registrations_view(clean: DataFrame) -> DataFrame:
    """Fact rows with the attributes of their dimension members, without the joins.

    In the default mode every row with a valid date resolves to exactly one
    member per dimension, and each member's attributes are functions of the
    row's cleaned values. So the star joined back to its dimensions equals the
    cleaned rows with a valid date plus the derived attributes computed here;
    reports use this and skip four joins.
    """
    rows = filter_computed(clean, "fecha_proceso")
    cal = calendar_columns(F.col("fecha_proceso"))
    return rows.select(
        "categoria",
        *VEHICLE_ATTRIBUTES,
        "tipo_combustible",
        "cilindraje",
        displacement_class(F.col("cilindraje")).alias("categoria_cilindraje"),
        "canton",
        province_code(F.col("canton")).alias("provincia_codigo"),
        province_name(F.col("canton")).alias("provincia_nombre"),
        F.col("fecha_proceso").alias("fecha"),
        *[expr.alias(name) for name, expr in cal.items()],
        "avaluo",
        "lote",
        "linea",
    )


def star_view(star: Star) -> DataFrame:
    """The stored star joined back to its dimensions: one row per fact row."""
    fact = star.fact
    for dim, key in (
        (star.dim_vehicle, "vehiculo_key"),
        (star.dim_technology, "tecnologia_key"),
        (star.dim_location, "ubicacion_key"),
        (star.dim_time, "tiempo_key"),
    ):
        frame = dim.frame.drop("cilindraje") if key == "tecnologia_key" else dim.frame
        if dim.rows is not None and dim.rows <= BROADCAST_MAX_ROWS:
            frame = F.broadcast(frame)
        fact = fact.join(frame, key)
    return fact


# Jobs over a folder of source tables -------------------------------------------------


def clean_registrations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned registrations read from ``source_dir``."""
    return clean_registrations(read_registrations(spark, source_dir))


def build_dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicle dimension of the registrations in ``source_dir``."""
    raw = read_registrations(spark, source_dir)
    return dim_vehicle(_prepared(raw), rows_bound=raw.count()).frame


def build_dim_technology(spark: SparkSession, source_dir: str) -> DataFrame:
    """The technology dimension of the registrations in ``source_dir``."""
    raw = read_registrations(spark, source_dir)
    return dim_technology(_prepared(raw), rows_bound=raw.count()).frame


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension (default mode) of the registrations in ``source_dir``."""
    raw = read_registrations(spark, source_dir)
    return dim_location(_prepared(raw), rows_bound=raw.count()).frame


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension (default mode) of the registrations in ``source_dir``."""
    raw = read_registrations(spark, source_dir)
    return dim_time(_prepared(raw), rows_bound=raw.count()).frame


def build_fact_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registration fact (default mode) of the registrations in ``source_dir``."""
    return build_star(read_registrations(spark, source_dir)).fact


def fact_registrations_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as the original job yields it, defects included."""
    return build_star(read_registrations(spark, source_dir), as_written=True).fact
