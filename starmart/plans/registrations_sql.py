"""DuckDB SQL stating what the registration star queries return.

These are independent statements of the cleaning and star rules in plain SQL,
over views named after the source tables. The tests run them in DuckDB and
compare with the Spark jobs. The date rule here extracts day, month and year
with regular expressions and validates them arithmetically, a different route
from the Spark implementation.
"""

from __future__ import annotations

from starmart.functions.numbers import NUMBER_PATTERN
from starmart.functions.text import MISSING_TOKENS, WHITESPACE

# The white-space set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
TIME = r"(?: +[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})" + TIME + "$"
ISO_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + TIME + "$"
ISO_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})" + TIME + "$"

RAW_FIELDS = (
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


def nul(c: str) -> str:
    return f"(CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def norm(c: str) -> str:
    return strip(f"upper({c})")


def number(c: str, dtype: str) -> str:
    return f"(CASE WHEN regexp_full_match({strip(c)}, '{NUMBER_PATTERN}') THEN TRY_CAST({strip(c)} AS {dtype}) END)"


def valid(y: str, m: str, d: str) -> str:
    return (
        f"(CASE WHEN ({m}) BETWEEN 1 AND 12 AND ({y}) BETWEEN 1 AND 9999 THEN "
        f"CASE WHEN ({d}) BETWEEN 1 AND day(last_day(make_date(({y})::BIGINT, ({m})::BIGINT, 1))) "
        f"THEN make_date(({y})::BIGINT, ({m})::BIGINT, ({d})::BIGINT) END END)"
    )


def part(s: str, pattern: str, i: int) -> str:
    return f"TRY_CAST(regexp_extract({s}, '{pattern}', {i}) AS INTEGER)"


def slash_year(s: str, pivot: int | None = None) -> str:
    y = part(s, SLASH, 3)
    short = f"length(regexp_extract({s}, '{SLASH}', 3)) = 2"
    if pivot is None:
        return f"(CASE WHEN {short} THEN 2000 + {y} ELSE {y} END)"
    return f"(CASE WHEN {short} THEN (CASE WHEN {y} >= {pivot} THEN 1900 ELSE 2000 END) + {y} ELSE {y} END)"


def day_first(s: str, pivot: int | None = None) -> str:
    return valid(slash_year(s, pivot), part(s, SLASH, 2), part(s, SLASH, 1))


def month_first(s: str, pivot: int | None = None) -> str:
    return valid(slash_year(s, pivot), part(s, SLASH, 1), part(s, SLASH, 2))


def year_first(s: str) -> str:
    dash = valid(part(s, ISO_DASH, 1), part(s, ISO_DASH, 2), part(s, ISO_DASH, 3))
    sl = valid(part(s, ISO_SLASH, 1), part(s, ISO_SLASH, 2), part(s, ISO_SLASH, 3))
    return f"coalesce({dash}, {sl})"


def date_sql(c: str, as_written: bool = False, pivot: int | None = None) -> str:
    s = strip(c)
    if as_written:
        return f"coalesce({month_first(s, pivot)}, {day_first(s, pivot)}, {year_first(s)})"
    return f"coalesce({day_first(s, pivot)}, {year_first(s)})"


NULLED_CTE = (
    "nulled AS (SELECT "
    + ", ".join(f"{nul(c)} AS {c}" for c in RAW_FIELDS)
    + ", lote, linea, recibido_en FROM vehicle_registrations)"
)


def clean_cte(as_written: bool = False) -> str:
    return f"""{NULLED_CTE},
clean AS (
  SELECT codigo_vehiculo, categoria, {norm('marca')} AS marca, {norm('modelo')} AS modelo,
         {norm('pais')} AS pais, anio_modelo, clase, sub_clase, tipo,
         {number('avaluo', 'DECIMAL(18,2)')} AS avaluo,
         {date_sql('fecha_proceso', as_written)} AS fecha_proceso,
         {number('cilindraje', 'DOUBLE')} AS cilindraje,
         {norm('tipo_combustible')} AS tipo_combustible,
         {strip('canton')} AS canton,
         lote, linea, recibido_en,
         pais AS pais_raw, canton AS canton_raw,
         row_number() OVER (ORDER BY recibido_en, lote, linea) AS rn
  FROM nulled
)"""


PROVINCE_CASE = """CASE substr({c}, 1, 2)
  WHEN '01' THEN 'AZUAY' WHEN '02' THEN 'BOLÍVAR' WHEN '03' THEN 'CAÑAR' WHEN '04' THEN 'CARCHI'
  WHEN '05' THEN 'COTOPAXI' WHEN '06' THEN 'CHIMBORAZO' WHEN '07' THEN 'EL ORO'
  WHEN '08' THEN 'ESMERALDAS' WHEN '09' THEN 'GUAYAS' WHEN '10' THEN 'IMBABURA' WHEN '11' THEN 'LOJA'
  WHEN '12' THEN 'LOS RÍOS' WHEN '13' THEN 'MANABÍ' WHEN '14' THEN 'MORONA SANTIAGO' WHEN '15' THEN 'NAPO'
  WHEN '16' THEN 'PASTAZA' WHEN '17' THEN 'PICHINCHA' WHEN '18' THEN 'TUNGURAHUA'
  WHEN '19' THEN 'ZAMORA CHINCHIPE' WHEN '20' THEN 'GALÁPAGOS' WHEN '21' THEN 'SUCUMBÍOS'
  WHEN '22' THEN 'ORELLANA' WHEN '23' THEN 'SANTO DOMINGO' WHEN '24' THEN 'SANTA ELENA'
  ELSE 'NO IDENTIFICADA' END"""

DISPLACEMENT_CASE = """CASE WHEN {c} IS NULL THEN 'NO ESPECIFICADO'
  WHEN {c} <= 1000 THEN 'PEQUEÑO (≤1000cc)' WHEN {c} <= 2000 THEN 'MEDIANO (1001-2000cc)'
  WHEN {c} <= 3000 THEN 'GRANDE (2001-3000cc)' ELSE 'EXTRA GRANDE (>3000cc)' END"""


def dims_cte(as_written: bool = False) -> str:
    if as_written:
        location = f"""dim_location AS (
  SELECT row_number() OVER (ORDER BY min(rn)) AS ubicacion_key, {strip('canton_raw')} AS canton,
         substr({strip('canton_raw')}, 1, 2) AS provincia_codigo,
         {PROVINCE_CASE.format(c=strip('canton_raw'))} AS provincia_nombre
  FROM clean GROUP BY canton_raw)"""
    else:
        location = f"""dim_location AS (
  SELECT row_number() OVER (ORDER BY min(rn)) AS ubicacion_key, canton,
         substr(canton, 1, 2) AS provincia_codigo, {PROVINCE_CASE.format(c='canton')} AS provincia_nombre
  FROM clean GROUP BY canton)"""
    return f"""dim_vehicle AS (
  SELECT row_number() OVER (ORDER BY min(rn)) AS vehiculo_key,
         marca, modelo, pais, anio_modelo, clase, sub_clase, tipo
  FROM clean GROUP BY marca, modelo, pais, anio_modelo, clase, sub_clase, tipo),
dim_technology AS (
  SELECT row_number() OVER (ORDER BY min(rn)) AS tecnologia_key, tipo_combustible, cilindraje,
         {DISPLACEMENT_CASE.format(c='cilindraje')} AS categoria_cilindraje
  FROM clean GROUP BY tipo_combustible, cilindraje),
{location},
dim_time AS (
  SELECT row_number() OVER (ORDER BY min(rn)) AS tiempo_key, fecha_proceso AS fecha,
         CAST(year(fecha_proceso) AS INTEGER) AS anio, CAST(month(fecha_proceso) AS INTEGER) AS mes,
         CAST(day(fecha_proceso) AS INTEGER) AS dia,
         'Q' || CAST(quarter(fecha_proceso) AS VARCHAR) AS trimestre,
         strftime(fecha_proceso, '%A') AS dia_semana, isodow(fecha_proceso) >= 6 AS es_fin_semana
  FROM clean WHERE fecha_proceso IS NOT NULL GROUP BY fecha_proceso)"""


def fact_cte(as_written: bool = False, lines: bool = False) -> str:
    pais = "c.pais_raw" if as_written else "c.pais"
    canton = "c.canton_raw" if as_written else "c.canton"
    extra = "c.lote, c.linea, " if lines else ""
    return f"""fact AS (
  SELECT {extra}c.categoria, v.vehiculo_key, t.tecnologia_key, u.ubicacion_key, d.tiempo_key, c.avaluo, c.cilindraje
  FROM clean c
  JOIN dim_vehicle v ON c.marca IS NOT DISTINCT FROM v.marca AND c.modelo IS NOT DISTINCT FROM v.modelo
    AND {pais} IS NOT DISTINCT FROM v.pais AND c.anio_modelo IS NOT DISTINCT FROM v.anio_modelo
    AND c.clase IS NOT DISTINCT FROM v.clase AND c.sub_clase IS NOT DISTINCT FROM v.sub_clase
    AND c.tipo IS NOT DISTINCT FROM v.tipo
  JOIN dim_technology t ON c.tipo_combustible IS NOT DISTINCT FROM t.tipo_combustible
    AND c.cilindraje IS NOT DISTINCT FROM t.cilindraje
  JOIN dim_location u ON {canton} IS NOT DISTINCT FROM u.canton
  JOIN dim_time d ON c.fecha_proceso = d.fecha)"""


def star_sql(select: str, as_written: bool = False, lines: bool = False) -> str:
    """``select`` over the CTEs clean, dim_vehicle, dim_technology, dim_location, dim_time, fact."""
    return f"WITH {clean_cte(as_written)},\n{dims_cte(as_written)},\n{fact_cte(as_written, lines)}\n{select}"


# A view of fact rows with the attributes of their members.
VIEW_CTE = """view AS (
  SELECT f.categoria, v.marca, v.modelo, v.pais, v.anio_modelo, v.clase, v.sub_clase, v.tipo,
         t.tipo_combustible, t.cilindraje, t.categoria_cilindraje, u.canton, u.provincia_codigo,
         u.provincia_nombre, d.fecha, d.anio, d.mes, d.dia, d.trimestre, d.dia_semana, d.es_fin_semana,
         f.avaluo
  FROM fact f JOIN dim_vehicle v USING (vehiculo_key) JOIN dim_technology t USING (tecnologia_key)
  JOIN dim_location u USING (ubicacion_key) JOIN dim_time d USING (tiempo_key))"""


def view_sql(select: str) -> str:
    """``select`` over ``view``: default-mode fact rows joined to their members."""
    return star_sql(f", {VIEW_CTE}\n{select}")


CLEAN_REGISTRATIONS_SQL = f"""WITH {clean_cte()}
SELECT codigo_vehiculo, categoria, marca, modelo, pais, anio_modelo, clase, sub_clase, tipo, avaluo,
       fecha_proceso, cilindraje, tipo_combustible, canton, lote, linea, recibido_en FROM clean"""

BUILD_DIM_VEHICLE_SQL = star_sql("SELECT * FROM dim_vehicle")
BUILD_DIM_TECHNOLOGY_SQL = star_sql("SELECT * FROM dim_technology")
BUILD_DIM_LOCATION_SQL = star_sql("SELECT * FROM dim_location")
BUILD_DIM_TIME_SQL = star_sql("SELECT * FROM dim_time")
BUILD_FACT_REGISTRATIONS_SQL = star_sql("SELECT * FROM fact")
FACT_REGISTRATIONS_AS_WRITTEN_SQL = star_sql("SELECT * FROM fact", as_written=True)

UPSERT_VEHICLE_DIMENSION_INCREMENTAL_SQL = BUILD_DIM_VEHICLE_SQL
MERGE_FACT_BY_BATCH_SQL = star_sql("SELECT * FROM fact", lines=True)
