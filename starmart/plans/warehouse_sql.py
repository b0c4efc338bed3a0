"""DuckDB SQL stating what the storing jobs report, over views named after the source tables."""

from __future__ import annotations

from starmart.plans.registrations_sql import star_sql, view_sql

_TABLES = ("dim_vehicle", "dim_technology", "dim_location", "dim_time", "fact")


def _refresh_counts(as_written: bool) -> str:
    rows = "\nUNION ALL ".join(
        f"SELECT '{'fact_registrations' if t == 'fact' else t}' AS table_name, "
        f"(SELECT count(*) FROM nulled) AS rows_read, (SELECT count(*) FROM {t}) AS rows_written"
        for t in _TABLES
    )
    return star_sql(rows, as_written=as_written)


REFRESH_VEHICLE_STAR_SQL = _refresh_counts(False)
REFRESH_VEHICLE_STAR_AS_WRITTEN_SQL = _refresh_counts(True)

LOAD_ROW_COUNTS_SQL = star_sql(
    """SELECT 'source' AS stage, (SELECT count(*) FROM nulled) AS row_count
UNION ALL SELECT 'dim_vehicle', (SELECT count(*) FROM dim_vehicle)
UNION ALL SELECT 'dim_technology', (SELECT count(*) FROM dim_technology)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'fact_registrations', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dropped_no_valid_date', (SELECT count(*) FROM clean WHERE fecha_proceso IS NULL)"""
)

# Two replacing writes, one append, and a refused if-empty write leave every fact row twice.
WRITE_STAR_TABLES_SQL = star_sql("SELECT * FROM fact UNION ALL SELECT * FROM fact")

WRITE_FACT_PARTITIONED_BY_MONTH_SQL = view_sql(
    "SELECT anio, mes, count(*) AS row_count FROM view GROUP BY anio, mes"
)

READ_BRAND_CATALOG_OPTIONAL_SQL = """SELECT variable, marca, tipo, categoria FROM brand_catalog
WHERE NOT (variable IS NULL AND marca IS NULL AND tipo IS NULL AND categoria IS NULL)"""

_NATURAL = {
    "vehicle": ("dim_vehicle", "vehiculo_key", "marca, modelo, pais, anio_modelo, clase, sub_clase, tipo"),
    "technology": ("dim_technology", "tecnologia_key", "tipo_combustible, cilindraje"),
    "location": ("dim_location", "ubicacion_key", "canton"),
    "time": ("dim_time", "tiempo_key", "fecha"),
}


def _check(name: str, expr: str) -> str:
    return f"SELECT '{name}' AS check_name, CAST(({expr}) AS BIGINT) AS violations"


_CHECKS = []
for _dim, (_table, _key, _natural) in _NATURAL.items():
    _n = f"(SELECT count(*) FROM {_table})"
    _CHECKS.append(_check(
        f"dense_keys_{_dim}",
        f"{_n} - (SELECT count(DISTINCT {_key}) FROM {_table} WHERE {_key} BETWEEN 1 AND {_n})"
        f" + (SELECT count(*) FROM {_table} WHERE {_key} IS NULL OR {_key} NOT BETWEEN 1 AND {_n})",
    ))
    _CHECKS.append(_check(f"unique_members_{_dim}", f"{_n} - (SELECT count(*) FROM (SELECT DISTINCT {_natural} FROM {_table}))"))
_CHECKS.append(_check(
    "fact_key_resolves",
    "SELECT count(*) FROM fact f WHERE f.vehiculo_key NOT IN (SELECT vehiculo_key FROM dim_vehicle)"
    " OR f.tecnologia_key NOT IN (SELECT tecnologia_key FROM dim_technology)"
    " OR f.ubicacion_key NOT IN (SELECT ubicacion_key FROM dim_location)"
    " OR f.tiempo_key NOT IN (SELECT tiempo_key FROM dim_time)",
))
_CHECKS.append(_check(
    "fact_complete", "abs((SELECT count(*) FROM fact) - (SELECT count(*) FROM clean WHERE fecha_proceso IS NOT NULL))"
))

# The integrity checks computed over the star as SQL builds it.
CHECK_STAR_INTEGRITY_SQL = star_sql(
    ", checks AS (" + "\nUNION ALL ".join(_CHECKS) + ")\nSELECT check_name, violations, violations = 0 AS passed FROM checks"
)
