"""DuckDB SQL stating what the reports return, over views named after the source tables.

``view`` is the default-mode fact joined to its four dimensions (see
:mod:`starmart.plans.registrations_sql`); ``nulled`` and ``clean`` are all raw
rows with missing-value tokens as null, and cleaned.
"""

from __future__ import annotations

from starmart.plans.registrations_sql import NULLED_CTE, PROVINCE_CASE, clean_cte, norm, strip, view_sql


def fold(c: str) -> str:
    return f"strip_accents({norm(c)})"


def four_digit_year(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({strip(c)}, '[0-9]{{4}}') THEN CAST({strip(c)} AS INTEGER) END)"


REGISTRATIONS_BY_PROVINCE_QUARTER_CLASS_SQL = view_sql(
    """SELECT provincia_nombre, anio, trimestre, categoria_cilindraje, count(*) AS registrations,
       CAST(sum(avaluo) AS DECIMAL(28,2)) AS total_appraisal
FROM view GROUP BY provincia_nombre, anio, trimestre, categoria_cilindraje"""
)

REGISTRATIONS_BY_BRAND_SQL = view_sql(
    """SELECT marca, count(*) AS registrations, count(avaluo) AS appraised,
       CAST(sum(avaluo) AS DECIMAL(28,2)) AS total_appraisal,
       CASE WHEN count(avaluo) > 0 THEN CAST(sum(avaluo) AS DOUBLE) / count(avaluo) END AS avg_appraisal
FROM view GROUP BY marca"""
)

TOP_BRANDS_BY_PROVINCE_SQL = view_sql(
    """, counts AS (SELECT provincia_nombre, marca, count(*) AS registrations FROM view
                WHERE marca IS NOT NULL GROUP BY provincia_nombre, marca),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY provincia_nombre
                                ORDER BY registrations DESC, marca) AS INTEGER) AS brand_rank FROM counts)
SELECT provincia_nombre, brand_rank, marca, registrations FROM ranked WHERE brand_rank <= 10"""
)

MONTHLY_REGISTRATIONS_BY_FUEL_SQL = view_sql(
    "SELECT anio, mes, tipo_combustible, count(*) AS registrations FROM view GROUP BY anio, mes, tipo_combustible"
)

WEEKEND_SHARE_BY_CANTON_SQL = view_sql(
    """SELECT canton, count(*) AS registrations, count(*) FILTER (WHERE es_fin_semana) AS weekend,
       (count(*) FILTER (WHERE es_fin_semana))::DOUBLE / count(*) AS weekend_share
FROM view GROUP BY canton"""
)

APPRAISAL_STATS_BY_CLASS_SQL = view_sql(
    """SELECT clase, sub_clase, count(*) AS n, min(avaluo) AS min_appraisal, max(avaluo) AS max_appraisal,
       avg(avaluo::DOUBLE) AS mean_appraisal, stddev_samp(avaluo::DOUBLE) AS stddev_appraisal
FROM view WHERE avaluo IS NOT NULL GROUP BY clase, sub_clase"""
)

MEDIAN_APPRAISAL_BY_MODEL_YEAR_SQL = view_sql(
    """SELECT anio_modelo, count(*) AS n, median(avaluo::DOUBLE) AS median_appraisal
FROM view WHERE avaluo IS NOT NULL GROUP BY anio_modelo"""
)

ELECTRIFIED_SHARE_BY_PROVINCE_SQL = view_sql(
    f""", flagged AS (SELECT provincia_nombre, anio,
       ({fold('tipo_combustible')} = 'ELECTRICO' OR starts_with({fold('tipo_combustible')}, 'HIBRIDO')) AS e
       FROM view)
SELECT provincia_nombre, anio, count(*) AS registrations, count(*) FILTER (WHERE e) AS electrified,
       (count(*) FILTER (WHERE e))::DOUBLE / count(*) AS electrified_share
FROM flagged GROUP BY provincia_nombre, anio"""
)

FLEET_AGE_BY_PROVINCE_SQL = view_sql(
    f""", aged AS (SELECT provincia_nombre, anio - {four_digit_year('anio_modelo')} AS age FROM view
        WHERE {four_digit_year('anio_modelo')} IS NOT NULL)
SELECT provincia_nombre, count(*) AS n, avg(age) AS mean_age,
       avg(CASE WHEN age <= 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS new_share
FROM aged GROUP BY provincia_nombre"""
)

HEAVY_VEHICLE_SHARE_BY_CANTON_SQL = view_sql(
    f"""SELECT canton, count(*) AS registrations, count(*) FILTER (WHERE {norm('tipo')} = 'PESADO') AS heavy,
       (count(*) FILTER (WHERE {norm('tipo')} = 'PESADO'))::DOUBLE / count(*) AS heavy_share
FROM view GROUP BY canton"""
)

REGISTRATIONS_BY_WEEKDAY_SQL = view_sql(
    """, days AS (SELECT dia_semana, es_fin_semana, count(*) AS registrations FROM view
        GROUP BY dia_semana, es_fin_semana)
SELECT *, registrations::DOUBLE / sum(registrations) OVER () AS share FROM days"""
)

APPRAISAL_HISTOGRAM_SQL = view_sql(
    """SELECT tipo, CAST(floor(avaluo / 5000) * 5000 AS BIGINT) AS band_start, count(*) AS registrations
FROM view WHERE avaluo IS NOT NULL AND avaluo >= 0 GROUP BY ALL"""
)

ROLLUP_PROVINCE_CANTON_SQL = view_sql(
    """SELECT CAST(2 - grouping(provincia_nombre) - grouping(canton) AS INTEGER) AS level, provincia_nombre, canton,
       count(*) AS registrations, CAST(sum(avaluo) AS DECIMAL(28,2)) AS total_appraisal
FROM view GROUP BY ROLLUP (provincia_nombre, canton)"""
)

CUBE_FUEL_CLASS_QUARTER_SQL = view_sql(
    """SELECT tipo_combustible, clase, trimestre, grouping(tipo_combustible) = 1 AS fuel_all,
       grouping(clase) = 1 AS class_all, grouping(trimestre) = 1 AS quarter_all, count(*) AS registrations
FROM view GROUP BY CUBE (tipo_combustible, clase, trimestre)"""
)

PIVOT_MONTH_BY_FUEL_SQL = view_sql(
    "SELECT tipo_combustible, anio, "
    + ", ".join(f"count(*) FILTER (WHERE mes = {m}) AS m{m:02d}" for m in range(1, 13))
    + " FROM view GROUP BY tipo_combustible, anio"
)

RUNNING_TOTAL_BY_PROVINCE_SQL = view_sql(
    """, daily AS (SELECT provincia_nombre, fecha, count(*) AS registrations FROM view GROUP BY ALL)
SELECT *, CAST(sum(registrations) OVER (PARTITION BY provincia_nombre ORDER BY fecha) AS BIGINT) AS running_total
FROM daily"""
)

MOVING_AVERAGE_7DAY_SQL = view_sql(
    """, daily AS (SELECT fecha, count(*) AS registrations FROM view GROUP BY fecha)
SELECT fecha, registrations,
       sum(registrations) OVER (ORDER BY fecha RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::DOUBLE / 7
       AS avg_7d
FROM daily"""
)

BRAND_RANK_WITHIN_CLASS_SQL = view_sql(
    """, totals AS (SELECT clase, marca, CAST(sum(avaluo) AS DECIMAL(28,2)) AS total_appraisal FROM view
          WHERE avaluo IS NOT NULL AND marca IS NOT NULL GROUP BY clase, marca)
SELECT *, CAST(dense_rank() OVER (PARTITION BY clase ORDER BY total_appraisal DESC) AS INTEGER) AS value_rank
FROM totals"""
)

MONTH_OVER_MONTH_BY_BRAND_SQL = view_sql(
    """, monthly AS (SELECT marca, anio, mes, count(*) AS registrations, anio * 12 + mes AS idx FROM view
           WHERE marca IS NOT NULL GROUP BY marca, anio, mes)
SELECT m.marca, m.anio, m.mes, m.registrations, coalesce(p.registrations, 0) AS previous,
       m.registrations - coalesce(p.registrations, 0) AS change
FROM monthly m LEFT JOIN monthly p ON p.marca = m.marca AND p.idx = m.idx - 1"""
)

TOP_MODELS_BY_MODEL_YEAR_SQL = view_sql(
    """, counts AS (SELECT anio_modelo, marca, modelo, count(*) AS registrations FROM view
          WHERE marca IS NOT NULL AND modelo IS NOT NULL GROUP BY anio_modelo, marca, modelo),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY anio_modelo
                            ORDER BY registrations DESC, marca, modelo) AS INTEGER) AS model_rank FROM counts)
SELECT anio_modelo, model_rank, marca, modelo, registrations FROM ranked WHERE model_rank <= 5"""
)

DISPLACEMENT_CLASS_MIX_BY_BRAND_SQL = view_sql(
    """, counts AS (SELECT marca, categoria_cilindraje, count(*) AS registrations FROM view GROUP BY ALL)
SELECT *, registrations::DOUBLE / sum(registrations) OVER (PARTITION BY marca) AS brand_share FROM counts"""
)

NEW_VEHICLE_SHARE_BY_MONTH_SQL = view_sql(
    f""", flagged AS (SELECT anio, mes, coalesce({four_digit_year('anio_modelo')} >= anio, false) AS is_new FROM view)
SELECT anio, mes, count(*) AS registrations, count(*) FILTER (WHERE is_new) AS new_vehicles,
       (count(*) FILTER (WHERE is_new))::DOUBLE / count(*) AS new_share
FROM flagged GROUP BY anio, mes"""
)

ENRICH_WITH_BRAND_CATALOG_SQL = view_sql(
    f""", catalog AS (
  SELECT {norm('marca')} AS brand, tipo, categoria FROM brand_catalog
  WHERE NOT (variable IS NULL AND marca IS NULL AND tipo IS NULL AND categoria IS NULL)),
best AS (SELECT brand, tipo, categoria FROM (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY tipo NULLS FIRST, categoria NULLS FIRST) AS r
  FROM catalog WHERE brand IS NOT NULL) WHERE r = 1)
SELECT CASE WHEN b.brand IS NULL THEN 'SIN CATALOGO' ELSE b.tipo END AS tipo,
       CASE WHEN b.brand IS NULL THEN 'SIN CATALOGO' ELSE b.categoria END AS categoria,
       count(*) AS registrations, CAST(sum(v.avaluo) AS DECIMAL(28,2)) AS total_appraisal
FROM view v LEFT JOIN best b ON v.marca = b.brand GROUP BY 1, 2"""
)

HEAVY_HITTER_MODELS_SQL = f"""WITH {clean_cte()},
counts AS (SELECT marca, modelo, count(*) AS approx_count FROM clean GROUP BY marca, modelo)
SELECT * FROM counts WHERE approx_count >= 0.01 * (SELECT count(*) FROM clean)"""

IMPORT_SHARE_BY_COUNTRY_SQL = f"""WITH {NULLED_CTE}
SELECT {norm('pais')} AS pais, count(*) AS registrations,
       count(*) FILTER (WHERE {fold('tipo_transaccion')} = 'IMPORTACION DIRECTA') AS imported,
       (count(*) FILTER (WHERE {fold('tipo_transaccion')} = 'IMPORTACION DIRECTA'))::DOUBLE / count(*) AS import_share
FROM nulled GROUP BY 1"""

OWNER_TYPE_MIX_BY_PROVINCE_SQL = f"""WITH {NULLED_CTE},
p AS (SELECT {PROVINCE_CASE.format(c=strip('canton'))} AS provincia_nombre, {fold('persona')} AS persona FROM nulled)
SELECT provincia_nombre, count(*) FILTER (WHERE persona = 'NATURAL') AS natural,
       count(*) FILTER (WHERE persona = 'JURIDICA') AS juridica,
       count(*) FILTER (WHERE persona IS NULL OR persona NOT IN ('NATURAL', 'JURIDICA')) AS other_or_missing,
       CASE WHEN count(*) FILTER (WHERE persona IN ('NATURAL', 'JURIDICA')) > 0 THEN
         (count(*) FILTER (WHERE persona = 'JURIDICA'))::DOUBLE
         / count(*) FILTER (WHERE persona IN ('NATURAL', 'JURIDICA')) END AS juridica_share
FROM p GROUP BY provincia_nombre"""

REGISTRATIONS_BY_CATALOG_PROVINCE_SQL = view_sql(
    f""", joined AS (SELECT v.provincia_nombre AS prefix_province, v.canton, k.codigo IS NOT NULL AS listed,
                  CASE WHEN k.codigo IS NOT NULL THEN k.provincia ELSE 'SIN CATALOGO' END AS catalog_province
           FROM view v LEFT JOIN canton_catalog k ON v.canton = k.codigo)
SELECT prefix_province, catalog_province,
       CASE WHEN bool_or(listed) AND prefix_province <> 'NO IDENTIFICADA' AND catalog_province IS NOT NULL
            THEN {fold('catalog_province')} = {fold('prefix_province')} END AS agrees,
       count(DISTINCT canton) AS cantons, count(*) AS registrations
FROM joined GROUP BY prefix_province, catalog_province"""
)
