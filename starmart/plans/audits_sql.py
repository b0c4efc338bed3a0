"""DuckDB SQL stating what the audits return, over views named after the source tables."""

from __future__ import annotations

from starmart.plans.registrations_sql import (
    NULLED_CTE,
    PROVINCE_CASE,
    RAW_FIELDS,
    clean_cte,
    date_sql,
    day_first,
    month_first,
    norm,
    nul,
    star_sql,
    strip,
    year_first,
)


def fold(c: str) -> str:
    return f"strip_accents({norm(c)})"


FACT_LOSS_BY_BATCH_SQL = f"""WITH {NULLED_CTE}
SELECT lote, count(*) AS rows_read, count({date_sql('fecha_proceso')}) AS rows_loaded,
       count(*) FILTER (WHERE fecha_proceso IS NULL) AS rows_missing_date,
       count(*) FILTER (WHERE fecha_proceso IS NOT NULL AND {date_sql('fecha_proceso')} IS NULL) AS rows_bad_date
FROM nulled GROUP BY lote"""

QUARANTINE_UNRESOLVED_ROWS_SQL = f"""WITH {NULLED_CTE}
SELECT r.lote, r.linea, r.codigo_vehiculo, r.fecha_proceso,
       CASE WHEN n.fecha_proceso IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM vehicle_registrations r POSITIONAL JOIN nulled n
WHERE {date_sql('n.fecha_proceso')} IS NULL"""

LATE_ARRIVALS_BY_BATCH_SQL = f"""WITH {NULLED_CTE},
d AS (SELECT lote, CAST(try_strptime(regexp_extract(lote, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS file_date,
             {date_sql('fecha_proceso')} AS fecha FROM nulled),
l AS (SELECT lote, file_date, date_diff('day', fecha, file_date) AS lag FROM d)
SELECT lote, any_value(file_date) AS file_date, count(*) AS rows, count(*) FILTER (WHERE lag > 1) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS future_rows,
       CAST(CASE WHEN max(lag) IS NOT NULL THEN greatest(max(lag), 0) END AS INTEGER) AS max_lag_days
FROM l GROUP BY lote"""

_S = strip("fecha_proceso")
DATE_FORMAT_AMBIGUITY_SQL = f"""WITH {NULLED_CTE},
r AS (SELECT lote, {day_first(_S)} AS df, {month_first(_S)} AS mf, {year_first(_S)} AS yf FROM nulled)
SELECT lote,
  count(*) FILTER (WHERE df IS NOT NULL AND mf IS NOT NULL AND df <> mf) AS ambiguous,
  count(*) FILTER (WHERE df IS NOT NULL AND mf IS NULL) AS day_first_only,
  count(*) FILTER (WHERE mf IS NOT NULL AND df IS NULL) AS month_first_only,
  count(*) FILTER (WHERE (df IS NOT NULL AND mf IS NOT NULL AND df = mf) OR yf IS NOT NULL) AS unambiguous,
  count(*) FILTER (WHERE df IS NULL AND mf IS NULL AND yf IS NULL) AS unparseable
FROM r GROUP BY lote"""


def _invalid(f: str) -> str:
    if f in ("avaluo", "cilindraje"):
        return f"NOT regexp_full_match({strip(f)}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    if f in ("fecha_proceso", "fecha_compra"):
        return f"{date_sql(f)} IS NULL"
    if f == "anio_modelo":
        return f"NOT regexp_full_match({strip(f)}, '[0-9]{{4}}')"
    return "false"


QUALITY_PROFILE_BY_BATCH_SQL = f"""WITH {NULLED_CTE},
long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT lote, '{f}' AS campo, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {f} IS NOT NULL AND {_invalid(f)}) AS invalid FROM nulled GROUP BY lote"
    for f in RAW_FIELDS
) + """)
SELECT * FROM long WHERE campo IN (SELECT campo FROM field_specs)"""

_ALL_COLUMNS = ", ".join([*RAW_FIELDS, "lote", "linea", "recibido_en"])

EXACT_DUPLICATE_ROWS_SQL = f"""SELECT lote, linea, copies FROM (
  SELECT {_ALL_COLUMNS}, count(*) AS copies FROM vehicle_registrations GROUP BY ALL) WHERE copies > 1"""

DEDUP_REGISTRATIONS_SQL = f"SELECT DISTINCT {_ALL_COLUMNS} FROM vehicle_registrations"

REGISTRATION_HISTORY_PER_VEHICLE_SQL = f"""WITH {clean_cte()},
lines AS (SELECT codigo_vehiculo, lote, linea, max(fecha_proceso) AS fecha FROM clean
          WHERE codigo_vehiculo IS NOT NULL GROUP BY ALL)
SELECT codigo_vehiculo, count(*) AS registrations, min(fecha) AS first_date, max(fecha) AS last_date,
       count(DISTINCT fecha) AS distinct_dates
FROM lines GROUP BY codigo_vehiculo"""

VEHICLE_CODE_CONFLICTS_SQL = f"""WITH {clean_cte()},
c AS (SELECT codigo_vehiculo, count(DISTINCT marca) AS n_brands, count(DISTINCT modelo) AS n_models,
             count(DISTINCT {strip('anio_modelo')}) AS n_model_years
      FROM clean WHERE codigo_vehiculo IS NOT NULL GROUP BY codigo_vehiculo)
SELECT * FROM c WHERE n_brands > 1 OR n_models > 1 OR n_model_years > 1"""

_CATALOG_BRANDS = f"""catalog AS (SELECT DISTINCT {norm('marca')} AS brand FROM brand_catalog
  WHERE NOT (variable IS NULL AND marca IS NULL AND tipo IS NULL AND categoria IS NULL)
    AND {norm('marca')} IS NOT NULL)"""

UNKNOWN_BRANDS_SQL = f"""WITH {clean_cte()}, {_CATALOG_BRANDS}
SELECT marca, count(*) AS registrations FROM clean
WHERE marca IS NOT NULL AND marca NOT IN (SELECT brand FROM catalog) GROUP BY marca"""

CANTON_CODE_AUDIT_SQL = f"""WITH {clean_cte()},
counts AS (SELECT canton, count(*) AS registrations FROM clean WHERE canton IS NOT NULL GROUP BY canton),
j AS (SELECT c.canton, c.registrations, k.codigo IS NOT NULL AS in_catalog, k.provincia AS catalog_province,
             {PROVINCE_CASE.format(c='c.canton')} AS prefix_province
      FROM counts c LEFT JOIN canton_catalog k ON c.canton = k.codigo)
SELECT *, CASE WHEN catalog_province IS NULL OR prefix_province = 'NO IDENTIFICADA' THEN NULL
               ELSE {fold('catalog_province')} = {fold('prefix_province')} END AS agrees
FROM j"""

BRAND_SPELLING_VARIANTS_SQL = f"""WITH pairs AS (
  SELECT {norm(nul('marca'))} AS clean, marca AS raw, count(*) AS n FROM vehicle_registrations
  WHERE {norm(nul('marca'))} IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY clean ORDER BY n DESC, raw) AS r FROM pairs)
SELECT clean AS marca, count(*) AS spellings, sum(n)::BIGINT AS registrations,
       max(CASE WHEN r = 1 THEN raw END) AS top_spelling
FROM ranked GROUP BY clean"""

_CODED = (
    ("tipo_combustible", "TIPO_COMBUSTIBLE"),
    ("sub_clase", "SUB_CLASE"),
    ("tipo_servicio", "TIPO_SERVICIO"),
    ("tipo_transaccion", "TIPO_TRANSACCION"),
    ("color_1", "COLOR"),
    ("persona", "PERSONA"),
)
DECODE_CODES_WITH_LISTS_SQL = f"""WITH {NULLED_CTE},
vals AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{v}' AS variable, {fold(f)} AS valor FROM nulled" for f, v in _CODED
) + f"""),
counts AS (SELECT variable, valor, count(*) AS registrations FROM vals WHERE valor IS NOT NULL GROUP BY ALL),
known AS (SELECT DISTINCT variable, {fold(nul('valor'))} AS valor FROM code_lists
          WHERE variable IS NOT NULL AND {fold(nul('valor'))} IS NOT NULL)
SELECT c.variable, c.valor, c.registrations,
       EXISTS (SELECT 1 FROM known k WHERE k.variable = c.variable AND k.valor = c.valor) AS in_list
FROM counts c"""

PURCHASE_TO_REGISTRATION_LAG_SQL = f"""WITH {NULLED_CTE},
lines AS (SELECT DISTINCT ON (lote, linea) lote, linea, clase,
                 date_diff('day', {date_sql('fecha_compra', pivot=50)}, {date_sql('fecha_proceso', pivot=50)}) AS lag
          FROM nulled),
pairs AS (SELECT clase, lag FROM lines WHERE lag IS NOT NULL),
ranked AS (SELECT clase, lag, row_number() OVER (PARTITION BY clase ORDER BY lag) AS k,
                  count(*) OVER (PARTITION BY clase) AS n FROM pairs)
SELECT clase, max(n) AS pairs, CAST(max(CASE WHEN k = ceil(n / 2.0) THEN lag END) AS INTEGER) AS median_lag_days,
       count(*) FILTER (WHERE lag < 0) AS negative_lags
FROM ranked GROUP BY clase"""

FUEL_TYPE_IMPUTATION_SQL = f"""WITH {clean_cte()},
counts AS (SELECT marca, modelo, tipo_combustible, count(*) AS n FROM clean
           WHERE tipo_combustible IS NOT NULL GROUP BY ALL),
mode AS (SELECT marca, modelo, tipo_combustible AS imputed_fuel FROM (
           SELECT *, row_number() OVER (PARTITION BY marca, modelo ORDER BY n DESC, tipo_combustible) AS r
           FROM counts) WHERE r = 1),
missing AS (SELECT DISTINCT ON (lote, linea) lote, linea, marca, modelo FROM clean WHERE tipo_combustible IS NULL)
SELECT m.lote, m.linea, m.marca, m.modelo, d.imputed_fuel
FROM missing m LEFT JOIN mode d ON m.marca IS NOT DISTINCT FROM d.marca AND m.modelo IS NOT DISTINCT FROM d.modelo"""

APPRAISAL_OUTLIERS_SQL = f"""WITH {clean_cte()},
rows AS (SELECT DISTINCT ON (lote, linea) lote, linea, marca, modelo, anio_modelo, avaluo FROM clean
         WHERE avaluo IS NOT NULL),
med AS (SELECT marca, modelo, anio_modelo, count(*) AS n, median(avaluo::DOUBLE) AS group_median
        FROM rows GROUP BY ALL),
dev AS (SELECT r.*, m.n, m.group_median, abs(r.avaluo::DOUBLE - m.group_median) AS d
        FROM rows r JOIN med m ON r.marca IS NOT DISTINCT FROM m.marca AND r.modelo IS NOT DISTINCT FROM m.modelo
          AND r.anio_modelo IS NOT DISTINCT FROM m.anio_modelo),
mad AS (SELECT marca, modelo, anio_modelo, median(d) AS mad FROM dev GROUP BY ALL)
SELECT v.lote, v.linea, v.marca, v.modelo, v.anio_modelo, v.avaluo, v.group_median, a.mad
FROM dev v JOIN mad a ON v.marca IS NOT DISTINCT FROM a.marca AND v.modelo IS NOT DISTINCT FROM a.modelo
  AND v.anio_modelo IS NOT DISTINCT FROM a.anio_modelo
WHERE v.n >= 5 AND a.mad > 0 AND v.d > 5 * a.mad"""

_SPEC_PAIRS = ", ".join(f"('{f}', {f})" for f in RAW_FIELDS)
VALIDATE_REGISTRATIONS_AGAINST_SPECS_SQL = f"""WITH vals AS (
  SELECT lote, linea, u.campo, u.valor FROM vehicle_registrations,
  LATERAL (SELECT * FROM (VALUES {_SPEC_PAIRS}) t(campo, valor)) u),
checked AS (SELECT v.*, s.formato, s.longitud_min, s.longitud_max FROM vals v JOIN field_specs s USING (campo)
            WHERE v.valor IS NOT NULL AND v.valor NOT IN ({", ".join("'" + t.replace("'", "''") + "'" for t in ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'))})),
failed AS (
  SELECT lote, linea, campo, 'length' AS rule, valor FROM checked
  WHERE length({strip('valor')}) NOT BETWEEN longitud_min AND longitud_max
  UNION ALL
  SELECT lote, linea, campo, 'format' AS rule, valor FROM checked
  WHERE (formato = 'Numerico' AND NOT regexp_full_match({strip('valor')}, '[+-]?[0-9]+(\\.[0-9]+)?'))
     OR (formato = 'Fecha' AND NOT coalesce(
          regexp_full_match({strip('valor')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}')
          AND {day_first(strip('valor'))} IS NOT NULL, false)))
SELECT DISTINCT ON (lote, linea, campo, rule) lote, linea, campo, rule, valor FROM failed"""

_PARITY_ROWS = f"""{NULLED_CTE},
r AS (SELECT {norm('pais')} AS pais, pais AS pais_raw, {date_sql('fecha_proceso')} AS dd,
             {date_sql('fecha_proceso', as_written=True)} AS dw, canton AS craw, {strip('canton')} AS c FROM nulled),
m AS (SELECT c, count(*) AS members FROM (SELECT DISTINCT craw, c FROM r) GROUP BY c)"""


def _parity(expr: str) -> str:
    return f"(WITH {_PARITY_ROWS} SELECT {expr} FROM r LEFT JOIN m ON r.c IS NOT DISTINCT FROM m.c)"


ORIGINAL_JOB_PARITY_REPORT_SQL = f"""
SELECT 'rows_default' AS metric, ({star_sql('SELECT count(*) FROM fact')}) AS row_count
UNION ALL SELECT 'rows_as_written', ({star_sql('SELECT count(*) FROM fact', as_written=True)})
UNION ALL SELECT 'lost_country', {_parity("count(*) FILTER (WHERE dd IS NOT NULL AND pais_raw IS DISTINCT FROM pais)")}
UNION ALL SELECT 'lost_padded_canton', {_parity("count(*) FILTER (WHERE craw IS NOT NULL AND craw <> r.c)")}
UNION ALL SELECT 'extra_canton_copies', {_parity("coalesce(sum(members - 1) FILTER (WHERE craw IS NOT NULL AND craw = r.c), 0)::BIGINT")}
UNION ALL SELECT 'redated', {_parity("count(*) FILTER (WHERE dd IS NOT NULL AND dw IS NOT NULL AND dd <> dw)")}
UNION ALL SELECT 'lost_date_as_written', {_parity("count(*) FILTER (WHERE dd IS NOT NULL AND dw IS NULL)")}"""

# Brute force: every pair of nodes compared by edit distance, components by recursive reachability.
BRAND_VARIANT_CLUSTERS_SQL = f"""WITH RECURSIVE {clean_cte()},
nodes AS (SELECT marca, count(*) AS registrations FROM clean
          WHERE marca IS NOT NULL AND length(marca) >= 4 GROUP BY marca),
links AS (SELECT a.marca AS a, b.marca AS b FROM nodes a JOIN nodes b
          ON a.marca <> b.marca AND abs(length(a.marca) - length(b.marca)) <= 1 AND levenshtein(a.marca, b.marca) = 1),
reach(node, other) AS (SELECT marca, marca FROM nodes UNION SELECT l.b, r.other FROM reach r JOIN links l ON l.a = r.node),
comp AS (SELECT node AS marca, min(other) AS component FROM reach GROUP BY node),
tagged AS (SELECT n.marca, n.registrations, c.component FROM nodes n JOIN comp c USING (marca)),
per AS (SELECT component, count(*) AS cluster_size,
               arg_min(marca, (-registrations, marca)) AS cluster FROM tagged GROUP BY component)
SELECT t.marca, p.cluster, t.registrations, p.cluster_size FROM tagged t JOIN per p USING (component)"""
