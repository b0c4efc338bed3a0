"""DuckDB SQL stating what the vehicle jobs return, over views named after the source tables."""

from __future__ import annotations

from starmart.plans.registrations_sql import PROVINCE_CASE, clean_cte, norm, strip

VEHICLE_CANTON_HISTORY_SQL = f"""WITH {clean_cte()},
days AS (SELECT DISTINCT ON (codigo_vehiculo, fecha_proceso) codigo_vehiculo, fecha_proceso, canton FROM clean
         WHERE codigo_vehiculo IS NOT NULL AND fecha_proceso IS NOT NULL AND canton IS NOT NULL
         ORDER BY codigo_vehiculo, fecha_proceso, recibido_en DESC, lote DESC, linea DESC),
stays AS (SELECT * FROM days
          QUALIFY canton IS DISTINCT FROM lag(canton) OVER (PARTITION BY codigo_vehiculo ORDER BY fecha_proceso))
SELECT codigo_vehiculo, canton, {PROVINCE_CASE.format(c='canton')} AS provincia_nombre, fecha_proceso AS valid_from,
       CAST(lead(fecha_proceso) OVER (PARTITION BY codigo_vehiculo ORDER BY fecha_proceso) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM stays"""

RESIDUAL_VALUE_BY_VEHICLE_AGE_SQL = f"""WITH {clean_cte()},
lines AS (SELECT DISTINCT lote, linea, marca, modelo, {norm('clase')} AS clase, avaluo::DOUBLE AS avaluo,
                 (year(fecha_proceso) - CAST({strip('anio_modelo')} AS INTEGER))::INTEGER AS age
          FROM clean WHERE fecha_proceso IS NOT NULL AND avaluo > 0 AND marca IS NOT NULL AND modelo IS NOT NULL
            AND CASE WHEN regexp_full_match({strip('anio_modelo')}, '[0-9]{{4}}') THEN true ELSE false END),
new AS (SELECT marca, modelo, median(avaluo) AS new_value FROM lines WHERE age <= 0 GROUP BY ALL)
SELECT clase, age, count(*) AS vehicles, median(avaluo / new_value) AS median_ratio
FROM lines JOIN new USING (marca, modelo) WHERE age >= 1 GROUP BY clase, age"""

RESTORE_CANTON_LEADING_ZEROS_SQL = f"""WITH {clean_cte()},
short AS (SELECT canton, count(*) AS registrations FROM clean
          WHERE regexp_full_match(canton, '[0-9]{{4}}') AND canton NOT IN (SELECT codigo FROM canton_catalog) GROUP BY canton)
SELECT canton, codigo AS restored_canton, descripcion AS canton_name, registrations,
       {PROVINCE_CASE.format(c='canton')} AS province_as_loaded, {PROVINCE_CASE.format(c='codigo')} AS province_restored
FROM short JOIN canton_catalog ON codigo = '0' || canton"""

_LATEST = ", ".join(
    f"arg_max({c}, row(coalesce(fecha_proceso, DATE '0001-01-01'), rn)) FILTER ({c} IS NOT NULL) AS {c}"
    for c in ("marca", "modelo", "pais", "anio_modelo", "clase", "sub_clase", "tipo", "tipo_combustible", "cilindraje", "canton", "avaluo")
)
CURRENT_VEHICLE_REGISTER_SQL = f"""WITH {clean_cte()},
rows AS (SELECT * REPLACE ({norm('clase')} AS clase, {norm('sub_clase')} AS sub_clase, {norm('tipo')} AS tipo,
           CASE WHEN regexp_full_match({strip('anio_modelo')}, '[0-9]{{4}}') THEN {strip('anio_modelo')} END AS anio_modelo)
         FROM clean WHERE codigo_vehiculo IS NOT NULL)
SELECT codigo_vehiculo, {_LATEST}, max(fecha_proceso) AS last_registration FROM rows GROUP BY codigo_vehiculo"""

MONTHLY_FLEET_BY_PROVINCE_SQL = f"""WITH stays AS ({VEHICLE_CANTON_HISTORY_SQL}),
steps AS (SELECT provincia_nombre AS p, valid_from AS d,
                 lag(provincia_nombre) OVER (PARTITION BY codigo_vehiculo ORDER BY valid_from) AS b FROM stays),
events AS (SELECT p, d, 'joined' AS kind, 1 AS n FROM steps WHERE b IS NULL
           UNION ALL SELECT p, d, 'in', 1 FROM steps WHERE b <> p
           UNION ALL SELECT b, d, 'out', -1 FROM steps WHERE b <> p),
months AS (SELECT unnest(generate_series(date_trunc('month', min(recibido_en)), date_trunc('month', max(recibido_en)),
                                         INTERVAL 1 MONTH))::DATE AS month FROM vehicle_registrations)
SELECT p AS provincia_nombre, month, coalesce(sum(n) FILTER (d < month), 0)::BIGINT AS opening,
       count(*) FILTER (kind = 'joined' AND date_trunc('month', d) = month) AS joined,
       count(*) FILTER (kind = 'in' AND date_trunc('month', d) = month) AS moved_in,
       count(*) FILTER (kind = 'out' AND date_trunc('month', d) = month) AS moved_out,
       coalesce(sum(n) FILTER (d < month + INTERVAL 1 MONTH), 0)::BIGINT AS closing
FROM events, months GROUP BY p, month"""
