"""DuckDB SQL stating what the repair jobs return, over views named after the source tables."""

from __future__ import annotations

from starmart.plans.registrations_sql import PROVINCE_CASE, clean_cte, date_sql, norm, nul, number, strip
from starmart.plans.vehicles_sql import RESTORE_CANTON_LEADING_ZEROS_SQL

_TEXT = strip(nul("avaluo"))
_COMMA = f"coalesce(regexp_full_match({_TEXT}, '[^.,]*,[^.,]*'), false)"
_REPAIRS = f"""{clean_cte()},
texts AS (SELECT DISTINCT lote, linea, {_COMMA} AS comma, {number(f"replace({_TEXT}, ',', '.')", 'DECIMAL(18,2)')} AS pointed
          FROM vehicle_registrations),
lines AS (SELECT DISTINCT ON (lote, linea) c.*, comma, CASE WHEN comma THEN pointed ELSE avaluo END AS amount
          FROM clean c JOIN texts USING (lote, linea)),
typical AS (SELECT marca, modelo, anio_modelo, median(amount::DECIMAL(20,3)) AS middle FROM lines WHERE amount > 0
            GROUP BY ALL HAVING count(*) >= 5),
judged AS (SELECT l.*, coalesce(amount > 10 * middle, false) AS slip FROM lines l LEFT JOIN typical t
             ON l.marca IS NOT DISTINCT FROM t.marca AND l.modelo IS NOT DISTINCT FROM t.modelo
            AND l.anio_modelo IS NOT DISTINCT FROM t.anio_modelo),
repaired AS (SELECT *, CASE WHEN slip THEN ((amount * 100)::HUGEINT + 50) // 100 / 100 ELSE amount END::DECIMAL(18,2) AS right_avaluo
             FROM judged)"""

REPAIR_APPRAISALS_SQL = f"""WITH {_REPAIRS}
SELECT lote, linea, avaluo, right_avaluo AS repaired_avaluo,
       CASE WHEN comma AND slip THEN 'both' WHEN slip THEN 'slip' ELSE 'comma' END AS repair
FROM repaired WHERE amount IS NOT NULL AND (comma OR slip)"""

_FOLDED = ", ".join(
    f"strip_accents({norm(c)}) AS {c}"
    for c in ("marca", "modelo", "pais", "anio_modelo", "clase", "sub_clase", "tipo", "tipo_combustible")
)
REFRESH_REPAIRED_STAR_SQL = f"""WITH short_codes AS ({RESTORE_CANTON_LEADING_ZEROS_SQL}), {_REPAIRS},
placed AS (SELECT r.* REPLACE (coalesce(restored_canton, r.canton) AS canton) FROM repaired r LEFT JOIN short_codes s ON r.canton = s.canton)
SELECT categoria, {_FOLDED}, cilindraje, canton, {PROVINCE_CASE.format(c='canton')} AS provincia_nombre,
       fecha_proceso AS fecha, right_avaluo AS avaluo
FROM placed WHERE fecha_proceso IS NOT NULL"""

REFRESH_STAR_FROM_AUDITED_FILES_SQL = f"""WITH files AS (
  SELECT lote, count(*) AS rows_read, count(*) FILTER ({date_sql(nul('fecha_proceso'))} IS NULL) AS rows_without_date
  FROM vehicle_registrations GROUP BY lote)
SELECT *, rows_without_date * 50 <= rows_read AS accepted,
       CASE WHEN rows_without_date * 50 <= rows_read THEN rows_read - rows_without_date ELSE 0 END AS rows_loaded FROM files"""
