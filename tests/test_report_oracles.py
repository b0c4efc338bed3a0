"""Reports agree with SQL over the fact joined to its dimensions."""

from __future__ import annotations

import pytest

from starmart.plans import reports as P
from starmart.plans import reports_sql as S

from compare import assert_same_rows
from support import duck_for

CASES = [
    (P.registrations_by_province_quarter_class, S.REGISTRATIONS_BY_PROVINCE_QUARTER_CLASS_SQL),
    (P.registrations_by_brand, S.REGISTRATIONS_BY_BRAND_SQL),
    (P.top_brands_by_province_job, S.TOP_BRANDS_BY_PROVINCE_SQL),
    (P.monthly_registrations_by_fuel, S.MONTHLY_REGISTRATIONS_BY_FUEL_SQL),
    (P.weekend_share_by_canton_job, S.WEEKEND_SHARE_BY_CANTON_SQL),
    (P.appraisal_stats_by_class_job, S.APPRAISAL_STATS_BY_CLASS_SQL),
    (P.median_appraisal_by_model_year_job, S.MEDIAN_APPRAISAL_BY_MODEL_YEAR_SQL),
    (P.electrified_share_by_province_job, S.ELECTRIFIED_SHARE_BY_PROVINCE_SQL),
    (P.fleet_age_by_province_job, S.FLEET_AGE_BY_PROVINCE_SQL),
    (P.heavy_vehicle_share_by_canton, S.HEAVY_VEHICLE_SHARE_BY_CANTON_SQL),
    (P.registrations_by_weekday, S.REGISTRATIONS_BY_WEEKDAY_SQL),
    (P.appraisal_histogram_job, S.APPRAISAL_HISTOGRAM_SQL),
    (P.rollup_province_canton_job, S.ROLLUP_PROVINCE_CANTON_SQL),
    (P.cube_fuel_class_quarter_job, S.CUBE_FUEL_CLASS_QUARTER_SQL),
    (P.pivot_month_by_fuel_job, S.PIVOT_MONTH_BY_FUEL_SQL),
    (P.running_total_by_province_job, S.RUNNING_TOTAL_BY_PROVINCE_SQL),
    (P.moving_average_7day_job, S.MOVING_AVERAGE_7DAY_SQL),
    (P.brand_rank_within_class_job, S.BRAND_RANK_WITHIN_CLASS_SQL),
    (P.month_over_month_by_brand_job, S.MONTH_OVER_MONTH_BY_BRAND_SQL),
    (P.top_models_by_model_year_job, S.TOP_MODELS_BY_MODEL_YEAR_SQL),
    (P.displacement_class_mix_by_brand, S.DISPLACEMENT_CLASS_MIX_BY_BRAND_SQL),
    (P.new_vehicle_share_by_month_job, S.NEW_VEHICLE_SHARE_BY_MONTH_SQL),
    (P.enrich_with_brand_catalog, S.ENRICH_WITH_BRAND_CATALOG_SQL),
    (P.heavy_hitter_models_job, S.HEAVY_HITTER_MODELS_SQL),
    (P.import_share_by_country_job, S.IMPORT_SHARE_BY_COUNTRY_SQL),
    (P.owner_type_mix_by_province_job, S.OWNER_TYPE_MIX_BY_PROVINCE_SQL),
    (P.registrations_by_catalog_province, S.REGISTRATIONS_BY_CATALOG_PROVINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, scale, job, sql):
    source = request.getfixturevalue(scale)
    assert_same_rows(job(spark, source), duck_for(source).execute(sql).df())
