"""Audits agree with SQL statements of the same rules."""

from __future__ import annotations

import pytest

from starmart.plans import audits as A
from starmart.plans import audits_sql as S

from compare import assert_same_rows
from support import duck_for

CASES = [
    (A.fact_loss_by_batch_job, S.FACT_LOSS_BY_BATCH_SQL),
    (A.late_arrivals_by_batch_job, S.LATE_ARRIVALS_BY_BATCH_SQL),
    (A.date_format_ambiguity_job, S.DATE_FORMAT_AMBIGUITY_SQL),
    (A.quality_profile_by_batch_job, S.QUALITY_PROFILE_BY_BATCH_SQL),
    (A.exact_duplicate_rows_job, S.EXACT_DUPLICATE_ROWS_SQL),
    (A.dedup_registrations_job, S.DEDUP_REGISTRATIONS_SQL),
    (A.registration_history_per_vehicle, S.REGISTRATION_HISTORY_PER_VEHICLE_SQL),
    (A.vehicle_code_conflicts_job, S.VEHICLE_CODE_CONFLICTS_SQL),
    (A.unknown_brands_job, S.UNKNOWN_BRANDS_SQL),
    (A.canton_code_audit_job, S.CANTON_CODE_AUDIT_SQL),
    (A.brand_spelling_variants_job, S.BRAND_SPELLING_VARIANTS_SQL),
    (A.decode_codes_with_lists_job, S.DECODE_CODES_WITH_LISTS_SQL),
    (A.purchase_to_registration_lag_job, S.PURCHASE_TO_REGISTRATION_LAG_SQL),
    (A.fuel_type_imputation_job, S.FUEL_TYPE_IMPUTATION_SQL),
    (A.appraisal_outliers_job, S.APPRAISAL_OUTLIERS_SQL),
    (A.original_job_parity_report, S.ORIGINAL_JOB_PARITY_REPORT_SQL),
    (A.brand_variant_clusters_job, S.BRAND_VARIANT_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, scale, job, sql):
    source = request.getfixturevalue(scale)
    assert_same_rows(job(spark, source), duck_for(source).execute(sql).df())
