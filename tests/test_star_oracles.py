"""The star builders agree with an independent SQL statement of the same rules."""

from __future__ import annotations

import pytest

from starmart.plans import registrations as R
from starmart.plans import registrations_sql as S

from compare import assert_same_rows
from support import duck_for

CASES = [
    ("clean_registrations", R.clean_registrations_job, S.CLEAN_REGISTRATIONS_SQL),
    ("build_dim_vehicle", R.build_dim_vehicle, S.BUILD_DIM_VEHICLE_SQL),
    ("build_dim_technology", R.build_dim_technology, S.BUILD_DIM_TECHNOLOGY_SQL),
    ("build_dim_location", R.build_dim_location, S.BUILD_DIM_LOCATION_SQL),
    ("build_dim_time", R.build_dim_time, S.BUILD_DIM_TIME_SQL),
    ("build_fact_registrations", R.build_fact_registrations, S.BUILD_FACT_REGISTRATIONS_SQL),
    ("fact_registrations_as_written", R.fact_registrations_as_written, S.FACT_REGISTRATIONS_AS_WRITTEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, scale, name, job, sql):
    source = request.getfixturevalue(scale)
    assert_same_rows(job(spark, source), duck_for(source).execute(sql).df())
