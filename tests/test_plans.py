"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, pruned scans, broadcast lookups."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart.plans import audits as A
from starmart.plans import reports as P
from starmart.plans.registrations import build_star
from starmart.sources.tables import read_registrations, read_source
from starmart.sources.workspace import cut_lineage

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_lookups_are_broadcast_hash_joins(spark, small_dir):
    plan = plan_of(build_star(read_registrations(spark, small_dir)).fact)
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan
    assert not any(word in plan for word in FORBIDDEN)


def test_flagship_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(P.registrations_by_province_quarter_class(spark, small_dir))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema == ["ReadSchema: struct<avaluo:string,fecha_proceso:string,cilindraje:string,canton:string>"]


@pytest.mark.parametrize(
    "job",
    [P.registrations_by_brand, P.top_brands_by_province_job, P.rollup_province_canton_job,
     P.cube_fuel_class_quarter_job, P.moving_average_7day_job, P.enrich_with_brand_catalog,
     A.quality_profile_by_batch_job, A.decode_codes_with_lists_job, A.canton_code_audit_job,
     A.fuel_type_imputation_job, A.date_format_ambiguity_job],
    ids=lambda f: f.__name__,
)
def test_no_python_or_pairwise_joins(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(word in plan for word in FORBIDDEN)


def test_rows_are_split_by_stored_violations(spark, small_dir):
    raw = read_registrations(spark, small_dir)
    stored = cut_lineage(A.spec_violations(raw, read_source(spark, small_dir, "field_specs")))
    parts = A.split_by_violations(raw, stored)
    # Checking values again would explode every row into its fields.
    assert not any("Generate" in plan_of(part) for part in parts)
    assert sum(part.count() for part in parts) == raw.count()


def test_purchase_lags_come_from_one_pass(spark, small_dir):
    assert "parquet" not in plan_of(A.purchase_to_registration_lag_job(spark, small_dir))
