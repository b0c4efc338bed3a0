"""Incremental loads end where one full build ends."""

from __future__ import annotations

from starmart.plans import incremental as I
from starmart.plans import registrations_sql as S

from compare import assert_same_rows
from support import duck_for
from test_plans import plan_of


def test_upsert_equals_full_dimension(spark, small_dir):
    expected = duck_for(small_dir).execute(S.UPSERT_VEHICLE_DIMENSION_INCREMENTAL_SQL).df()
    assert_same_rows(I.upsert_vehicle_dimension_incremental(spark, small_dir), expected)


def test_reloading_files_replaces_their_rows(spark, odd_dir):
    expected = duck_for(odd_dir).execute(S.MERGE_FACT_BY_BATCH_SQL).df()
    assert_same_rows(I.merge_fact_by_batch(spark, odd_dir), expected)


def test_new_members_are_found_once_and_not_through_the_driver(spark):
    # Made-up rows: one stored member, one null member and one new one.
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "canton string, linea long")
    rows = rows.selectExpr("canton", "timestamp'2024-01-01' AS recibido_en", "'f' AS lote", "linea")
    stored = spark.createDataFrame([(4, "a"), (5, None)], "ubicacion_key long, canton string")
    added = I.new_members(stored, rows, ("canton",), "ubicacion_key")
    assert [tuple(r) for r in added.collect()] == [(6, "b")]
    plan = plan_of(added)
    assert "HashAggregate" not in plan
    assert "Broadcast" not in plan
