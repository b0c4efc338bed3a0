"""Copy detection tells shifted nulls apart."""

from __future__ import annotations

from starmart.plans.audits import dedup_registrations, exact_duplicate_rows, registration_history
from starmart.sources import tables

from test_plans import plan_of


def test_shifted_nulls_are_not_copies(spark):
    # Made-up rows: two true copies, and two rows of one line whose null sits in different columns.
    rows = [("f1", 2, "A", None), ("f1", 2, None, "A"), ("f2", 5, "B", "C"), ("f2", 5, "B", "C"), ("f3", 1, None, None)]
    df = spark.createDataFrame(rows, "lote string, linea long, marca string, modelo string")
    assert [tuple(r) for r in exact_duplicate_rows(df).collect()] == [("f2", 5, 2)]


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    # Made-up rows: every line twice.
    rows = spark.range(400).selectExpr("concat('f', id % 2) AS lote", "id % 200 AS linea")
    found = dedup_registrations(rows)
    assert found.count() == 200
    assert found.rdd.getNumPartitions() == 40


def test_histories_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    # Made-up rows: two vehicles, every line twice.
    rows = spark.range(400).selectExpr(
        "concat('v', id % 2) AS codigo_vehiculo", "'f' AS lote", "id % 200 AS linea", "date'2024-01-01' AS fecha_proceso"
    )
    found = registration_history(rows)
    assert sorted((r.codigo_vehiculo, r.registrations) for r in found.collect()) == [("v0", 100), ("v1", 100)]
    assert ", 40), REPARTITION_BY_NUM" in plan_of(found)
