"""Approximate queries stay within their stated error against exact answers; the sample keeps its bound."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.plans import reports as P
from starmart.plans.registrations import clean_registrations
from starmart.sources.tables import read_registrations


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 1 if exact < 20 else abs(estimate - exact) <= 0.05 * exact


def test_distinct_models_by_brand(spark, mid_dir):
    clean = clean_registrations(read_registrations(spark, mid_dir))
    exact = {r.marca: (r.n, r.d) for r in clean.groupBy("marca").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("modelo").alias("d")).collect()}
    got = P.approx_distinct_models_by_brand_job(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.marca]
        assert r.registrations == n and _within(r.approx_models, d), (r, d)


def test_distinct_vehicles_by_canton(spark, mid_dir):
    clean = clean_registrations(read_registrations(spark, mid_dir))
    exact = {r.canton: (r.n, r.d) for r in clean.groupBy("canton").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("codigo_vehiculo").alias("d")).collect()}
    for r in P.approx_distinct_vehicles_by_canton_job(spark, mid_dir).collect():
        n, d = exact[r.canton]
        assert r.rows == n and _within(r.approx_vehicles, d), (r, d)


def test_quantiles_by_province_within_rank_error(spark, mid_dir):
    view = P.fact_view(spark, mid_dir).where(F.col("avaluo").isNotNull())
    values = {}
    for r in view.select("provincia_nombre", F.col("avaluo").cast("double").alias("v")).collect():
        values.setdefault(r.provincia_nombre, []).append(r.v)
    for r in P.approx_appraisal_quantiles_by_province(spark, mid_dir).collect():
        ordered = sorted(values[r.provincia_nombre])
        n = len(ordered)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.provincia_nombre, q)


def test_heavy_hitters(spark, mid_dir):
    clean = clean_registrations(read_registrations(spark, mid_dir))
    total = clean.count()
    counts = {(r.marca, r.modelo): r.n for r in clean.groupBy("marca", "modelo").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.marca, r.modelo): r.approx_count for r in P.heavy_hitter_models_job(spark, mid_dir).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.008 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())


def test_stratified_sample_bound_and_seed(spark, mid_dir):
    raw = read_registrations(spark, mid_dir)
    sample = P.stratified_sample_by_province(raw, seed=3)
    again = P.stratified_sample_by_province(raw, seed=3)
    assert sorted(sample.collect()) == sorted(again.collect())
    population = {r.provincia_nombre: r["count"] for r in
                  P.stratified_sample_by_province(raw, fraction=1.0).groupBy("provincia_nombre").count().collect()}
    drawn = {r.provincia_nombre: r["count"] for r in sample.groupBy("provincia_nombre").count().collect()}
    for province, n in population.items():
        expected = 0.01 * n
        assert abs(drawn.get(province, 0) - expected) <= 4 * math.sqrt(expected) + 2, province
