"""Streaming loads end, after a restart, where the batch jobs over the same rows end."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import audits as A
from starmart.plans.registrations import clean_registrations, registrations_view
from starmart.sources.tables import read_source
from starmart.streaming import deliveries as D

from compare import assert_same_rows


@pytest.fixture()
def staged(spark, small_dir):
    """Delivery files of the small tables, one Parquet file per delivery, written in two waves."""
    raw = read_source(spark, small_dir, "vehicle_registrations")
    folder = tempfile.mkdtemp(prefix="deliveries-")
    early = F.col("lote") < F.lit("matriculas_20240701")

    def wave(first: bool) -> None:
        rows = raw.where(early if first else ~early)
        rows.repartition("lote").withColumn("delivery", F.col("lote")).write.mode("append").partitionBy(
            "delivery"
        ).parquet(f"{folder}/in")

    return raw, folder, wave


def _twice(wave, run):
    wave(True)
    run()
    wave(False)
    return run()


def test_file_counts_survive_restart(spark, staged):
    raw, folder, wave = staged
    got = _twice(wave, lambda: D.batch_row_counts(spark, f"{folder}/in", f"{folder}/cp", f"{folder}/out", 40))
    assert_same_rows(got, A.fact_loss_by_batch(raw).toPandas())


def test_dedup_survives_restart(spark, staged):
    raw, folder, wave = staged
    got = _twice(wave, lambda: D.dedup_deliveries(spark, f"{folder}/in", f"{folder}/cp", f"{folder}/out", 40))
    assert_same_rows(got, raw.distinct().toPandas())


def test_star_stream_equals_batch_view(spark, staged):
    raw, folder, wave = staged

    def run():
        D.load_star_stream(spark, f"{folder}/in", f"{folder}/star", f"{folder}/cp", 40)
        return D.stored_star_view(spark, f"{folder}/star")

    got = _twice(wave, run)
    expected = registrations_view(clean_registrations(raw)).select(*got.columns)
    assert_same_rows(got, expected.toPandas())
    keys = spark.read.parquet(f"{folder}/star/dim_vehicle")
    assert keys.count() == keys.select("vehiculo_key").distinct().count()


def test_small_files_share_a_batch(spark, staged):
    raw, folder, wave = staged
    wave(True)
    D.dedup_deliveries(spark, f"{folder}/in", f"{folder}/cp", f"{folder}/out")
    assert raw.where("lote < 'matriculas_20240701'").select("lote").distinct().count() > 100
    assert [name for name in os.listdir(f"{folder}/out") if name.startswith("batch=")] == ["batch=0"]
