"""The forecast of daily registrations stays close to what came, and uses nothing that arrived later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.forecast import forecast_by_province, forecast_registrations_by_province
from starmart.plans.registrations import clean_registrations
from starmart.sources.tables import read_registrations


def test_errors_stay_within_three_tenths(spark, mid_dir):
    rows = forecast_registrations_by_province(spark, mid_dir).toPandas()
    assert rows.groupby("provincia_nombre").size().eq(92).all()
    assert (rows.predicted >= 0).all()
    total = rows.registrations.sum()
    for by in ("fecha", "provincia_nombre"):
        sums = rows.groupby(by)[["registrations", "predicted"]].sum()
        assert (sums.registrations - sums.predicted).abs().sum() <= 0.2 * total


def test_later_arrivals_change_no_prediction(spark, small_dir):
    clean = clean_registrations(read_registrations(spark, small_dir))
    first, last = dt.date(2024, 7, 1), dt.date(2024, 7, 7)
    arrived = clean.where(F.col("recibido_en") < F.lit("2024-07-01 00:00:00+00:00").cast("timestamp"))
    whole = {(r.provincia_nombre, r.fecha): r.predicted for r in forecast_by_province(clean, first, last).collect()}
    known = {(r.provincia_nombre, r.fecha): r.predicted for r in forecast_by_province(arrived, first, last).collect()}
    assert known and all(abs(whole[k] - known[k]) < 1e-9 for k in known)
    assert all(whole[k] == 0 for k in whole.keys() - known.keys())
    assert forecast_by_province(clean.limit(0), first, last).count() == 0
