"""Every accepted layout of a real day parses to that day; impossible days never parse."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starmart.functions import parse_date

LAYOUTS = (
    lambda d: f"{d.day:02d}/{d.month:02d}/{d.year % 100:02d}",
    lambda d: f"{d.day}/{d.month}/{d.year % 100:02d}",
    lambda d: f"{d.day:02d}/{d.month:02d}/{d.year}",
    lambda d: f"{d.day}/{d.month}/{d.year}",
    lambda d: f"{d.year}-{d.month:02d}-{d.day:02d}",
    lambda d: f"{d.year}/{d.month}/{d.day}",
    lambda d: f"{d.day:02d}/{d.month:02d}/{d.year} 13:45:07",
    lambda d: f"\t{d.day:02d}/{d.month:02d}/{d.year % 100:02d}　",
)


def test_generated_dates_round_trip(spark):
    rng = random.Random(7)
    start = dt.date(2000, 1, 1)
    cases = []
    for _ in range(600):
        day = start + dt.timedelta(days=rng.randrange(0, 365 * 99))
        cases.append((rng.choice(LAYOUTS)(day), day))
    df = spark.createDataFrame(cases, "text string, expected date")
    wrong = df.where(~parse_date(F.col("text")).eqNullSafe(F.col("expected"))).collect()
    assert wrong == []


def test_impossible_days_are_null(spark):
    # Made-up impossible dates in every accepted layout.
    texts = ["31/04/24", "30/02/2024", "29/02/2023", "2023-02-29", "2024/13/01", "00/01/24", "1/0/24", "32/1/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert df.where(parse_date(F.col("text")).isNotNull()).count() == 0
