"""Scalar cleaning rules on hand-picked values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    calendar_columns,
    coerce_numeric,
    date_readings,
    normalize_text,
    null_if_missing,
    parse_date,
)
from starmart.plans.registrations import displacement_class, province_name


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_text(spark):
    values = [" ñandú\t", "a  b", " x ", "  ", None, "　Diesel "]
    assert _one(spark, values, normalize_text) == ["ÑANDÚ", "A  B", "X", "", None, "DIESEL"]


def test_missing_tokens(spark):
    values = ["", "N/A", "NULL", "nan", " N/A", "S/N", None]
    assert _one(spark, values, null_if_missing) == [None, None, None, None, " N/A", "S/N", None]


def test_numbers(spark):
    ok = _one(spark, [" 1500 ", "1e3", "-5", "12345.675"], lambda c: coerce_numeric(c, "decimal(18,2)"))
    assert [float(v) for v in ok] == [1500.0, 1000.0, -5.0, 12345.68]
    bad = ["1,5", "1500cc", "1500d", "0x1p3", "NaN", "inf", "", ".5", "5."]
    assert _one(spark, bad, lambda c: coerce_numeric(c, "double")) == [None] * len(bad)


def test_dates(spark):
    good = ["03/04/2024", "3/4/24", "2024-04-03", "2024/4/3", "03/04/2024 10:00:00", " 03/04/24 "]
    assert _one(spark, good, parse_date) == [dt.date(2024, 4, 3)] * len(good)
    bad = ["31/02/2024", "x", None, "00/00/00", "2024-13-01", "03/04/2024 garbage", "45/13/24"]
    assert _one(spark, bad, parse_date) == [None] * len(bad)


def test_month_first_reading(spark):
    values = ["03/04/24", "13/04/24", "2024-04-03"]
    got = _one(spark, values, lambda c: parse_date(c, "month_first_first"))
    assert got == [dt.date(2024, 3, 4), dt.date(2024, 4, 13), dt.date(2024, 4, 3)]


def test_century_pivot(spark):
    got = _one(spark, ["01/02/79", "01/02/24"], lambda c: date_readings(c, 50)[0])
    assert got == [dt.date(1979, 2, 1), dt.date(2024, 2, 1)]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),)], "d date")
    row = df.select(*[e.alias(n) for n, e in calendar_columns(F.col("d")).items()]).first()
    assert tuple(row) == (2024, 1, 6, "Q1", "Saturday", True)


@pytest.mark.parametrize(
    "cc,label",
    [(None, "NO ESPECIFICADO"), (0.0, "PEQUEÑO (≤1000cc)"), (1000.0, "PEQUEÑO (≤1000cc)"),
     (1000.5, "MEDIANO (1001-2000cc)"), (2000.0, "MEDIANO (1001-2000cc)"), (3000.0, "GRANDE (2001-3000cc)"),
     (3001.0, "EXTRA GRANDE (>3000cc)")],
)
def test_displacement_class(spark, cc, label):
    assert _one(spark, [cc], displacement_class, "double") == [label]


def test_province(spark):
    got = _one(spark, ["17001", "25001", "7", None], province_name)
    assert got == ["PICHINCHA", "NO IDENTIFICADA", "NO IDENTIFICADA", "NO IDENTIFICADA"]


def test_each_date_text_is_matched_once(spark):
    texts = spark.createDataFrame([("03/04/24",)], "x string")
    plan = texts.select(parse_date(F.col("x")).alias("day"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace") == 1
