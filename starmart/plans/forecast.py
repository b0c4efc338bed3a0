"""Forecasting daily registrations per province from what had arrived by a given day.

A province's weekly level is an exponentially weighted mean of its last whole weeks, recent
weeks counting most. The days of a week share that level as they did in the country as a
whole, which is steadier than a small province's own weeks. The last days before the forecast
are left out, because many of their registrations have not arrived yet, and the level is raised
by the share of registrations that usually comes in later than that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.filters import filter_computed
from starmart.operators.lookup import bounded_broadcast
from starmart.plans.registrations import clean_registrations, province_name
from starmart.sources.tables import read_registrations
from starmart.sources.workspace import cut_lineage

WEEKS = 12
# How much less a week counts than the one after it.
DECAY = 0.85
# Days before the forecast whose registrations are still arriving.
ARRIVING_DAYS = 3


def forecast_by_province(clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Actual and predicted registrations of every province and day from ``first`` to ``last``.

    Copies of a delivered line count once. Predictions use only rows that arrived before ``first``
    (UTC). A province has rows in the result if it has a registration with a valid date; without
    any in the last weeks, 0 is predicted. An empty table gives an empty result.
    """
    end = first - dt.timedelta(days=ARRIVING_DAYS)
    start = end - dt.timedelta(weeks=WEEKS)
    rows = filter_computed(clean, "fecha_proceso").select(
        "lote", "linea", F.col("fecha_proceso").alias("fecha"), province_name(F.col("canton")).alias("provincia_nombre"), "recibido_en"
    )
    lines = rows.groupBy("lote", "linea").agg(
        F.first("fecha").alias("fecha"), F.first("provincia_nombre").alias("provincia_nombre"), F.min("recibido_en").alias("arrived")
    )
    known = F.col("arrived") < F.lit(f"{first} 00:00:00+00:00").cast("timestamp")
    late = F.date_diff(F.col("arrived").cast("date"), "fecha") > ARRIVING_DAYS
    # One row per province and day, from which everything below follows.
    days = cut_lineage(
        lines.groupBy("provincia_nombre", "fecha").agg(
            F.count("*").alias("registrations"), F.count_if(known).alias("known"), F.count_if(known & late).alias("known_late")
        )
    )
    recent = days.where(F.col("fecha").between(start, end - dt.timedelta(days=1)))
    weekly = recent.groupBy(F.weekday("fecha").alias("weekday")).agg(F.sum("known").alias("n"), F.sum("known_late").alias("late"))
    sums = {r.weekday: r for r in weekly.collect()}
    total = sum(r.n for r in sums.values())
    share = F.element_at(F.array(*[F.lit(sums[d].n / total if d in sums else 0.0) for d in range(7)]), F.weekday("fecha") + 1)
    # Of registrations as old as the weeks used, on average half of the late ones have arrived.
    raised = 1 + sum(r.late for r in sums.values()) / total / 2 if total else 1.0
    ago = F.floor((F.date_diff(F.lit(end), "fecha") - 1) / 7)
    weights = sum(DECAY**week for week in range(WEEKS))
    levels = days.groupBy("provincia_nombre").agg(
        F.sum(F.when(F.col("fecha").between(start, end - dt.timedelta(days=1)), F.col("known") * F.pow(F.lit(DECAY), ago))).alias("level")
    )
    calendar = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("fecha")
    wanted = levels.select("provincia_nombre", (F.coalesce("level", F.lit(0.0)) * raised / weights).alias("level"), calendar)
    actual = days.where(F.col("fecha").between(first, last)).select("provincia_nombre", "fecha", "registrations")
    return wanted.join(bounded_broadcast(actual), ["provincia_nombre", "fecha"], "left").select(
        "provincia_nombre",
        "fecha",
        F.coalesce("registrations", F.lit(0).cast("long")).alias("registrations"),
        (F.col("level") * share).alias("predicted"),
    )


def forecast_registrations_by_province(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2024, 10, 1), last: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Each province's daily registrations in the last quarter of 2024, forecast on its eve."""
    return forecast_by_province(clean_registrations(read_registrations(spark, source_dir)), first, last)
