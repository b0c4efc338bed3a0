"""Cases in which a loader or report once lost rows or depended on the data's layout. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions import parse_date
from starmart.functions.dates import is_exact_short_date
from starmart.plans import incremental, reports
from starmart.plans.audits import appraisal_outliers
from starmart.sources.tables import read_source
from starmart.streaming.deliveries import dedup_deliveries, unknown_brand_alerts


def test_text_with_the_parser_tag_is_no_date(spark):
    row = spark.createDataFrame([("D2024-3-4", "04/03/24")], "a string, b string").select(
        parse_date(F.col("a")).alias("a"), is_exact_short_date(F.col("a")).alias("ea"), is_exact_short_date(F.col("b")).alias("eb")
    )
    assert tuple(row.first()) == (None, False, True)


def test_a_deviation_of_exactly_the_limit_is_no_outlier(spark):
    values = ["9.80", "9.80", "10.10", "10.40", "11.60"]
    rows = spark.createDataFrame([("f", i, "m", "x", "2020", v) for i, v in enumerate(values)],
                                 "lote string, linea long, marca string, modelo string, anio_modelo string, v string")
    clean = rows.withColumn("avaluo", F.col("v").cast("decimal(18,2)"))
    assert appraisal_outliers(clean).count() == 0


def test_a_seed_gives_one_sample_for_any_partitioning(spark, small_dir):
    raw = read_source(spark, small_dir, "vehicle_registrations")
    draws = [{tuple(r) for r in reports.stratified_sample_by_province(raw.repartition(n), 0.05).collect()} for n in (2, 5)]
    assert draws[0] == draws[1] and draws[0]


def test_files_of_one_month_merged_apart_are_all_kept(spark, small_dir, tmp_path):
    raw = read_source(spark, small_dir, "vehicle_registrations")
    names = [r[0] for r in raw.groupBy("lote").agg(F.min("recibido_en").alias("t")).orderBy("t").limit(2).collect()]
    paths = str(tmp_path / "dim"), str(tmp_path / "log")
    counts = [incremental.merge_vehicle_files(raw.where(F.col("lote") == n), *paths) for n in (*names, names[1])]
    together = incremental.merge_vehicle_files(raw.where(F.col("lote").isin(names)), str(tmp_path / "d"), str(tmp_path / "l"))
    assert counts[1] > 0 and counts[2] == 0 and sum(counts) == together


def test_a_reloaded_file_without_rows_leaves_nothing(spark, tmp_path):
    fact = spark.createDataFrame([("a", 1), ("b", 2)], "lote string, linea long")
    paths = str(tmp_path / "fact"), str(tmp_path / "log")
    incremental.load_files(fact, *paths, fact.select("lote"))
    incremental.load_files(fact.limit(0), *paths, fact.where("lote = 'a'").select("lote"))
    assert [r.lote for r in incremental.loaded_fact(spark, *paths).collect()] == ["b"]


def test_a_delivery_in_two_parts_is_reported_whole_after_a_stopped_write(spark, small_dir, tmp_path):
    raw = read_source(spark, small_dir, "vehicle_registrations")
    name = raw.groupBy("lote").count().orderBy(F.desc("count"), "lote").first()
    raw.where(F.col("lote") == name[0]).repartition(2).write.parquet(str(tmp_path / "in"))
    catalog = read_source(spark, small_dir, "brand_catalog")
    for job in ("alerts", "lines"):
        (tmp_path / job / "_temporary").mkdir(parents=True)  # what a write that stopped leaves
    report = unknown_brand_alerts(spark, str(tmp_path / "in"), catalog, str(tmp_path / "c1"), str(tmp_path / "alerts"), 1)
    assert [r["rows"] for r in report.collect()] == [name["count"]]
    lines = dedup_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "c2"), str(tmp_path / "lines"), 1)
    assert lines.count() == raw.where(F.col("lote") == name[0]).select("linea").distinct().count()
