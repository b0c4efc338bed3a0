"""Reports over registrations: counts, shares, rankings, time series and sketches.

Most reports read the star's rows with their members' attributes. They take
the view from :func:`~starmart.plans.registrations.registrations_view`, which
in the default mode equals the fact joined to its four dimensions but needs no
joins. Every report is a map-side-combined aggregation; windows run only over
already aggregated rows, partitioned by a report key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import fold_text, normalize_text, null_if_missing, strip_text
from starmart.operators.lookup import bounded_broadcast
from starmart.operators.quantiles import group_median
from starmart.plans.registrations import (
    UNKNOWN_PROVINCE,
    clean_registrations,
    province_name,
    registrations_view,
)
from starmart.sources.tables import read_registrations, read_source

APPRAISAL_SUM_TYPE = "decimal(28,2)"


def _count_rows() -> Column:
    return F.count(F.lit(1))


def fact_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default-mode fact rows with their members' attributes, from ``source_dir``."""
    return registrations_view(clean_registrations(read_registrations(spark, source_dir)))


def _share(part: str, whole: str) -> Column:
    return (F.col(part) / F.col(whole)).cast("double")


def _four_digit_year(c: Column) -> Column:
    s = strip_text(c)
    return F.when(s.rlike(r"^[0-9]{4}$"), s.cast("int"))


# Aggregations over the fact -------------------------------------------------------------


def by_province_quarter_class(view: DataFrame) -> DataFrame:
    """Registrations and total appraisal by province, year, quarter and displacement class."""
    keys = ["provincia_nombre", "anio", "trimestre", "categoria_cilindraje"]
    return view.groupBy(*keys).agg(
        _count_rows().alias("registrations"), F.sum("avaluo").cast(APPRAISAL_SUM_TYPE).alias("total_appraisal")
    )


def by_brand(view: DataFrame) -> DataFrame:
    """Registrations, appraised rows, total and average appraisal per brand."""
    out = view.groupBy("marca").agg(
        _count_rows().alias("registrations"),
        F.count("avaluo").alias("appraised"),
        F.sum("avaluo").cast(APPRAISAL_SUM_TYPE).alias("total_appraisal"),
    )
    avg = F.col("total_appraisal").cast("double") / F.col("appraised")
    return out.withColumn("avg_appraisal", F.when(F.col("appraised") > 0, avg))


def top_brands_by_province(view: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` brands by registrations in each province (ties by brand name)."""
    counts = view.where(F.col("marca").isNotNull()).groupBy("provincia_nombre", "marca").agg(
        _count_rows().alias("registrations")
    )
    w = Window.partitionBy("provincia_nombre").orderBy(F.desc("registrations"), "marca")
    ranked = counts.withColumn("brand_rank", F.row_number().over(w))
    return ranked.where(F.col("brand_rank") <= top).select("provincia_nombre", "brand_rank", "marca", "registrations")


def monthly_by_fuel(view: DataFrame) -> DataFrame:
    """Registrations per calendar month and fuel."""
    return view.groupBy("anio", "mes", "tipo_combustible").agg(_count_rows().alias("registrations"))


def weekend_share_by_canton(view: DataFrame) -> DataFrame:
    """Share of each canton's registrations processed on Saturday or Sunday."""
    out = view.groupBy("canton").agg(
        _count_rows().alias("registrations"), F.count(F.when(F.col("es_fin_semana"), 1)).alias("weekend")
    )
    return out.withColumn("weekend_share", _share("weekend", "registrations"))


def appraisal_stats_by_class(view: DataFrame) -> DataFrame:
    """Count, extremes, mean and sample standard deviation of appraisals per class and sub-class."""
    rows = view.where(F.col("avaluo").isNotNull())
    value = F.col("avaluo")
    return rows.groupBy("clase", "sub_clase").agg(
        _count_rows().alias("n"),
        F.min(value).alias("min_appraisal"),
        F.max(value).alias("max_appraisal"),
        F.avg(value.cast("double")).alias("mean_appraisal"),
        F.stddev_samp(value.cast("double")).alias("stddev_appraisal"),
    )


def median_appraisal_by_model_year(view: DataFrame) -> DataFrame:
    """Exact median appraisal per model year (mean of the two middle values when even)."""
    return group_median(view, ["anio_modelo"], "avaluo", "median_appraisal")


def electrified_share_by_province(view: DataFrame) -> DataFrame:
    """Share of electric and hybrid vehicles per province and year."""
    fuel = fold_text(F.col("tipo_combustible"))
    electrified = (fuel == "ELECTRICO") | fuel.startswith("HIBRIDO")
    out = view.groupBy("provincia_nombre", "anio").agg(
        _count_rows().alias("registrations"), F.count(F.when(electrified, 1)).alias("electrified")
    )
    return out.select(
        "provincia_nombre", "anio", "registrations", "electrified", _share("electrified", "registrations").alias(
            "electrified_share"
        )
    )


def fleet_age_by_province(view: DataFrame) -> DataFrame:
    """Mean vehicle age at registration per province, and the share of new vehicles."""
    model_year = _four_digit_year(F.col("anio_modelo"))
    rows = view.where(model_year.isNotNull()).withColumn("_age", F.col("anio") - model_year)
    return rows.groupBy("provincia_nombre").agg(
        _count_rows().alias("n"),
        F.avg("_age").alias("mean_age"),
        F.avg(F.when(F.col("_age") <= 0, 1.0).otherwise(0.0)).alias("new_share"),
    )


def heavy_share_by_canton(view: DataFrame) -> DataFrame:
    """Share of heavy vehicles among each canton's registrations."""
    heavy = normalize_text(F.col("tipo")) == "PESADO"
    out = view.groupBy("canton").agg(_count_rows().alias("registrations"), F.count(F.when(heavy, 1)).alias("heavy"))
    return out.withColumn("heavy_share", _share("heavy", "registrations"))


def approx_quantiles_by_province(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of appraisals per province.

    Uses Spark's mergeable quantile summaries: each reported value is an actual
    appraisal whose rank is within ``n / accuracy`` of the exact rank.
    """
    rows = view.where(F.col("avaluo").isNotNull())
    q = F.percentile_approx("avaluo", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = rows.groupBy("provincia_nombre").agg(_count_rows().alias("n"), q.alias("_q"))
    return out.select(
        "provincia_nombre", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]
    )


def by_weekday(view: DataFrame) -> DataFrame:
    """Registrations per day of the week with each day's share of all rows."""
    out = view.groupBy("dia_semana", "es_fin_semana").agg(_count_rows().alias("registrations"))
    # At most seven rows: the whole-frame window is a bounded single task.
    total = F.sum("registrations").over(Window.partitionBy())
    return out.withColumn("share", (F.col("registrations") / total).cast("double"))


def appraisal_histogram(view: DataFrame, band: int = 5000) -> DataFrame:
    """Registrations per vehicle type and appraisal band of ``band`` USD."""
    rows = view.where(F.col("avaluo").isNotNull() & (F.col("avaluo") >= 0))
    start = (F.floor(F.col("avaluo") / band) * band).cast("long")
    return rows.groupBy("tipo", start.alias("band_start")).agg(_count_rows().alias("registrations"))


def rollup_province_canton(view: DataFrame) -> DataFrame:
    """Registrations and appraisal per canton, with province subtotals and a grand total."""
    out = view.rollup("provincia_nombre", "canton").agg(
        _count_rows().alias("registrations"),
        F.sum("avaluo").cast(APPRAISAL_SUM_TYPE).alias("total_appraisal"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return out.select(level.cast("int").alias("level"), "provincia_nombre", "canton", "registrations", "total_appraisal")


def cube_fuel_class_quarter(view: DataFrame) -> DataFrame:
    """Registration counts for every subset of fuel, class and quarter, with subtotal flags."""
    dims = ("tipo_combustible", "clase", "trimestre")
    flags = ("fuel_all", "class_all", "quarter_all")
    return view.cube(*dims).agg(
        *[F.grouping(d).cast("boolean").alias(f) for d, f in zip(dims, flags)], _count_rows().alias("registrations")
    ).select(*dims, *flags, "registrations")


def pivot_month_by_fuel(view: DataFrame) -> DataFrame:
    """One row per fuel and year with registrations in each month as columns m01..m12."""
    months = [F.count(F.when(F.col("mes") == m, 1)).alias(f"m{m:02d}") for m in range(1, 13)]
    return view.groupBy("tipo_combustible", "anio").agg(*months)


def running_total_by_province(view: DataFrame) -> DataFrame:
    """Daily registrations per province with the running total to date."""
    daily = view.groupBy("provincia_nombre", "fecha").agg(_count_rows().alias("registrations"))
    w = Window.partitionBy("provincia_nombre").orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("registrations").over(w))


def moving_average_7day(view: DataFrame) -> DataFrame:
    """Daily registrations with the trailing seven-calendar-day average (missing days count 0)."""
    daily = view.groupBy("fecha").agg(_count_rows().alias("registrations"))
    # One row per observed date: bounded by the calendar, not by the data volume.
    w = Window.orderBy(F.unix_date("fecha")).rangeBetween(-6, 0)
    return daily.withColumn("avg_7d", (F.sum("registrations").over(w) / 7).cast("double"))


def brand_rank_within_class(view: DataFrame) -> DataFrame:
    """Dense rank of brands by total appraised value within each class."""
    rows = view.where(F.col("avaluo").isNotNull() & F.col("marca").isNotNull())
    totals = rows.groupBy("clase", "marca").agg(F.sum("avaluo").cast(APPRAISAL_SUM_TYPE).alias("total_appraisal"))
    w = Window.partitionBy("clase").orderBy(F.desc("total_appraisal"))
    return totals.withColumn("value_rank", F.dense_rank().over(w).cast("int"))


def month_over_month_by_brand(view: DataFrame) -> DataFrame:
    """Monthly registrations per brand with the previous calendar month's count and the change."""
    monthly = view.where(F.col("marca").isNotNull()).groupBy("marca", "anio", "mes").agg(_count_rows().alias("registrations"))
    month_index = F.col("anio") * 12 + F.col("mes")
    w = Window.partitionBy("marca").orderBy(month_index)
    prev_index = F.lag(month_index).over(w)
    prev_count = F.lag("registrations").over(w)
    previous = F.when(prev_index == month_index - 1, prev_count).otherwise(F.lit(0)).cast("long")
    out = monthly.withColumn("previous", previous)
    return out.withColumn("change", F.col("registrations") - F.col("previous"))


def top_models_by_model_year(view: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` brand-model pairs by registrations for each model year."""
    rows = view.where(F.col("marca").isNotNull() & F.col("modelo").isNotNull())
    counts = rows.groupBy("anio_modelo", "marca", "modelo").agg(_count_rows().alias("registrations"))
    w = Window.partitionBy("anio_modelo").orderBy(F.desc("registrations"), "marca", "modelo")
    ranked = counts.withColumn("model_rank", F.row_number().over(w))
    return ranked.where(F.col("model_rank") <= top).select(
        "anio_modelo", "model_rank", "marca", "modelo", "registrations"
    )


def displacement_mix_by_brand(view: DataFrame) -> DataFrame:
    """Each brand's registrations split across displacement classes."""
    counts = view.groupBy("marca", "categoria_cilindraje").agg(_count_rows().alias("registrations"))
    brand_total = F.sum("registrations").over(Window.partitionBy("marca"))
    return counts.withColumn("brand_share", (F.col("registrations") / brand_total).cast("double"))


def new_vehicle_share_by_month(view: DataFrame) -> DataFrame:
    """Share of each month's registrations whose model year is at least the registration year."""
    model_year = _four_digit_year(F.col("anio_modelo"))
    new = model_year.isNotNull() & (model_year >= F.col("anio"))
    out = view.groupBy("anio", "mes").agg(_count_rows().alias("registrations"), F.count(F.when(new, 1)).alias("new_vehicles"))
    return out.withColumn("new_share", _share("new_vehicles", "registrations"))


def by_brand_segment(view: DataFrame, brand_catalog: DataFrame) -> DataFrame:
    """Registrations and appraisal per brand segment and family of the brand catalog.

    Catalog brands are upper-cased and stripped; a brand listed more than once
    takes its smallest (segment, family) listing. Rows whose brand is null or
    not listed fall under ``SIN CATALOGO``.
    """
    catalog = brand_catalog.dropna(how="all").select(normalize_text(F.col("marca")).alias("_brand"), "tipo", "categoria").where(
        F.col("_brand").isNotNull()
    )
    best = catalog.groupBy("_brand").agg(F.min(F.struct("tipo", "categoria")).alias("_listing"))
    best = best.select("_brand", F.col("_listing.tipo").alias("_tipo"), F.col("_listing.categoria").alias("_cat"),
                       F.lit(True).alias("_listed"))
    joined = view.join(bounded_broadcast(best), F.col("marca") == F.col("_brand"), "left")
    missing = F.lit("SIN CATALOGO")
    tipo = F.when(F.col("_listed"), F.col("_tipo")).otherwise(missing)
    categoria = F.when(F.col("_listed"), F.col("_cat")).otherwise(missing)
    return joined.groupBy(tipo.alias("tipo"), categoria.alias("categoria")).agg(
        _count_rows().alias("registrations"), F.sum("avaluo").cast(APPRAISAL_SUM_TYPE).alias("total_appraisal")
    )


def by_catalog_province(view: DataFrame, canton_catalog: DataFrame) -> DataFrame:
    """Registrations by the province the canton list files each canton under, beside the code's province.

    ``catalog_province`` is the list's province for the canton code, or ``SIN
    CATALOGO`` when the code (or a null canton) is not listed; ``agrees``
    compares it with the province implied by the code's first two digits,
    ignoring case and accents, and is null when either side is unknown.
    """
    catalog = canton_catalog.select(F.col("codigo").alias("_code"), F.col("provincia").alias("_province"))
    joined = view.join(bounded_broadcast(catalog), F.col("canton") == F.col("_code"), "left")
    listed = F.col("_code").isNotNull()
    catalog_province = F.when(listed, F.col("_province")).otherwise(F.lit("SIN CATALOGO"))
    out = joined.groupBy(F.col("provincia_nombre").alias("prefix_province"), catalog_province.alias("catalog_province")).agg(
        F.count_distinct("canton").alias("cantons"), _count_rows().alias("registrations"), F.max(listed.cast("int")).alias("_listed")
    )
    known = (F.col("_listed") == 1) & (F.col("prefix_province") != UNKNOWN_PROVINCE) & F.col("catalog_province").isNotNull()
    agrees = F.when(known, fold_text(F.col("catalog_province")) == fold_text(F.col("prefix_province")))
    return out.select("prefix_province", "catalog_province", agrees.alias("agrees"), "cantons", "registrations")


# Aggregations over all raw rows ------------------------------------------------------------


def approx_distinct_models_by_brand(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimated count of distinct models per brand (HyperLogLog++, ``rsd`` error)."""
    return clean.groupBy("marca").agg(
        _count_rows().alias("registrations"), F.approx_count_distinct("modelo", rsd).alias("approx_models")
    )


def approx_distinct_vehicles_by_canton(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimated count of distinct vehicle codes per canton."""
    return clean.groupBy("canton").agg(
        _count_rows().alias("rows"), F.approx_count_distinct("codigo_vehiculo", rsd).alias("approx_vehicles")
    )


def heavy_hitter_models(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Brand-model pairs holding at least ``min_share`` of all rows.

    Counts are exact: a map-side-combined count per pair is as cheap as a sketch
    and leaves no error to bound. The total is a single scalar.
    """
    counts = clean.groupBy("marca", "modelo").agg(_count_rows().alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col("approx_count") >= F.lit(min_share) * F.lit(total))


def stratified_sample_by_province(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A ``fraction`` of each province's rows, drawn by a hash of the delivered line and the seed.

    The same seed gives the same rows however the data is partitioned. Copies of one
    delivered line are numbered, so that each is drawn on its own.
    """
    rows = raw.select(
        "lote", "linea", "codigo_vehiculo",
        province_name(strip_text(null_if_missing(F.col("canton")))).alias("provincia_nombre"),
    )
    copies = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    numbered = copies.select(*rows.columns, F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    draws = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *numbered.columns), F.lit(draws))
    return numbered.where(draw < int(fraction * draws)).select(*rows.columns)


def import_share_by_country(raw: DataFrame) -> DataFrame:
    """Share of direct imports among registrations by country of manufacture."""
    pais = normalize_text(null_if_missing(F.col("pais")))
    imported = fold_text(null_if_missing(F.col("tipo_transaccion"))) == "IMPORTACION DIRECTA"
    out = raw.groupBy(pais.alias("pais")).agg(_count_rows().alias("registrations"), F.count(F.when(imported, 1)).alias("imported"))
    return out.withColumn("import_share", _share("imported", "registrations"))


def owner_type_mix_by_province(raw: DataFrame) -> DataFrame:
    """Registrations by natural persons and by companies per province."""
    province = province_name(strip_text(null_if_missing(F.col("canton"))))
    persona = fold_text(null_if_missing(F.col("persona")))
    out = raw.groupBy(province.alias("provincia_nombre")).agg(
        F.count(F.when(persona == "NATURAL", 1)).alias("natural"),
        F.count(F.when(persona == "JURIDICA", 1)).alias("juridica"),
        F.count(F.when(~F.coalesce(persona.isin("NATURAL", "JURIDICA"), F.lit(False)), 1)).alias("other_or_missing"),
    )
    known = F.col("natural") + F.col("juridica")
    return out.withColumn("juridica_share", F.when(known > 0, (F.col("juridica") / known).cast("double")))


# Jobs over a folder of source tables -------------------------------------------------------


def registrations_by_province_quarter_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration count and total appraisal by province, year, quarter and displacement class."""
    return by_province_quarter_class(fact_view(spark, source_dir))


def registrations_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations, total and average appraisal per brand."""
    return by_brand(fact_view(spark, source_dir))


def top_brands_by_province_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten brands with most registrations in each province."""
    return top_brands_by_province(fact_view(spark, source_dir))


def monthly_registrations_by_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per calendar month and fuel type."""
    return monthly_by_fuel(fact_view(spark, source_dir))


def weekend_share_by_canton_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each canton's registrations processed on weekends."""
    return weekend_share_by_canton(fact_view(spark, source_dir))


def appraisal_stats_by_class_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal extremes, mean and spread per class and sub-class."""
    return appraisal_stats_by_class(fact_view(spark, source_dir))


def median_appraisal_by_model_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median appraisal per model year."""
    return median_appraisal_by_model_year(fact_view(spark, source_dir))


def electrified_share_by_province_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of electric and hybrid vehicles per province and year."""
    return electrified_share_by_province(fact_view(spark, source_dir))


def fleet_age_by_province_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average vehicle age at registration per province."""
    return fleet_age_by_province(fact_view(spark, source_dir))


def heavy_vehicle_share_by_canton(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of heavy vehicles among each canton's registrations."""
    return heavy_share_by_canton(fact_view(spark, source_dir))


def approx_appraisal_quantiles_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate appraisal quartiles and 90th percentile per province."""
    return approx_quantiles_by_province(fact_view(spark, source_dir))


def registrations_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per day of the week with each day's share."""
    return by_weekday(fact_view(spark, source_dir))


def appraisal_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisal distribution in 5,000 USD bands by vehicle type."""
    return appraisal_histogram(fact_view(spark, source_dir))


def rollup_province_canton_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations and appraisal by canton with province subtotals and a grand total."""
    return rollup_province_canton(fact_view(spark, source_dir))


def cube_fuel_class_quarter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration counts for all combinations of fuel, class and quarter."""
    return cube_fuel_class_quarter(fact_view(spark, source_dir))


def pivot_month_by_fuel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per fuel and year, one column per month."""
    return pivot_month_by_fuel(fact_view(spark, source_dir))


def running_total_by_province_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily registrations per province with a running total."""
    return running_total_by_province(fact_view(spark, source_dir))


def moving_average_7day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily registrations with a trailing seven-day average."""
    return moving_average_7day(fact_view(spark, source_dir))


def brand_rank_within_class_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands ranked by total appraised value within each class."""
    return brand_rank_within_class(fact_view(spark, source_dir))


def month_over_month_by_brand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly registrations per brand against the previous month."""
    return month_over_month_by_brand(fact_view(spark, source_dir))


def top_models_by_model_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most registered brand-model pairs per model year."""
    return top_models_by_model_year(fact_view(spark, source_dir))


def displacement_class_mix_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brand's registrations split across displacement classes."""
    return displacement_mix_by_brand(fact_view(spark, source_dir))


def new_vehicle_share_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's registrations that are new vehicles."""
    return new_vehicle_share_by_month(fact_view(spark, source_dir))


def enrich_with_brand_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per brand segment and family of the brand catalog."""
    return by_brand_segment(fact_view(spark, source_dir), read_source(spark, source_dir, "brand_catalog"))


def registrations_by_catalog_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations by the canton list's province against the canton code's province."""
    return by_catalog_province(fact_view(spark, source_dir), read_source(spark, source_dir, "canton_catalog"))


def approx_distinct_models_by_brand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct models per brand over all rows."""
    return approx_distinct_models_by_brand(clean_registrations(read_registrations(spark, source_dir)))


def approx_distinct_vehicles_by_canton_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct vehicles per canton over all rows."""
    return approx_distinct_vehicles_by_canton(clean_registrations(read_registrations(spark, source_dir)))


def heavy_hitter_models_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand-model pairs with at least one percent of all rows."""
    return heavy_hitter_models(clean_registrations(read_registrations(spark, source_dir)))


def stratified_sample_by_province_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A one-percent sample of registrations drawn within each province."""
    return stratified_sample_by_province(read_registrations(spark, source_dir))


def import_share_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of direct imports by country of manufacture."""
    return import_share_by_country(read_registrations(spark, source_dir))


def owner_type_mix_by_province_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations by natural persons and companies per province."""
    return owner_type_mix_by_province(read_registrations(spark, source_dir))
