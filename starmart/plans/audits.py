"""Data-quality audits of the raw registrations and their delivery files.

Each audit is one or two map-side-combined aggregations over the raw rows,
joined where needed to one of the fixed-size dictionary tables, which are
broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    DAY_FIRST,
    NUMBER_PATTERN,
    date_readings,
    file_date,
    fold_text,
    normalize_text,
    null_if_missing,
    parse_date,
    strip_text,
)
from starmart.functions.dates import is_exact_short_date
from starmart.operators.components import connected_components, one_edit_links
from starmart.operators.filters import filter_computed
from starmart.operators.lookup import bounded_broadcast
from starmart.operators.quantiles import WEIGHT, lower_median_of_weighted, median_absolute_deviation, weighted_values
from starmart.plans.registrations import (
    clean_registrations,
    province_name,
)
from starmart.sources.tables import REGISTRATION_FIELDS, deal_rows, read_registrations, read_source
from starmart.sources.workspace import cut_lineage


def _count_rows() -> Column:
    return F.count(F.lit(1))


def _date(c: str, order: str = DAY_FIRST, century_pivot: int | None = None) -> Column:
    return parse_date(null_if_missing(F.col(c)), order, century_pivot)


# Delivery-file accounting -------------------------------------------------------------------


def fact_loss_by_batch(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows read, loaded into the fact, and dropped for a missing or bad date."""
    value = null_if_missing(F.col("fecha_proceso"))
    parsed = parse_date(value)
    return raw.groupBy("lote").agg(
        _count_rows().alias("rows_read"),
        F.count(parsed).alias("rows_loaded"),
        F.count(F.when(value.isNull(), 1)).alias("rows_missing_date"),
        F.count(F.when(value.isNotNull() & parsed.isNull(), 1)).alias("rows_bad_date"),
    )


def unresolved_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the fact load drops for lacking a valid date, with the reason."""
    value = null_if_missing(F.col("fecha_proceso"))
    reason = F.when(value.isNull(), "missing").otherwise("unparseable")
    return raw.where(parse_date(value).isNull()).select(
        "lote", "linea", "codigo_vehiculo", "fecha_proceso", reason.alias("reason")
    )


def late_arrivals_by_batch(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows dated well before the file's own date, or after it."""
    fdate = file_date(F.col("lote"))
    lag = F.datediff(fdate, _date("fecha_proceso"))
    out = raw.groupBy("lote").agg(
        F.first(fdate).alias("file_date"),
        _count_rows().alias("rows"),
        F.count(F.when(lag > 1, 1)).alias("late_rows"),
        F.count(F.when(lag < 0, 1)).alias("future_rows"),
        F.max(lag).alias("_max_lag"),
    )
    max_lag = F.when(F.col("_max_lag").isNotNull(), F.greatest(F.col("_max_lag"), F.lit(0)))
    return out.select("lote", "file_date", "rows", "late_rows", "future_rows", max_lag.cast("int").alias("max_lag_days"))


def date_format_ambiguity(raw: DataFrame) -> DataFrame:
    """Per delivery file: dates that read differently day-first and month-first, and the rest."""
    day_first, month_first, year_first = date_readings(null_if_missing(F.col("fecha_proceso")))
    both = day_first.isNotNull() & month_first.isNotNull()
    ambiguous = both & (day_first != month_first)
    unambiguous = (both & (day_first == month_first)) | year_first.isNotNull()
    valid_any = day_first.isNotNull() | month_first.isNotNull() | year_first.isNotNull()
    return raw.groupBy("lote").agg(
        F.count(F.when(ambiguous, 1)).alias("ambiguous"),
        F.count(F.when(day_first.isNotNull() & month_first.isNull(), 1)).alias("day_first_only"),
        F.count(F.when(month_first.isNotNull() & day_first.isNull(), 1)).alias("month_first_only"),
        F.count(F.when(unambiguous, 1)).alias("unambiguous"),
        F.count(F.when(~valid_any, 1)).alias("unparseable"),
    )


# Field quality ------------------------------------------------------------------------------

NUMERIC_FIELDS = ("avaluo", "cilindraje")
DATE_FIELDS = ("fecha_proceso", "fecha_compra")


def _invalid(field: str) -> Column:
    value = null_if_missing(F.col(field))
    if field in NUMERIC_FIELDS:
        bad = ~strip_text(value).rlike(NUMBER_PATTERN)
    elif field in DATE_FIELDS:
        bad = parse_date(value).isNull()
    elif field == "anio_modelo":
        bad = ~strip_text(value).rlike(r"^[0-9]{4}$")
    else:
        return F.lit(False)
    return value.isNotNull() & bad


def quality_profile_by_batch(raw: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Per delivery file and declared field: rows, nulls and values that fail to parse.

    One aggregation computes every field's counts side by side; the result is
    then unpivoted and restricted to the fields the specification names.
    """
    aggs = [_count_rows().alias("rows")]
    for f in REGISTRATION_FIELDS:
        aggs.append(F.count(F.when(null_if_missing(F.col(f)).isNull(), 1)).alias(f"{f}__nulls"))
        aggs.append(F.count(F.when(_invalid(f), 1)).alias(f"{f}__invalid"))
    wide = raw.groupBy("lote").agg(*aggs)
    pairs = [F.struct(F.lit(f).alias("campo"), F.col(f"{f}__nulls").alias("nulls"), F.col(f"{f}__invalid").alias("invalid"))
             for f in REGISTRATION_FIELDS]
    long = wide.select("lote", "rows", F.explode(F.array(*pairs)).alias("_p")).select(
        "lote", "_p.campo", "rows", "_p.nulls", "_p.invalid"
    )
    declared = bounded_broadcast(field_specs.select("campo").distinct())
    return long.join(declared, "campo", "left_semi").select("lote", "campo", "rows", "nulls", "invalid")


def spec_violations(raw: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Every (row, field, rule) where a raw value breaks its declared length or format.

    Values are unpivoted inside each task and checked against the broadcast
    specification; only failing values are shuffled, for deduplication.
    """
    values = raw.select(
        "lote",
        "linea",
        F.explode(F.array(*[F.struct(F.lit(f).alias("campo"), F.col(f).alias("valor")) for f in REGISTRATION_FIELDS])).alias("_v"),
    ).select("lote", "linea", "_v.campo", "_v.valor")
    specs = bounded_broadcast(field_specs.select("campo", "formato", "longitud_min", "longitud_max"))
    checked = values.join(specs, "campo").where(null_if_missing(F.col("valor")).isNotNull())
    size = F.length(strip_text(F.col("valor")))
    length_bad = ~size.between(F.col("longitud_min"), F.col("longitud_max"))
    numeric_bad = (F.col("formato") == "Numerico") & ~strip_text(F.col("valor")).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    date_bad = (F.col("formato") == "Fecha") & ~is_exact_short_date(strip_text(F.col("valor")))
    rules = F.array(
        F.when(length_bad, F.lit("length")),
        F.when(numeric_bad | date_bad, F.lit("format")),
    )
    failed = checked.select("lote", "linea", "campo", F.explode(rules).alias("rule"), "valor").where(
        F.col("rule").isNotNull()
    )
    return failed.dropDuplicates(["lote", "linea", "campo", "rule"]).select("lote", "linea", "campo", "rule", "valor")


def split_by_violations(raw: DataFrame, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with any of ``violations``, rows with none) of the raw registrations.

    Both read ``violations``, so these should be stored: checking every value again costs far more.
    """
    failing = violations.select("lote", "linea").distinct()
    return raw.join(failing, ["lote", "linea"], "left_semi"), raw.join(failing, ["lote", "linea"], "left_anti")


# Duplicates and vehicle codes --------------------------------------------------------------


def row_fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of whole rows in which a null in one column never equals a value in another.

    ``xxhash64`` skips nulls, so (a, NULL) and (NULL, a) would hash alike; the
    null flags of every column are hashed too.
    """
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once (all columns equal), with their number of copies.

    Copies share their delivery file and line, so rows are grouped on those
    and a fingerprint of the whole row: only three small columns are
    shuffled, never the rows themselves.
    """
    keyed = raw.select("lote", "linea", row_fingerprint(raw.columns).alias("_fingerprint"))
    counts = keyed.groupBy("lote", "linea", "_fingerprint").agg(_count_rows().alias("copies"))
    return counts.where(F.col("copies") > 1).select("lote", "linea", "copies")


def dedup_registrations(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row; rows differing in any column are all kept.

    Copies share their delivery file and line, so rows are dealt by those first. A task then
    holds a bounded number of rows, however large the input's splits are.
    """
    return deal_rows(raw, "lote", "linea").distinct()


def registration_history(clean: DataFrame) -> DataFrame:
    """Per vehicle code: registrations (distinct delivered lines) and first, last and distinct dates."""
    rows = clean.where(F.col("codigo_vehiculo").isNotNull())
    key = ["codigo_vehiculo", "lote", "linea"]
    lines = deal_rows(rows, *key).groupBy(*key).agg(F.max("fecha_proceso").alias("fecha"))
    return lines.groupBy("codigo_vehiculo").agg(
        _count_rows().alias("registrations"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
        F.count_distinct("fecha").alias("distinct_dates"),
    )


def vehicle_code_conflicts(clean: DataFrame) -> DataFrame:
    """Vehicle codes whose rows disagree on brand, model or model year."""
    rows = clean.where(F.col("codigo_vehiculo").isNotNull())
    out = rows.groupBy("codigo_vehiculo").agg(
        F.size(F.collect_set("marca")).cast("long").alias("n_brands"),
        F.size(F.collect_set("modelo")).cast("long").alias("n_models"),
        F.size(F.collect_set(strip_text(F.col("anio_modelo")))).cast("long").alias("n_model_years"),
    )
    return out.where((F.col("n_brands") > 1) | (F.col("n_models") > 1) | (F.col("n_model_years") > 1))


# Dictionary checks --------------------------------------------------------------------------


def catalog_brands(brand_catalog: DataFrame) -> DataFrame:
    """Distinct brand names of the catalog, upper-cased and stripped; empty records ignored."""
    names = brand_catalog.dropna(how="all").select(normalize_text(F.col("marca")).alias("marca"))
    return names.where(F.col("marca").isNotNull()).distinct()


def unknown_brands(clean: DataFrame, brand_catalog: DataFrame) -> DataFrame:
    """Cleaned brands missing from the catalog, with their row counts."""
    counts = clean.where(F.col("marca").isNotNull()).groupBy("marca").agg(_count_rows().alias("registrations"))
    return counts.join(bounded_broadcast(catalog_brands(brand_catalog)), "marca", "left_anti")


def canton_code_audit(clean: DataFrame, canton_catalog: DataFrame) -> DataFrame:
    """Each canton code used, checked against the canton list and its code's province."""
    counts = clean.where(F.col("canton").isNotNull()).groupBy("canton").agg(_count_rows().alias("registrations"))
    catalog = canton_catalog.select(F.col("codigo").alias("_code"), F.col("provincia").alias("catalog_province"))
    joined = counts.join(bounded_broadcast(catalog), F.col("canton") == F.col("_code"), "left")
    prefix = province_name(F.col("canton"))
    agrees = F.when(
        F.col("catalog_province").isNotNull() & (prefix != "NO IDENTIFICADA"),
        fold_text(F.col("catalog_province")) == fold_text(prefix),
    )
    return joined.select(
        "canton",
        "registrations",
        F.col("_code").isNotNull().alias("in_catalog"),
        "catalog_province",
        prefix.alias("prefix_province"),
        agrees.alias("agrees"),
    )


def brand_spelling_variants(raw: DataFrame) -> DataFrame:
    """Per cleaned brand: distinct raw spellings, rows, and the most common spelling."""
    cleaned = normalize_text(null_if_missing(F.col("marca")))
    pairs = raw.where(cleaned.isNotNull()).groupBy(cleaned.alias("marca"), F.col("marca").alias("_raw")).agg(
        _count_rows().alias("_n")
    )
    top = F.min_by("_raw", F.struct(-F.col("_n"), F.col("_raw")))
    return pairs.groupBy("marca").agg(
        _count_rows().alias("spellings"), F.sum("_n").alias("registrations"), top.alias("top_spelling")
    )


# Code lists of the dictionary: registration field and list name.
CODED_FIELDS = (
    ("tipo_combustible", "TIPO_COMBUSTIBLE"),
    ("sub_clase", "SUB_CLASE"),
    ("tipo_servicio", "TIPO_SERVICIO"),
    ("tipo_transaccion", "TIPO_TRANSACCION"),
    ("color_1", "COLOR"),
    ("persona", "PERSONA"),
)


def decode_codes_with_lists(raw: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Per coded field and value: rows, and whether the dictionary's list knows the value."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), fold_text(null_if_missing(F.col(f))).alias("valor"))
                      for f, v in CODED_FIELDS])
    values = raw.select(F.explode(pairs).alias("_p")).select("_p.variable", "_p.valor").where(F.col("valor").isNotNull())
    counts = values.groupBy("variable", "valor").agg(_count_rows().alias("registrations"))
    known = code_lists.select(
        F.col("variable").alias("_var"), fold_text(null_if_missing(F.col("valor"))).alias("_val")
    ).where(F.col("_val").isNotNull() & F.col("_var").isNotNull()).distinct()
    cond = (F.col("variable") == F.col("_var")) & (F.col("valor") == F.col("_val"))
    joined = counts.join(bounded_broadcast(known), cond, "left")
    return joined.select("variable", "valor", "registrations", F.col("_var").isNotNull().alias("in_list"))


# Value analyses ------------------------------------------------------------------------------


def purchase_to_registration_lag(raw: DataFrame, century_pivot: int = 50) -> DataFrame:
    """Per class: rows with both dates, the lower median lag in days, and negative lags."""
    lines = raw.select(
        "lote", "linea", null_if_missing(F.col("clase")).alias("clase"),
        F.datediff(_date("fecha_proceso", century_pivot=century_pivot),
                   _date("fecha_compra", century_pivot=century_pivot)).alias("lag"),
    )
    # Copies of a line are equal in every column.
    lags = weighted_values(filter_computed(lines, "lag").distinct(), ["clase"], "lag")
    med = lower_median_of_weighted(lags, ["clase"], "lag", "median_lag_days")
    negative = F.coalesce(F.sum(F.when(F.col("lag") < 0, F.col(WEIGHT))), F.lit(0))
    negatives = lags.groupBy("clase").agg(negative.alias("negative_lags"))
    joined = med.join(negatives.withColumnRenamed("clase", "_c"), F.col("clase").eqNullSafe(F.col("_c")))
    return joined.select(
        "clase", F.col("n").alias("pairs"), F.col("median_lag_days").cast("int").alias("median_lag_days"), "negative_lags"
    )


def fuel_type_imputation(clean: DataFrame) -> DataFrame:
    """Missing fuel types filled with the most common fuel of the same brand and model."""
    known = clean.where(F.col("tipo_combustible").isNotNull())
    counts = known.groupBy("marca", "modelo", "tipo_combustible").agg(_count_rows().alias("_n"))
    mode = counts.groupBy("marca", "modelo").agg(
        F.min_by("tipo_combustible", F.struct(-F.col("_n"), F.col("tipo_combustible"))).alias("imputed_fuel")
    )
    missing = clean.where(F.col("tipo_combustible").isNull()).select("lote", "linea", "marca", "modelo").dropDuplicates(
        ["lote", "linea"]
    )
    m = mode.select(F.col("marca").alias("_b"), F.col("modelo").alias("_m"), "imputed_fuel")
    cond = F.col("marca").eqNullSafe(F.col("_b")) & F.col("modelo").eqNullSafe(F.col("_m"))
    return missing.join(m, cond, "left").select("lote", "linea", "marca", "modelo", "imputed_fuel")


def appraisal_outliers(clean: DataFrame, min_rows: int = 5, threshold: float = 5.0) -> DataFrame:
    """Rows whose appraisal lies more than ``threshold`` MADs from their model group's median."""
    groups = ["marca", "modelo", "anio_modelo"]
    # Materialised once: the statistics and the final comparison both read these rows.
    rows = cut_lineage(
        clean.where(F.col("avaluo").isNotNull()).select(*groups, "lote", "linea", "avaluo").dropDuplicates(["lote", "linea"])
    )
    stats = median_absolute_deviation(rows, groups, "avaluo").where((F.col("n") >= min_rows) & (F.col("mad") > 0))
    s = stats.select(*[F.col(g).alias(f"_{g}") for g in groups], "group_median", "mad")
    cond = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    joined = rows.join(s, cond)
    # Compared as decimals: a deviation of exactly the threshold is not beyond it.
    limit = F.lit(str(threshold)).cast("decimal(6,2)") * F.col("mad")
    flagged = joined.where(F.abs(F.col("avaluo") - F.col("group_median")) > limit)
    doubles = [F.col(c).cast("double").alias(c) for c in ("group_median", "mad")]
    return flagged.select("lote", "linea", *groups, "avaluo", *doubles)


def parity_metrics(raw: DataFrame) -> DataFrame:
    """How the original job's defects change the fact, one row per metric, in one pass.

    The default fact holds every row with a valid date. In the as-written
    fact a row needs a valid month-first-first date and a raw country already
    in cleaned form (no other member can carry an uncleaned spelling), and it
    appears once per as-written location member sharing its canton code: the
    raw spellings of that code when the row's own canton is unpadded, none
    when it is padded, one when it is null. Those spellings are counted per
    code in a small aggregation joined back to the rows.
    """
    spark = raw.sparkSession
    canton_raw = null_if_missing(F.col("canton"))
    stripped = strip_text(canton_raw)
    members = raw.select(canton_raw.alias("_raw"), stripped.alias("_code")).distinct()
    per_code = members.groupBy("_code").agg(_count_rows().alias("_members"))
    rows = raw.select(
        normalize_text(null_if_missing(F.col("pais"))).alias("pais"),
        null_if_missing(F.col("pais")).alias("pais_raw"),
        _date("fecha_proceso").alias("d_default"),
        _date("fecha_proceso", "month_first_first").alias("d_written"),
        canton_raw.alias("canton_raw"),
        stripped.alias("canton"),
    )
    joined = rows.join(per_code, F.col("canton").eqNullSafe(F.col("_code")), "left")
    unpadded = F.col("canton_raw").isNotNull() & (F.col("canton_raw") == F.col("canton"))
    copies = F.when(F.col("canton_raw").isNull(), F.lit(1)).when(unpadded, F.col("_members")).otherwise(F.lit(0))
    written = F.col("d_written").isNotNull() & F.col("pais_raw").eqNullSafe(F.col("pais"))
    both_valid = F.col("d_default").isNotNull() & F.col("d_written").isNotNull()
    metrics = {
        "rows_default": F.count("d_default"),
        "rows_as_written": F.coalesce(F.sum(F.when(written, copies)), F.lit(0)),
        "lost_country": F.count(F.when(F.col("d_default").isNotNull() & ~F.col("pais_raw").eqNullSafe(F.col("pais")), 1)),
        "lost_padded_canton": F.count(F.when(F.col("canton_raw").isNotNull() & ~unpadded, 1)),
        "extra_canton_copies": F.coalesce(F.sum(F.when(unpadded, F.col("_members") - 1)), F.lit(0)),
        "redated": F.count(F.when(both_valid & (F.col("d_default") != F.col("d_written")), 1)),
        "lost_date_as_written": F.count(F.when(F.col("d_default").isNotNull() & F.col("d_written").isNull(), 1)),
    }
    wide = joined.agg(*[expr.cast("long").alias(name) for name, expr in metrics.items()])
    pairs = [F.struct(F.lit(n).alias("metric"), F.col(n).alias("row_count")) for n in metrics]
    return wide.select(F.explode(F.array(*pairs)).alias("_m")).select("_m.metric", "_m.row_count")


# Jobs over a folder of source tables -------------------------------------------------------


def fact_loss_by_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: rows read, loaded, and dropped for a missing or bad date."""
    return fact_loss_by_batch(read_registrations(spark, source_dir))


def late_arrivals_by_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: rows dated well before the file, or after it."""
    return late_arrivals_by_batch(read_registrations(spark, source_dir))


def date_format_ambiguity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: dates reading differently day-first and month-first."""
    return date_format_ambiguity(read_registrations(spark, source_dir))


def quality_profile_by_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file and field: nulls and unparseable values."""
    return quality_profile_by_batch(read_registrations(spark, source_dir), read_source(spark, source_dir, "field_specs"))


def exact_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows loaded more than once, with their number of copies."""
    return exact_duplicate_rows(read_registrations(spark, source_dir))


def dedup_registrations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw registrations with repeated rows removed."""
    return dedup_registrations(read_registrations(spark, source_dir))


def registration_history_per_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle code: registrations and first and last registration dates."""
    return registration_history(clean_registrations(read_registrations(spark, source_dir)))


def vehicle_code_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle codes whose rows disagree on brand, model or model year."""
    return vehicle_code_conflicts(clean_registrations(read_registrations(spark, source_dir)))


def unknown_brands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration brands missing from the brand catalog."""
    clean = clean_registrations(read_registrations(spark, source_dir))
    return unknown_brands(clean, read_source(spark, source_dir, "brand_catalog"))


def canton_code_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canton codes checked against the canton list and their province prefix."""
    clean = clean_registrations(read_registrations(spark, source_dir))
    return canton_code_audit(clean, read_source(spark, source_dir, "canton_catalog"))


def brand_spelling_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings per cleaned brand."""
    return brand_spelling_variants(read_registrations(spark, source_dir))


def decode_codes_with_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded field values checked against the dictionary's code lists."""
    return decode_codes_with_lists(read_registrations(spark, source_dir), read_source(spark, source_dir, "code_lists"))


def purchase_to_registration_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from purchase to registration by class."""
    return purchase_to_registration_lag(read_registrations(spark, source_dir))


def fuel_type_imputation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing fuel types imputed from the same brand and model."""
    return fuel_type_imputation(clean_registrations(read_registrations(spark, source_dir)))


def appraisal_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appraisals far from their brand, model and model year's median."""
    return appraisal_outliers(clean_registrations(read_registrations(spark, source_dir)))


def original_job_parity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the original job's defects change the fact."""
    return parity_metrics(read_registrations(spark, source_dir))


def brand_variant_clusters(clean: DataFrame, min_length: int = 4) -> DataFrame:
    """Clusters of brand spellings linked by single typing errors, chained transitively.

    Nodes are the cleaned brands of at least ``min_length`` characters; two are
    linked when one insertion, deletion or substitution turns one into the
    other. Each node is reported with its cluster's most registered spelling
    (ties to the smallest), its own rows and the cluster's node count.
    """
    counts = clean.where(F.col("marca").isNotNull() & (F.length("marca") >= min_length)).groupBy("marca").agg(
        _count_rows().alias("registrations")
    )
    nodes = cut_lineage(counts)
    vertices = nodes.select(F.concat(F.lit("v:"), F.col("marca")).alias("id"))
    labels = connected_components(one_edit_links(nodes, "marca"), vertices)
    members = labels.where(F.col("id").startswith("v:")).select(
        F.expr("substring(id, 3)").alias("marca"), F.col("label").alias("_component")
    )
    tagged = nodes.join(members, "marca")
    per_component = tagged.groupBy("_component").agg(
        F.min_by("marca", F.struct(-F.col("registrations"), F.col("marca"))).alias("cluster"),
        _count_rows().alias("cluster_size"),
    )
    return tagged.join(per_component, "_component").select("marca", "cluster", "registrations", "cluster_size")


def brand_variant_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand spellings clustered by single typing errors."""
    return brand_variant_clusters(clean_registrations(read_registrations(spark, source_dir)))
