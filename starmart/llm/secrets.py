"""Secret scans over versioned content, each distinct content scanned once per rule set.

Every version of every path is addressed by the SHA-256 of its text. A ledger table
remembers which contents a rule set has scanned and what it found. A run scans only
the contents that the ledger lacks, appends them to it, and joins the findings back
to all versions. An interrupted run appends nothing and the next one starts over; two
runs at once may scan a content twice, which reading the ledger undoes.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.workspace import run_folder

# What counts as a secret: kind, pattern, the group whose length is tested, its least length.
RULES = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Contents are scanned again when a rule changes.
RULE_SET = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rule_set string, spans {SPANS}"


def find_secrets(text: str) -> list[dict]:
    """Spans of secrets in code points, by start and then in the order of RULES."""
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern, group, least) in enumerate(RULES)
        for m in re.finditer(pattern, text)
        if m.end(group) - m.start(group) >= least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(x) for x in texts.cast(pa.large_binary()).to_pylist()], pa.binary())


def _scanned(blobs: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([find_secrets(unpack(x.as_py()).decode("utf-8", "replace")) for x in blobs], kinds)


def scan_versions(versions: DataFrame, content: str, ledger: str, *, rule_set: str = RULE_SET) -> DataFrame:
    """Add ``spans`` (kind, start, end) to every version, scanning only contents new to ``ledger``.

    ``content`` names the text column, which the result leaves out, as well as an earlier
    column ``spans``; a null text is empty. ``ledger`` is a folder in shared storage and may not exist yet. Contents
    travel compressed, and a copied content is dropped before the shuffle.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    text = F.coalesce(F.col(content), F.lit(""))
    blob = F.sha2(text, 256)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_set") == rule_set)
    found = versions.select(blob.alias("blob"), F.arrow_udf(_packed, "binary")(text).alias("packed"))
    unseen = found.groupBy("blob").agg(F.first("packed").alias("packed")).join(known.select("blob"), "blob", "left_anti")
    scans = unseen.select("blob", F.lit(rule_set).alias("rule_set"), F.arrow_udf(_scanned, SPANS)("packed").alias("spans"))
    scans.write.mode("append").parquet(ledger)
    findings = (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .where((F.col("rule_set") == rule_set) & (F.size("spans") > 0))
        .groupBy(F.col("blob").alias("_blob"))
        .agg(F.first("spans").alias("_spans"))
    )
    # Packed into one value, the other columns may have any name.
    others = F.struct(*[F.col(f"`{c}`") for c in versions.columns if c not in (content, "spans")])
    joined = versions.select(others.alias("row"), blob.alias("_key")).join(findings, F.col("_key") == F.col("_blob"), "left")
    return joined.select("row.*", F.coalesce("_spans", F.array().cast(SPANS)).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every stored document: counts by kind, a digest of the spans and the spans themselves."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = scan_versions(docs, "text", run_folder(spark, "secret-ledger"))
    parts = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    spans = F.array_join(parts, ",")
    return found.select(
        "doc_id", *[_count(kind) for kind, *_ in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )
