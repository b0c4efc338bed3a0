"""Manifests of small tables: every document leads to the root, and a changed one does not."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.llm.manifest import fold, prove, record_digest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def test_documents_lead_to_the_root_unless_changed(spark):
    # Made-up documents: more than one block of a source, null sources and texts, and repeated rows.
    rows = [(i, "a", "en", 1, f"text {i}", "extra") for i in range(800)]
    rows += [(1, None, None, None, None, None), (2, None, "en", 0, "", ""), (3, "b", "en", 1, "x", "")] + [(4, "c", "en", 1, "y", "")] * 5
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 50 == 7, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = verify_documents(docs, changed).collect()
    assert len(found) == len(rows)
    assert len({r.root for r in found}) == 1
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in rows if r[0] % 50 == 7}
    assert {r.subroot for r in found if r.doc_id == 3 and r.leaf == r.subroot}


def test_a_single_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "")], SCHEMA)
    (row,) = prove(docs.select("source", "doc_id", record_digest(["text"]).alias("leaf"))).collect()
    assert row.leaf == row.subroot == row.root
    assert row.before == row.after == []


def test_an_empty_table_has_no_proofs(spark):
    leaves = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert prove(leaves).select(fold("leaf", "before", "after")).count() == 0
