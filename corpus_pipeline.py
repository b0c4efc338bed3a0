"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, source_dir) and returns a frame of the same columns; the last
adds shard and slot. ``source_dir`` holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.mixing import repeat_to_mixture
from starmart.llm.near_duplicates import keep_one_of_each_group
from starmart.llm.quality import keep_good_documents
from starmart.llm.sharding import add_shards
from starmart.sources.workspace import run_folder

STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", repeat_to_mixture),
    ("sharding", add_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
