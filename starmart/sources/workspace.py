"""Shared scratch space for materialised intermediates and job outputs.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir``,
which must be storage that every executor can reach. Only a local session that
has no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first when a local session lacks one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and return a frame that reads it back.

    Used where later steps must all see one fixed evaluation of a
    nondeterministic plan (sampled range bounds, partition ids), and to keep
    iterative plans short. It survives executor loss, unlike a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_columns(df: DataFrame, name: str) -> DataFrame:
    """As :func:`cut_lineage`, but stored as Parquet under ``name``.

    For many rows of text: compressed columns take a fraction of the space of a checkpoint,
    and later steps read only those that they need.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
