"""Writing tables, and publishing a set of tables together.

A star is five tables that must change together: a fact refers to the keys of
the dimensions written with it. :func:`publish_tables` writes every table of a
run into a folder of its own and only then appends one row to a manifest;
readers follow the newest manifest row. A run that stops part-way leaves an
unreferenced folder behind, never a mix of old and new tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPLACE = "replace"
APPEND = "append"
IF_EMPTY = "if_empty"
WRITE_MODES = (REPLACE, APPEND, IF_EMPTY)

MANIFEST = "_published"


class TargetNotEmptyError(RuntimeError):
    """An if-empty write found rows at its target."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``; empty when nothing was committed there yet.

    A first write that stopped leaves a folder without data files, which the declared
    schema reads as an empty table.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` and holds at least one row."""
    return not read_stored(spark, path, "_any string").isEmpty()


def write_table(df: DataFrame, path: str, mode: str = REPLACE, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as Parquet at ``path`` and return the number of rows written.

    ``replace`` swaps the contents for the rows written, ``append`` adds them,
    and ``if_empty`` refuses (raising :class:`TargetNotEmptyError`, target
    untouched) when the target already holds rows. Rows are counted while they
    are written, not by a second pass.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    spark = df.sparkSession
    if mode == IF_EMPTY and has_rows(spark, path):
        raise TargetNotEmptyError(f"{path} already holds rows")
    observation = Observation(f"rows_written_{uuid.uuid4().hex}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("append" if mode == APPEND else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get["rows"])


Producer = Callable[[Mapping[str, DataFrame]], DataFrame]


def publish_tables(
    spark: SparkSession,
    target: str,
    steps: Sequence[tuple[str, Producer]],
    *,
    on_table_written: Callable[[str, int], None] | None = None,
) -> tuple[str, dict[str, int]]:
    """Write a set of tables as one run under ``target`` and publish them together.

    ``steps`` are (name, producer) pairs in write order; each producer gets the
    tables stored so far, read back, so a fact can be resolved against the
    dimensions exactly as stored. Returns the run id and the rows written per
    table. Nothing is published unless every write succeeds.
    """
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    run_dir = f"{target.rstrip('/')}/runs/{run_id}"
    written: dict[str, int] = {}
    stored: dict[str, DataFrame] = {}
    for name, produce in steps:
        path = f"{run_dir}/{name}"
        written[name] = write_table(produce(stored), path, REPLACE)
        stored[name] = spark.read.parquet(path)
        if on_table_written is not None:
            on_table_written(name, written[name])
    manifest = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc), name, rows) for name, rows in written.items()],
        "run_id string, published_at timestamp, table_name string, rows long",
    )
    manifest.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{MANIFEST}")
    return run_id, written


def current_run(spark: SparkSession, target: str) -> str | None:
    """The newest published run under ``target``, or None when nothing was published."""
    manifest_path = f"{target.rstrip('/')}/{MANIFEST}"
    if not path_exists(spark, manifest_path):
        return None
    latest = spark.read.parquet(manifest_path).orderBy(F.desc("published_at"), F.desc("run_id")).select("run_id").first()
    return latest[0] if latest else None


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published run under ``target``."""
    run_id = current_run(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/runs/{run_id}/{name}")
