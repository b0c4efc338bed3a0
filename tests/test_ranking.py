"""Dense keys: the distributed numbering path gives the same keys as the one-task window."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators import ranking
from starmart.plans import registrations as R
from starmart.plans import registrations_sql as S
from starmart.sources.tables import read_registrations

from compare import assert_same_rows
from support import duck_for


def test_sequence_number_paths_agree(spark):
    # Made-up rows with ties broken by a second key and a null in the order.
    df = spark.createDataFrame([(3, "b"), (1, "z"), (3, "a"), (None, "n"), (2, "x"), (1, "a")], "k int, t string")
    window = ranking.sequence_number(df, ["k", "t"], "seq").orderBy("seq").collect()
    spread = ranking.sequence_number(df, ["k", "t"], "seq", single_task_max_rows=0, partitions=3).orderBy("seq").collect()
    assert window == spread
    assert [r.seq for r in spread] == list(range(1, 7))


def test_dimension_keys_with_distributed_numbering(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ranking, "SINGLE_TASK_MAX_ROWS", 0)
    dim = R.dim_vehicle(R._prepared(read_registrations(spark, small_dir)))
    assert_same_rows(dim.frame, duck_for(small_dir).execute(S.BUILD_DIM_VEHICLE_SQL).df())
    keys = dim.frame.agg(F.min("vehiculo_key"), F.max("vehiculo_key"), F.count_distinct("vehiculo_key")).first()
    assert tuple(keys) == (1, dim.rows, dim.rows)
