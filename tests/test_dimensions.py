"""Members are numbered by their first row, whatever the order of deliveries and lines."""

from __future__ import annotations

from starmart.operators.dimensions import PLACE, build_dimension, distinct_first_seen, stored_dimension, with_place

from test_plans import plan_of

ORDER = ("arrived", "file", "line")


def test_members_are_found_by_hashing(spark):
    # Made-up rows: ties in arrival and file, line numbers of any size, nulls in keys and order.
    most = 2**63 - 1
    rows = [
        ("late", 2, "a", -most), ("b", 1, "b", -most - 1), ("a", 1, "a", most), ("a", 3, "z", 1), ("c", 1, "b", most),
        (None, 1, "b", 0), ("first", None, "z", 5), ("no line", 1, "b", None),
    ]
    df = spark.createDataFrame(rows, "name string, arrived int, file string, line long")
    members = build_dimension(df, ["name"], "key", ORDER).frame.orderBy("key").collect()
    assert [r.name for r in members] == ["first", "a", "no line", "b", None, "c", "late"]
    assert "SortAggregate" not in plan_of(distinct_first_seen(df, ["name"], ORDER))


def test_places_are_longs_where_lines_allow(spark):
    # Made-up rows in order: no line number, a negative one, then later lines and deliveries.
    rows = [("a", 1, "a", None), ("b", 1, "a", -5), ("c", 1, "a", 7), ("d", 1, "b", -5), ("e", 2, "a", None)]
    df = spark.createDataFrame(rows, "name string, arrived int, file string, line long")
    placed = with_place(df, ORDER)
    assert dict(placed.dtypes)[PLACE] == "bigint"
    assert [r.name for r in placed.orderBy(PLACE).collect()] == ["a", "b", "c", "d", "e"]
    assert placed.select(PLACE).distinct().count() == len(rows)
    assert with_place(df.where("line is null"), ORDER).count() == 2
    assert with_place(df.where("false"), ORDER).count() == 0


def test_stored_dimensions_are_counted(spark):
    stored = stored_dimension(spark.createDataFrame([(1, "x"), (2, None)], "key long, name string"))
    assert stored.rows == 2
