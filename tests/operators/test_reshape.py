"""Test the reshaping operators used in reports."""

from pyspark.sql.functions import col, count, desc

from tallyworks.operators.reshape import (
    fill_grid,
    fill_periods,
    top,
    totals_by_dimension,
)
from tests.helpers import get_physical_plan, values


def test_fill_periods_zero_fills_full_range_for_each_key(spark):
    totals_df = spark.createDataFrame(
        [("a", -1, 5), ("a", 2, 7), (None, 1, 9)], "key string, period int, amount int"
    )
    filled_rows = (
        fill_periods(totals_df, "period", keys=["key"])
        .orderBy("key", "period")
        .collect()
    )
    assert [row.period for row in filled_rows] == [-1, 0, 1, 2] * 2
    assert [row.amount for row in filled_rows] == [0, 0, 9, 0, 5, 0, 0, 7]


def test_fill_grid_preserves_negative_values_and_null_labels(spark):
    cells_df = spark.createDataFrame(
        [("a", "x", -3), (None, None, 4)], "row string, col string, amount int"
    )
    expected = [(None, None, 4), (None, "x", 0), ("a", None, 0), ("a", "x", -3)]
    assert (
        values(fill_grid(cells_df, ["row"], across="col"), "row", "col", "amount")
        == expected
    )


def test_each_dimension_accounts_for_all_rows(spark):
    df = spark.createDataFrame(
        [("x", "p"), ("x", None), ("y", None)], "city string, app string"
    )
    totals_df = totals_by_dimension(
        df, {"city": "city", "app": "app"}, {"rows": count("*")}
    )
    assert values(totals_df, *totals_df.columns) == [
        ("app", None, 2),
        ("app", "p", 1),
        ("city", "x", 2),
        ("city", "y", 1),
    ]


def test_top_avoids_global_sort(spark):
    top_df = top(
        spark.range(1000).withColumn("score", col("id") % 10), 2, [desc("score"), "id"]
    )
    assert values(top_df, "place", "id") == [(1, 9), (2, 19)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
