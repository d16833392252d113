"""Reshape aggregates for reports: breakdowns, top-k lists, gap-filled time series and dense crosstabs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tallyworks.functions.columns import ColumnOrName, alias_columns, sums
from tallyworks.functions.numeric import or_zero


def global_window() -> WindowSpec:
    """Return an unpartitioned window, which Spark evaluates in a single task.

    Use it only on aggregates whose size is bounded by the calendar, a list of labels or a top-k limit.
    For data with a row per customer, product or event, use `operators.distribution`.
    """
    return Window.partitionBy()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_placeholder_row(df: DataFrame, **labels: object) -> DataFrame:
    """Append a row that is null except for `labels`, so that an empty group still appears in the totals."""
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
    return union_by_name(
        df,
        single_row_df.select(
            *(lit(label).alias(name) for name, label in labels.items())
        ),
    )


def top(df: DataFrame, count: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top `count` rows, numbered from 1 in `place`. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn(
        "place", row_number().over(global_window().orderBy(*order_by))
    )


def totals_by_dimension(
    df: DataFrame,
    dimensions: Mapping[str, ColumnOrName],
    totals: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate counts and sums by each of several string dimensions, with a row per `dimension` and `label`.

    The facts are aggregated once by all dimensions together; only that smaller result is then
    unpivoted and rolled up for each dimension.
    """
    aggregated_df = df.groupBy(*keys, *alias_columns(dimensions)).agg(
        *alias_columns(totals)
    )
    unpivoted_df = aggregated_df.unpivot(
        [*keys, *totals], list(dimensions), "dimension", "label"
    )
    return unpivoted_df.groupBy(*keys, "dimension", "label").agg(*sums(*totals))


def fill_periods(
    totals: DataFrame, period_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing periods for each key, from the table's first period to its last.

    `totals` has one row per key and integer `period_col`; all other columns are counts or sums. Each row
    is exploded to fill the gap after it, which avoids a calendar join. With `keys`, `totals` is read twice.
    """
    key_window = Window.partitionBy(*keys).orderBy(period_col)
    current_period = col(period_col)
    if keys:
        bounds = totals.agg(
            struct(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
        ).scalar()
        first, last = bounds["first"], bounds["last"]
    else:
        first = last = current_period
    with_neighbors = totals.withColumns(
        {
            "_previous": lag(period_col).over(key_window),
            "_next": lead(period_col).over(key_window),
        }
    )
    periods = sequence(
        when(col("_previous").isNull(), first).otherwise(current_period),
        coalesce(col("_next") - 1, last),
    )
    filled_df = with_neighbors.withColumn("_periods", periods).withColumn(
        "_period", explode("_periods")
    )
    measures = [name for name in totals.columns if name not in (*keys, period_col)]
    return filled_df.select(
        *keys,
        col("_period").alias(period_col),
        *(
            or_zero(when(col("_period") == current_period, col(name))).alias(name)
            for name in measures
        ),
    )


def fill_grid(df: DataFrame, row_keys: Sequence[str], across: str) -> DataFrame:
    """Zero-fill a crosstab so that it has every combination of row label and `across` label.

    `df` holds counts or sums per combination of labels (null counts as a label). `across` should be the
    lower-cardinality axis, such as priority or month.
    """
    label = struct(across)
    expanded_df = df.withColumn("_axis", collect_set(label).over(global_window()))
    expanded_df = expanded_df.withColumn("_label", explode("_axis"))
    measures = [name for name in df.columns if name not in (*row_keys, across)]
    agg_exprs = {
        name: or_zero(F.max(when(col("_label") == label, col(name))))
        for name in measures
    }
    return (
        expanded_df.groupBy(*row_keys, "_label")
        .agg(*alias_columns(agg_exprs))
        .select(*row_keys, "_label.*", *measures)
    )
