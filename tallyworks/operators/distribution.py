"""Compute exact percentiles and ranks without sorting a whole group in one task.

Spark's exact `percentile` keeps all of a group's values in one task's memory, and `rank` sorts them
there. These operators count each distinct value, then range-partition the distinct values into slices
of similar size, however tightly they are clustered. Each slice is sorted independently, and only
per-slice totals are accumulated across the group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from tallyworks.functions.columns import alias_columns, sums
from tallyworks.functions.numeric import money_ratio, ratio
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.sizing import fits_broadcast, get_shuffle_partitions
from tallyworks.sources.workspace import stage


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `_slice`. Small inputs use one partition."""
    if fits_broadcast(df):
        return df.repartition(1).withColumn("_slice", spark_partition_id())
    num_partitions = get_shuffle_partitions(df)
    # Range boundaries are sampled, so materialize the result to give every consumer the same slices.
    sliced_df = stage(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    return sliced_df.repartitionById(num_partitions, "_slice")


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, totals: Mapping[str, Column]
) -> DataFrame:
    """For each group and distinct value, count the rows equal to it (`_weight`) and less than it (`_below`)."""
    value = col("_value").cast("double")
    value_counts = df.groupBy(*keys, col(value_col).alias("_value")).agg(
        count(value_col).alias("_weight"), *alias_columns(totals)
    )
    # Wrap the group keys in a struct to make the join null-safe.
    sliced_counts = partition_by_range(value_counts, [*keys, "_value"]).withColumn(
        "_group", struct(*keys)
    )
    slice_keys = ["_slice", "_group"]

    group_window = Window.partitionBy("_group")
    slice_stats = (
        sliced_counts.groupBy(*slice_keys)
        .agg(
            F.sum("_weight").alias("rows"), F.sum(value * col("_weight")).alias("total")
        )
        .select(
            *slice_keys,
            (F.sum("rows").over(group_window.orderBy("_slice")) - col("rows")).alias(
                "_offset"
            ),
            F.sum("rows").over(group_window).alias("_group_rows"),
            ratio(
                F.sum("total").over(group_window), F.sum("rows").over(group_window)
            ).alias("_group_mean"),
        )
    )
    running_count = F.sum("_weight").over(
        Window.partitionBy(*slice_keys).orderBy("_value")
    )
    return sliced_counts.join(slice_stats, slice_keys).withColumn(
        "_below", col("_offset") + running_count - col("_weight")
    )


def _percentile(fraction: float) -> Column:
    """Build an aggregate over cumulative counts that interpolates at zero-based position fraction * (n - 1)."""
    position = (col("_group_rows") - 1) * float(fraction)

    def value_at(index: Column) -> Column:
        return F.max(when(col("_below") <= index, col("_value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact per-group statistics for a finite numeric column, ignoring null values.

    Returns the keys; `count`, `mean`, sample `stddev`, `min` and `max`; one linearly interpolated
    percentile per entry of `percentiles`; and the `totals`, which are additional counts or sums over
    all of the group's rows. With `totals`, a small DataFrame is read twice.

    `value_col` becomes a shuffle key. Stage the DataFrame first if the value is nondeterministic across
    task retries, as with a sum of doubles.
    """
    totals = totals or {}
    weight, value = col("_weight"), col("_value")
    squared_deviations = F.sum(weight * F.pow(value - col("_group_mean"), 2))
    # Rounding error in the mean would otherwise give identical values a small nonzero variance.
    squared_deviations = when(F.min(value) == F.max(value), 0.0).otherwise(
        squared_deviations
    )
    statistics = {
        "count": F.sum(weight),
        "mean": money_ratio(F.sum(value * weight), F.sum(weight)),
        "stddev": sqrt(ratio(squared_deviations, F.sum(weight) - 1)),
        "min": F.min(value).cast("double"),
        "max": F.max(value).cast("double"),
        **{name: _percentile(fraction) for name, fraction in percentiles.items()},
    }
    groups = _cumulative_value_counts(df, keys, value_col, totals).groupBy(
        *(col("_group")[key].alias(key) for key in keys)
    )
    return groups.agg(*alias_columns(statistics), *sums(*totals))


def with_overall_rank(
    df: DataFrame, value_col: str, rank_col: str, row_id: str
) -> DataFrame:
    """Add a global descending rank: 1 plus the number of rows with a higher value, or null for a null value.

    The DataFrame is read twice, so stage it first if it is expensive to compute.
    """
    rank = col("_group_rows") - col("_below") - col("_weight") + 1
    ranks = _cumulative_value_counts(df, [], value_col, {}).select(
        col("_value").alias(value_col), rank.alias(rank_col)
    )
    return join_dimension(df, ranks, [value_col], spread_by=row_id).select(
        *df.columns, rank_col
    )
