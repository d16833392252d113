"""Deduplicate rows by key and find candidate duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when, xxhash64
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from tallyworks.functions.columns import alias_columns
from tallyworks.operators.sizing import find_hot_keys

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on `keys` (null-safe), keeping the first row by `order_by`, which must break all ties.

    Uses an aggregation instead of a window, so each task reduces a key to one row before the shuffle.
    Select only the columns you need beforehand. `count_as` names an optional output column with the
    number of input rows for each key.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    value_fields = [field for field in df.schema if field.name not in keys]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        # Without a struct wrapper, Spark can use hash aggregation instead of sort aggregation.
        first_values = {
            field.name: min_by(field.name, sort_key) for field in value_fields
        }
    else:
        first_row = min_by(struct(*(field.name for field in value_fields)), sort_key)
        first_values = {field.name: first_row[field.name] for field in value_fields}
    deduplicated_df = df.groupBy(*keys).agg(
        *alias_columns(first_values), count("*").alias("_rows")
    )
    return deduplicated_df.select(
        *df.columns, *([col("_rows").alias(count_as)] if count_as else [])
    )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], spread_by: str, sample_from: DataFrame
) -> DataFrame:
    """Drop rows with unique keys (null-safe) in a single shuffle, keeping all rows with duplicate keys.

    Hot keys are detected in `sample_from`, a cheaper DataFrame with the same key distribution. Their rows
    are kept regardless of count and salted by `spread_by`, so no single task has to process them all.
    """
    is_hot = xxhash64(*keys).isin(*find_hot_keys(sample_from, keys))
    key_window = Window.partitionBy(*keys, when(is_hot, F.hash(spread_by)))
    return (
        df.withColumn("_stays", is_hot | (count("*").over(key_window) > 1))
        .filter("_stays")
        .drop("_stays")
    )
