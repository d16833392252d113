"""Event sequence operators that handle key skew, even when a hot key's events fall within one second.

A window partitioned by key would sort all of that key's events in one task. For both operators, `time`
and `tie_break` must be non-null and together define a strict order on each key's events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.columns import holds, alias_columns
from tallyworks.functions.dates import seconds, time_slot
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.sizing import find_hot_keys, get_split_count
from tallyworks.sources.workspace import checkpoint


def with_next_event(
    events: DataFrame, key: str, time: str, tie_break: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `next` struct with the `columns` of the key's next event, or null for its last event.

    A hot key's events are split into slices at randomly sampled boundary events, and `lead` is evaluated
    within each slice. The last event of a slice uses the boundary event that starts the next slice, which
    avoids a second shuffle.
    """
    event = struct(*columns)
    sliced_df = _split_hot_keys(events, key, struct(key, time, tie_break), event)
    # Spark's sort prefix is the first 8 bytes of the first column. Use a hash, as string IDs often share a prefix.
    slice_window = Window.partitionBy(xxhash64(key, "_slice"), key, "_slice").orderBy(
        time, tie_break
    )
    return sliced_df.select(
        *events.columns,
        coalesce(lead(event).over(slice_window), "_after_slice").alias("next"),
    )


def _split_hot_keys(
    events: DataFrame, key: str, sort_key: Column, event: Column
) -> DataFrame:
    """Assign each event a `_slice` and add `_after_slice`, the first `event` of the same key's next slice."""
    hot_keys = find_hot_keys(events, [key])
    sliced_df = events.withColumn("_slice", lit(0))
    if not hot_keys:
        return sliced_df.withColumn("_after_slice", lit(None))

    is_hot = xxhash64(key).isin(*hot_keys)
    hot_row_count = sum(hot_keys.values())
    slice_count = get_split_count(events, hot_row_count)
    max_boundaries = 2 * slice_count - 1
    sample = (
        events.filter(is_hot)
        .sample(min(slice_count / hot_row_count, 1.0), seed=1)
        .limit(max_boundaries)
    )
    boundary = struct(sort_key.alias("position"), event.alias("event"))
    # Checkpoint the sample so that retried tasks use the same boundaries.
    boundaries = checkpoint(sample.agg(sort_array(collect_list(boundary)))).scalar()

    # Binary search for the number of boundaries at or before each event. Non-hot keys stay in slice 0.
    sliced_df = sliced_df.withColumn("_position", when(is_hot, sort_key))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col("_slice") + 2**power
        reaches_boundary = (
            col("_position") >= get(boundaries, candidate_slice - 1)["position"]
        )
        sliced_df = sliced_df.withColumn(
            "_slice", when(reaches_boundary, candidate_slice).otherwise(col("_slice"))
        )
    next_boundary = get(boundaries, "_slice")
    is_same_key = next_boundary["position"][key].eqNullSafe(col(key))
    return sliced_df.withColumn(
        "_after_slice", when(is_same_key, next_boundary["event"])
    )


def with_recent_trigger(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: str,
    trigger: Column,
    within_seconds: int,
    name: str,
    among: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Flag events that occur less than `within_seconds` after a `trigger` event with the same non-null keys.

    Time is bucketed into slots of that length. Each event only needs the first trigger in its own slot and
    the last in the previous slot, so triggers are pre-aggregated instead of joined pairwise with events.

    Each entry of `among` adds another flag in the same pass, considering only triggers that match its condition.
    """
    flag_conditions = {name: lit(True), **(among or {})}
    sort_key = struct(time, tie_break)
    slot = time_slot(time, within_seconds)
    is_same_slot = col("_slots_later") == 0
    agg_exprs, flag_exprs = {}, {}
    for flag, condition in flag_conditions.items():
        first_col = f"_{flag}_first_in_slot"
        last_col = f"_{flag}_last_before_slot"
        agg_exprs[first_col] = F.min(when(condition & is_same_slot, sort_key))
        agg_exprs[last_col] = F.max(when(condition & ~is_same_slot, col(time)))
        flag_exprs[flag] = holds(
            (col(first_col) < sort_key)
            | (col(time) - col(last_col) < seconds(within_seconds))
        )
    triggers = (
        events.filter(trigger)
        .select("*", posexplode(array(slot, slot + 1)).alias("_slots_later", "_slot"))
        .groupBy("_slot", *keys)
        .agg(*alias_columns(agg_exprs))
    )
    joined_df = join_dimension(
        events.withColumn("_slot", slot),
        triggers,
        ["_slot", *keys],
        spread_by=tie_break,
    )
    return joined_df.select(*events.columns, *alias_columns(flag_exprs))
