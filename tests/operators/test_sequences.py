"""Test sequence operators against window-function and brute-force references."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct

from tallyworks.operators.sequences import with_next_event, with_recent_trigger
from tests.helpers import max_partition_rows, session_settings, values


@pytest.fixture(scope="module")
def events(spark):
    """Return events clustered around hour boundaries, with tied timestamps and long gaps."""
    rng = random.Random(7)
    offsets = [-300, -299, -1, -0.000001, 0, 0, 1, 299, 300, 1800]
    rows = [
        (
            rng.choice(["hot", "hot", "a", "b", "c", None]),
            datetime(2023, 12, 31, 22)
            + timedelta(
                hours=rng.choice([0, 1, 2, 3, 900]), seconds=rng.choice(offsets)
            ),
            event_id,
            rng.choice([True, False, False, False, False, None]),
        )
        for event_id in rng.sample(range(250), 250)
    ]
    return spark.createDataFrame(
        rows, "who string, at timestamp_ntz, id int, alarm boolean"
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("rows", [0, 1, 20, 250])
def test_next_event_matches_lead_across_slices(events, rows):
    subset_df = events.filter(col("id") < rows)
    expected_df = subset_df.withColumn(
        "next", lead(struct("id")).over(Window.partitionBy("who").orderBy("at", "id"))
    )
    assert values(
        with_next_event(subset_df, "who", "at", "id", ["id"]), "id", "next"
    ) == values(expected_df, "id", "next")


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_with_tied_timestamps_is_distributed_across_partitions(spark):
    burst_df = spark.range(4000).withColumns(
        {"who": lit("bot"), "at": lit("2024-01-01").cast("timestamp_ntz")}
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_rows(with_next_event(burst_df, "who", "at", "id", ["id"]))
            < 2000
        )
        assert (
            max_partition_rows(
                with_recent_trigger(
                    burst_df, ["who"], "at", "id", col("id") > 9, 300, "recent"
                )
            )
            < 2000
        )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("within_seconds", [1, 300, 7200])
def test_recent_trigger_matches_brute_force(events, within_seconds):
    rows = events.collect()
    lookback = timedelta(seconds=within_seconds)

    def has_recent_alarm(row) -> bool:
        alarms = (
            other for other in rows if other.alarm and row.who and other.who == row.who
        )
        return any(
            (alarm.at, alarm.id) < (row.at, row.id) and row.at - alarm.at < lookback
            for alarm in alarms
        )

    flagged_df = with_recent_trigger(
        events, ["who"], "at", "id", col("alarm"), within_seconds, "recent"
    )
    assert values(flagged_df, "id", "recent") == sorted(
        (row.id, has_recent_alarm(row)) for row in rows
    )


@pytest.mark.usefixtures("as_if_huge")
def test_trigger_subset_flags_match_separate_passes(events):
    is_alarm = col("alarm")
    is_even = F.hash("id") % 2 == 0
    combined_df = with_recent_trigger(
        events, ["who"], "at", "id", is_alarm, 300, "any", among={"even": is_even}
    )
    for name, trigger in {"any": is_alarm, "even": is_alarm & is_even}.items():
        separate_df = with_recent_trigger(
            events, ["who"], "at", "id", trigger, 300, name
        )
        assert values(combined_df, "id", name) == values(separate_df, "id", name)
