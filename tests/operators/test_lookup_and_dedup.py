"""Test joins and deduplication on skewed data."""

import pytest
from pyspark.sql.functions import col, when, xxhash64

from tallyworks.operators.dedup import keep_first, find_duplicate_candidates
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.sizing import MIN_HOT_ROWS, KnownKeyCounts, find_hot_keys
from tests.helpers import (
    assert_same_rows,
    max_partition_rows,
    get_physical_plan,
    session_settings,
    values,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table split evenly between one hot key, null keys and distinct keys."""
    row_id = col("id")
    return spark.range(3000).withColumn(
        "key", when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    )


@pytest.fixture
def dimension(spark):
    return spark.range(2000).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("double")
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    salted_df = join_dimension(facts, dimension, ["key"], spread_by="id", how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), facts.join(dimension, "key", how).collect())


@pytest.mark.usefixtures("as_if_huge")
def test_hot_and_null_keys_are_distributed_across_partitions(spark, facts, dimension):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_rows(facts.join(dimension, "key", "left")) > 1000
        assert (
            max_partition_rows(
                join_dimension(facts, dimension, ["key"], spread_by="id")
            )
            < 600
        )


def test_small_dimension_is_broadcast_without_salting(facts, dimension):
    plan = get_physical_plan(join_dimension(facts, dimension, ["key"], spread_by="id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_sampling_detects_only_hot_keys(spark):
    keys_df = spark.range(600_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    hot_key_hash = keys_df.filter("key = -1").select(xxhash64("key")).first()[0]
    assert find_hot_keys(keys_df, ["key"]) == {
        hot_key_hash: pytest.approx(200_000, rel=0.1)
    }


def test_find_hot_keys_sums_known_key_counts(spark):
    counts_df = spark.createDataFrame(
        [(None, MIN_HOT_ROWS - 1), (None, 1), (7, MIN_HOT_ROWS - 1)],
        "key int, rows int",
    )
    hot_key_hash = counts_df.filter("key IS NULL").select(xxhash64("key")).first()[0]
    assert find_hot_keys(KnownKeyCounts(counts_df, "rows"), ["key"]) == {
        hot_key_hash: MIN_HOT_ROWS
    }
    assert find_hot_keys(KnownKeyCounts(counts_df.limit(0), "rows"), ["key"]) == {}


def test_rejects_join_types_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        join_dimension(facts, dimension, ["key"], spread_by="id", how="full")


def test_keep_first_treats_null_keys_as_equal_and_preserves_entire_row(spark):
    rows = [
        ("a", 2, "late"),
        ("a", 1, None),
        (None, 4, "second"),
        (None, 3, "first"),
        ("b", 5, "only"),
    ]
    deduped_df = keep_first(
        spark.createDataFrame(rows, "key string, line int, note string"),
        ["key"],
        ["line"],
        "copies",
    )
    assert values(deduped_df, *deduped_df.columns) == [
        (None, 3, "first", 2),
        ("a", 1, None, 2),
        ("b", 5, "only", 1),
    ]
    assert "partial_min_by" in get_physical_plan(deduped_df)


def test_find_duplicate_candidates_excludes_unique_keys(facts):
    assert set(
        values(
            find_duplicate_candidates(
                facts, ["key"], spread_by="id", sample_from=facts
            ),
            "key",
        )
    ) == {None, 7}


@pytest.mark.usefixtures("as_if_huge")
def test_find_duplicate_candidates_distributes_hot_keys_across_partitions(spark, facts):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidates_df = find_duplicate_candidates(
            facts, ["key"], spread_by="id", sample_from=facts
        )
        assert max_partition_rows(candidates_df) < 600
        assert values(candidates_df, "id") == values(
            facts.filter("key IS NULL OR key = 7"), "id"
        )
