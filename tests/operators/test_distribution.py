"""Test exact percentiles and ranks against NumPy and brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit

from tallyworks.operators.distribution import (
    describe,
    partition_by_range,
    with_overall_rank,
)
from tests.helpers import max_partition_rows, values

QUANTILES = {"lowest": 0, "p10": 0.1, "median": 0.5, "p95": 0.95, "highest": 1}


@pytest.fixture(params=["one slice", "many slices"])
def at_either_size(request):
    if request.param == "many slices":
        request.getfixturevalue("as_if_huge")


@pytest.mark.usefixtures("as_if_huge")
def test_partition_by_range_balances_single_group_with_narrow_range(spark):
    df = spark.range(8000).select(
        lit("all").alias("kind"), (1e9 + col("id") / 1000).alias("x")
    )
    partitioned_df = partition_by_range(df, ["kind", "x"])
    assert max_partition_rows(partitioned_df) < 2000
    assert [
        slice_id for _, slice_id in values(partitioned_df, "x", "_slice")
    ] == values(partitioned_df, "_slice")


@pytest.mark.usefixtures("at_either_size")
def test_describe_matches_numpy(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 12) for _ in range(500)],
        "narrow": [1e9 + rng.random() for _ in range(200)],
        "ties": [
            rng.choice([-2.5, -0.0, 0.0, 1.0, 1.0, 1.0, 80.0]) for _ in range(301)
        ],
        None: [3.0, 4.0],
    }
    rows = [
        (group, value)
        for group, numbers in groups.items()
        for value in [*numbers, None]
    ]
    df = spark.createDataFrame(rows, "kind string, x double")
    stats = describe(df, ["kind"], "x", QUANTILES, {"all_rows": count("*")}).collect()

    assert len(stats) == len(groups)
    for row in stats:
        numbers = groups[row.kind]
        assert (row["count"], row.all_rows) == (len(numbers), len(numbers) + 1)
        assert (row["min"], row["max"]) == (min(numbers), max(numbers))
        assert (row["mean"], row.stddev) == pytest.approx(
            (np.mean(numbers), np.std(numbers, ddof=1))
        )
        expected = np.quantile(numbers, list(QUANTILES.values()))
        assert [row[name] for name in QUANTILES] == pytest.approx(expected, rel=1e-12)


@pytest.mark.usefixtures("at_either_size")
def test_describe_handles_single_value_and_all_null_groups(spark):
    df = spark.createDataFrame([("one", 7), ("none", None)], "kind string, x int")
    stats_df = describe(df, ["kind"], "x", {"median": 0.5}).select(
        "kind", "count", "mean", "stddev", "median"
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        ("none", 0, None, None, None),
        ("one", 1, 7.0, None, 7.0),
    ]


@pytest.mark.usefixtures("at_either_size")
def test_overall_rank_matches_brute_force(spark):
    rng = random.Random(6)
    scores = [
        rng.choice([-100.0, None, round(rng.gauss(0, 50), 1)]) for _ in range(400)
    ]
    df = spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    ranked_rows = (
        with_overall_rank(df, "score", "place", row_id="id").orderBy("id").collect()
    )
    non_null_scores = [score for score in scores if score is not None]
    expected = [
        None if score is None else 1 + sum(other > score for other in non_null_scores)
        for score in scores
    ]
    assert [row.place for row in ranked_rows] == expected
