"""Test frequent item triples against brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyworks.operators.baskets import top_triples


def spark_top_triples(
    spark, baskets: list[list[int]], top_n: int, **options
) -> list[tuple]:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    items = spark.range(1 + max(map(max, baskets))).selectExpr(
        "id AS item_id", "id AS item"
    )
    top_df = top_triples(
        spark.createDataFrame(rows, "basket bigint, item_id bigint"),
        items,
        top_n,
        **options,
    )
    return [tuple(row) for row in top_df.orderBy("place").drop("place").collect()]


def reference_top_triples(baskets: list[list[int]], top_n: int) -> list[tuple]:
    counts = Counter(
        triple for items in baskets for triple in combinations(sorted(set(items)), 3)
    )
    return [
        (*triple, counts[triple])
        for triple in sorted(counts, key=lambda key: (-counts[key], key))[:top_n]
    ]


@pytest.mark.parametrize(
    ("small_baskets", "large_baskets", "items"),
    [
        pytest.param(200, 0, 12, id="no large basket"),
        pytest.param(400, 2, 10, id="large baskets only tip the order"),
        pytest.param(15, 3, 60, id="winners from both kinds"),
        pytest.param(0, 25, 30, id="only large baskets"),
        pytest.param(30, 150, 45, id="bitmaps of several words"),
    ],
)
def test_top_triples_match_brute_force(spark, small_baskets, large_baskets, items):
    rng = random.Random(items)
    sizes = [rng.randint(1, 6) for _ in range(small_baskets)] + [
        rng.randint(7, 70) for _ in range(large_baskets)
    ]
    baskets = [rng.choices(range(items), k=size) for size in sizes]
    assert spark_top_triples(
        spark, baskets, 10, ordinary_size=6
    ) == reference_top_triples(baskets, 10)


def test_counts_are_exact_for_very_large_basket(spark):
    baskets = [list(range(20_000)), [19_000, 19_500, 19_999], [5, 6, 30_000]]
    expected = [(19_000, 19_500, 19_999, 2), (0, 1, 2, 1), (0, 1, 3, 1), (0, 1, 4, 1)]
    assert spark_top_triples(spark, baskets, 4) == expected
