"""Test hierarchy flattening against a per-node ancestor traversal."""

import random

import pytest

from tallyworks.operators.hierarchy import flatten

_rng = random.Random(8)
HIERARCHY_CASES = {
    "deep chain beside a loop": {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        100: 101,
        101: 100,
        102: 101,
    },
    "only loops": {1: 1, 2: 3, 3: 4, 4: 2, 5: 2},
    "only roots": {1: None, 2: 99},
    "random": {node: _rng.choice([None, *range(-3, 200)]) for node in range(200)},
}


def trace_ancestors(parents: dict, node: int) -> tuple[str, list | None]:
    path = [node]
    while parents[path[0]] in parents:
        if parents[path[0]] in path:
            return "loop", None
        path.insert(0, parents[path[0]])
    return "top" if parents[path[0]] is None else "broken", path


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_flatten_matches_ancestor_traversal(spark, shape):
    parents = HIERARCHY_CASES[shape]
    nodes_df = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    actual = sorted(map(tuple, flatten(nodes_df, "id", "parent").collect()))
    assert actual == [
        (node, *trace_ancestors(parents, node)) for node in sorted(parents)
    ]
