import random

import numpy as np

from tallyworks.llm.components import find_component_roots, build_spanning_edges
from tests.helpers import session_settings, values
from tests.llm.corpus import reference_connected_components


def make_edge_case_graph() -> list[tuple[int, int]]:
    """Build an edge list with a long shuffled path, a star, random edges, duplicate edges and a self-loop."""
    rng = random.Random(0)
    path = rng.sample(range(-30, 30), 60)
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(80)
    ]
    return [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        *random_edges,
        *random_edges,
        (5000, 5000),
    ]


def test_components_match_reference_when_edges_span_partitions(spark):
    edges = make_edge_case_graph()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    del expected[5000]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots_df = find_component_roots(
            spark.createDataFrame(edges, "node bigint, other bigint")
        )
    assert dict(values(roots_df, "node", "root")) == expected


def test_spanning_edges_point_directly_to_smallest_node_in_component():
    edges = make_edge_case_graph()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(zip(*build_spanning_edges(*np.array(edges).T)))
    assert actual == {node: root for node, root in expected.items() if node != root}
