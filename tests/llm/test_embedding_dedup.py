import math

import numpy as np

from tallyworks.llm.embedding_dedup import PivotIndexConfig, find_near_duplicate_vectors
from tallyworks.llm.tables import EMBEDDINGS
from tests.helpers import make_dataframe, values
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_embedding_dedup(spark, vectors: np.ndarray, **index_options) -> list[tuple]:
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    return values(
        find_near_duplicate_vectors(
            make_dataframe(spark, EMBEDDINGS, rows),
            index=PivotIndexConfig(**index_options),
        ),
        *COLUMNS
    )


def test_blocked_index_matches_brute_force_on_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(200, 32)))
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = make_vectors_at_cosine(np.repeat(base[:1], 150, axis=0), 0.99, rng)
    duplicates = np.repeat(base[:3], 20, axis=0)
    vectors = rng.permutation(
        np.vstack([base, cluster, duplicates, 5 * base[5:9], *chain])
    ).astype(np.float32)

    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in roots
    ]
    assert run_embedding_dedup(spark, vectors, block_rows=48) == expected


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:500], 0.9001, rng),
            make_vectors_at_cosine(base[500:1000], 0.8999, rng),
        ]
    )
    n_links = np.array([row[1] for row in run_embedding_dedup(spark, vectors)])
    assert n_links[:500].mean() >= 0.95
    assert not n_links[500:3000].any()


def test_edge_case_vectors_are_handled_as_documented(spark):
    isolated_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 0],
    ]
    parallel_scales = [(20, 3e38), (21, 1e-44), (22, 1), (22, 1), (None, 2)]
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(isolated_vectors)
    ]
    rows += [
        {"vec_id": vec_id, "embedding": [scale, scale]}
        for vec_id, scale in parallel_scales
    ]
    actual = values(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_dataframe(spark, EMBEDDINGS, rows))
        ),
        *COLUMNS
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(isolated_vectors))]
    assert actual == [
        (None, 4, 20, False),
        *singletons,
        *((vec_id, 4, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)),
    ]
