import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm.block_max import BlockMaxIndex
from tallyworks.llm.jobs import toxicity_scores
from tallyworks.llm.tables import LABELS
from tallyworks.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from tallyworks.sources.readers import read_table
from tests.helpers import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Insults that are made up for the test.
INSULTS = ["blorg", "snurf", "grizzle", "wumpus"]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40 + seed % 30)}, {' '.join(random.Random(seed).choices(INSULTS, k=3))}!"


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            generate_toxic_text(seed)
            if seed % 5 == 0
            else generate_text(seed, 40 + seed % 30)
        )
        for seed in range(300)
    ]
    labels = [{"doc_id": seed, "toxic": int(seed % 5 == 0)} for seed in range(300)]
    edge_case_labels = [
        {"doc_id": 300, "toxic": 0},
        {"doc_id": 301},
        {"toxic": 1},
        {"doc_id": 302, "toxic": 7},
        labels[0],
    ]
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    labels = make_dataframe(spark, LABELS, [*labels, *edge_case_labels])
    return (
        texts,
        with_conflicting_columns(docs_df).withColumn("toxic", lit(1)),
        labels.withColumn("text", lit("")),
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples[1:])


def assessed(spark, model, texts: list) -> list:
    rows = (
        documents(spark, texts)
        .select("doc_id", score_toxicity(model, "text").alias("found"))
        .collect()
    )
    return [row.found for row in sorted(rows)]


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_index_matches_full_scan(block_size):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.1)
    sparse = [(np.flatnonzero(row), row[row > 0].astype(float)) for row in dense]
    index = BlockMaxIndex(sparse[:600], 30, block_size)
    for dense_query, sparse_query in zip(dense[550:], sparse[550:]):
        dot_products = dense[:600] @ dense_query
        expected_ids = [
            row_id
            for row_id in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row_id]
        ]
        actual_ids, scores = index.nearest(sparse_query, 7)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids,
            dot_products[expected_ids].tolist(),
        )


def test_flags_insults_at_any_position_but_not_clean_texts(spark, model):
    text_with_toxic_suffix = generate_text(1, 30_000) + " BLORG, snurf. " * 400
    results = assessed(
        spark,
        model,
        [
            generate_toxic_text(1001),
            text_with_toxic_suffix,
            generate_text(1002, 60),
            generate_text(1003, 50_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert [result.score >= TOXICITY_THRESHOLD for result in results] == [
        True,
        True,
    ] + [False] * (2 + len(EDGE_CASE_TEXTS))
    assert results[1].words == ["blorg", "snurf"]
    assert results[4].neighbours == [] and 0 < results[4].score == min(
        result.score for result in results
    )


def test_neighbours_are_nearest_examples_by_tf_idf_cosine(spark, examples, model):
    texts = examples[0]
    query = generate_toxic_text(2001)

    def count_terms(text: str) -> np.ndarray:
        words = text.replace(",", "").replace("!", "").split()
        return np.array(
            [sum(word not in INSULTS for word in words), *map(words.count, INSULTS)]
        )

    term_counts = np.array([count_terms(text) for text in [*texts, query]])
    num_edge_cases_with_words = sum(
        any(map(str.isalnum, text or "")) for text in EDGE_CASE_TEXTS
    )
    doc_frequencies = (term_counts[:-1] > 0).sum(axis=0) + [
        num_edge_cases_with_words,
        0,
        0,
        0,
        0,
    ]
    idf = 1 + np.log((1 + len(texts) + len(EDGE_CASE_TEXTS)) / (1 + doc_frequencies))
    vectors = (term_counts > 0) * (1 + np.log(np.maximum(term_counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors[:-1] @ vectors[-1]

    neighbours = assessed(spark, model, [query])[0].neighbours
    assert [neighbour.similarity for neighbour in neighbours] == pytest.approx(
        [cosines[neighbour.doc_id] for neighbour in neighbours]
    )
    assert [neighbour.similarity for neighbour in neighbours] == pytest.approx(
        np.unique(np.sort(cosines)[-10:])[::-1]
    )


@pytest.mark.parametrize("bound", [{"max_examples": 150}, {"max_postings": 100}])
def test_training_sample_respects_size_limits(examples, bound):
    assert (
        0
        < train_toxicity_model(*examples[1:], **bound).label_counts.sum()
        <= bound.get("max_examples", 200)
    )


def test_scores_are_zero_without_toxic_training_examples(spark, examples):
    non_toxic_model = train_toxicity_model(examples[1], examples[2].filter("toxic = 0"))
    assert [
        result.score
        for result in assessed(spark, non_toxic_model, [generate_toxic_text(1), None])
    ] == [0, 0]


def test_held_out_predictions_meet_recall_precision_and_calibration_targets(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scores_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, LABELS), "doc_id")
    )
    score, predicted, toxic = np.array(
        scores_df.select("score", "predicted", "toxic").collect()
    ).T
    assert (
        predicted @ toxic / toxic.sum() > 0.8
        and predicted @ toxic / predicted.sum() > 0.95
    )
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)
