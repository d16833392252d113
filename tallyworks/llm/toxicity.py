"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Texts are represented as TF-IDF vectors. A few abusive words determine the label but barely affect cosine
similarity over the full vocabulary, so a word gets its own dimension only if a G-test finds it much more
often in toxic examples. All other words share one dimension, so similarity reflects the density of the
indicative words. Neighbour search is exact, and the similarity-weighted vote is calibrated to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, pmod, try_divide, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tallyworks.functions.columns import ColumnOrName, sums
from tallyworks.llm.batches import (
    Words,
    iter_chunks,
    build_list_array,
    map_texts,
    lengths_to_offsets,
)
from tallyworks.llm.block_max import BlockMaxIndex, SparseVector
from tallyworks.llm.workers import ship_library
from tallyworks.sources.workspace import stage

TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 10
MAX_EXAMPLES = 200_000
MAX_POSTINGS = 3_000_000
# G-test critical value: a word that is independent of the label reaches it with probability 0.0001.
MIN_ASSOCIATION = 15.1
# With enough examples even a weak association is significant, so also require a minimum odds ratio.
MIN_ODDS_RATIO = 4
# Weight of a non-toxic pseudo-vote, so that a few distant examples cannot flag a text as toxic.
DOUBT = 0.5
CALIBRATION_EXAMPLES = 10_000

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic_share": pa.float64()}
)
_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "words": pa.list_(pa.string()),
        "neighbours": pa.list_(_EVIDENCE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples. Identical vectors share one entry, whose smallest id is stored in `doc_ids`."""

    words: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    label_counts: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, -np.inf)

    def poll(
        self, vector: SparseVector, without: tuple[int, int] | None = None
    ) -> tuple[float, list[tuple]]:
        """Return the weighted toxic vote share and the neighbours used. `without` is an (entry, label) to exclude.

        If an entry has more examples than there are votes remaining, they share those votes equally.
        """
        entries, similarities = self.index.nearest(
            vector, self.neighbours + bool(without)
        )
        counts = self.label_counts[entries]
        if without:
            counts[entries == without[0], without[1]] -= 1
        entry_sizes = counts.sum(axis=1)
        votes = np.diff(np.minimum(lengths_to_offsets(entry_sizes), self.neighbours))
        toxic_shares = counts[:, 1] / np.maximum(entry_sizes, 1)
        weights = votes * similarities**2
        has_votes = votes > 0
        neighbours = zip(
            *(
                values[has_votes].tolist()
                for values in (self.doc_ids[entries], similarities, toxic_shares)
            )
        )
        return weights @ toxic_shares / (weights.sum() + DOUBT), list(neighbours)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    min_association: float = MIN_ASSOCIATION,
) -> ToxicityModel:
    """Train a model on the `text` of `docs` that have a `toxic` label of 0 or 1 in `labels`, joined on `doc_id`.

    The model is broadcast to every executor, so it uses a uniform sample of at most `max_examples` rows,
    halved until the indicative words' postings fit in `max_postings`. Document frequencies are computed
    over all of `docs`. Null ids, other label values and labels without a document are ignored; an id with
    conflicting labels counts as toxic. If there are no toxic examples, every score is 0.
    """
    ship_library(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    labelled = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample_fraction = min(max_examples / max(labelled.count(), 1), 1)
    while True:
        sample = stage(
            labelled.where(pmod(xxhash64("doc_id"), 2**40) < sample_fraction * 2**40)
        )
        examples = docs.join(broadcast(sample), "doc_id")
        # Sampling variance or duplicate ids can push the sample over the limit.
        if (sample_size := sample.count()) > max_examples or (
            sample_size := examples.count()
        ) > max_examples:
            sample_fraction *= 0.99 * max_examples / sample_size
            continue
        indicative_words = _select_indicative_words(examples, min_association)
        if (indicative_words.agg(F.sum("docs")).first()[0] or 0) <= max_postings:
            break
        sample_fraction /= 2

    vocab = indicative_words.select("word").toArrow()["word"].combine_chunks().sort()
    term_counts = map_texts(
        partial(_term_counts, vocab),
        "text",
        "array<struct<term: bigint, count: bigint>>",
    )
    table = examples.select(
        "doc_id", "toxic", xxhash64("text").alias("order"), term_counts.alias("counts")
    ).toArrow()
    return _index_examples(
        table.sort_by("order"), vocab, _inverse_frequencies(docs, vocab), neighbours
    )


def score_toxicity(model: ToxicityModel, text: ColumnOrName) -> Column:
    """Return a struct of the whole text's toxicity probability (`score`), indicative `words` and `neighbours`.

    A text that is null or has no words has no neighbours and gets the lowest score. Similarity ties are
    broken deterministically by the examples' vectors. The result is independent of other rows and columns.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        lambda texts: _score_batch(model_bc.value, texts),
        text,
        from_arrow_type(_RESULT_TYPE).simpleString(),
    )


def _select_indicative_words(examples: DataFrame, min_association: float) -> DataFrame:
    """Select each `word` strongly and significantly associated with toxicity, with its document frequency `docs`."""
    partial_counts = examples.select("toxic", "text").mapInArrow(
        _count_words, "word string, docs bigint, toxic bigint"
    )
    word_counts = stage(partial_counts.groupBy("word").agg(*sums("docs", "toxic")))
    doc_count = col("docs")
    toxic_count = col("toxic")
    # The expected rate is the toxic rate pooled over all words, which accounts for document length.
    expected_rate = (
        word_counts.agg(try_divide(F.sum(toxic_count), F.sum(doc_count))).first()[0]
        or 0.0
    )

    def deviance(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, doc_count * rate))
        ).otherwise(0)

    g_statistic = deviance(toxic_count, expected_rate) + deviance(
        doc_count - toxic_count, 1 - expected_rate
    )
    has_high_odds_ratio = (
        toxic_count * (1 - expected_rate)
        > MIN_ODDS_RATIO * (doc_count - toxic_count) * expected_rate
    )
    return word_counts.where(has_high_odds_ratio & (g_statistic >= min_association))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                words = Words.between_spaces(texts).terms(_NON_WORD_PATTERN)
                doc_counts = np.bincount(words.tally()[1])
                yield pa.record_batch(
                    {
                        "word": words.distinct,
                        "docs": doc_counts,
                        "toxic": doc_counts * label,
                    }
                )


def _term_counts(telling: pa.Array, texts: pa.Array) -> pa.ListArray:
    """Count the terms in each text. Words outside the indicative vocabulary `telling` all map to term 0."""
    words = Words.between_spaces(texts).terms(_NON_WORD_PATTERN)
    terms = pc.index_in(words.distinct, telling).fill_null(-1).to_numpy() + 1
    row_indices, *fields = replace(words, codes=terms[words.codes]).tally()
    return build_list_array(
        np.bincount(row_indices, minlength=len(texts)),
        pa.StructArray.from_arrays(fields, ["term", "count"]),
    )


def _inverse_frequencies(docs: DataFrame, telling: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency (IDF) of every term."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in iter_chunks(batch["text"])
        ):
            terms, doc_counts = np.unique(
                _term_counts(telling, texts).values.field("term"), return_counts=True
            )
            yield pa.record_batch({"term": terms, "docs": doc_counts})

    counts_df = (
        docs.select("text")
        .mapInArrow(count_docs, "term bigint, docs bigint")
        .groupBy("term")
        .agg(*sums("docs"))
    )
    table = counts_df.toArrow()
    doc_frequencies = np.zeros(len(telling) + 1)
    doc_frequencies[table["term"].to_numpy()] = table["docs"].to_numpy()
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _build_tfidf_vectors(
    term_counts: pa.ListArray, idf: np.ndarray
) -> tuple[list[SparseVector], np.ndarray]:
    """Return the distinct L2-normalized TF-IDF vectors and the index of each text's vector."""
    terms, counts = (column.to_numpy() for column in term_counts.flatten().flatten())
    lengths = term_counts.value_lengths().to_numpy()
    weights = (1 + np.log(counts)) * idf[terms]
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]

    distinct: dict[bytes, tuple[int, SparseVector]] = {}
    vector_ids = np.empty(len(lengths), np.int64)
    for row_idx, (start, end) in enumerate(
        pairwise(lengths_to_offsets(lengths).tolist())
    ):
        vector = terms[start:end], weights[start:end]
        vector_ids[row_idx] = distinct.setdefault(
            vector[0].tobytes() + vector[1].tobytes(), (len(distinct), vector)
        )[0]
    return [vector for _, vector in distinct.values()], vector_ids


def _similarity_sort_key(vector: SparseVector) -> tuple:
    terms, weights = vector
    top_term = terms[np.argmax(weights * (terms > 0))] if len(terms) else -1
    return top_term, weights.tolist(), terms.tolist()


def _index_examples(
    examples: pa.Table, vocab: pa.Array, idf: np.ndarray, neighbours: int
) -> ToxicityModel:
    vectors, vector_ids = _build_tfidf_vectors(examples["counts"].combine_chunks(), idf)
    order = sorted(range(len(vectors)), key=lambda i: _similarity_sort_key(vectors[i]))
    vectors, entries, labels = (
        [vectors[i] for i in order],
        np.argsort(order)[vector_ids],
        examples["toxic"].to_numpy(),
    )

    label_counts = np.zeros((len(vectors), 2), np.int64)
    doc_ids = np.full(len(vectors), np.iinfo(np.int64).max)
    np.add.at(label_counts, (entries, labels), 1)
    np.minimum.at(doc_ids, entries, examples["doc_id"].to_numpy())
    model = ToxicityModel(
        vocab, idf, BlockMaxIndex(vectors, len(idf)), doc_ids, label_counts, neighbours
    )
    if not labels.any():
        return model

    # Calibrate on leave-one-out scores, so each example is scored as an unlabelled text would be.
    pairs, counts = np.unique(
        np.column_stack([entries, labels])[:CALIBRATION_EXAMPLES],
        axis=0,
        return_counts=True,
    )
    raw_scores = np.array(
        [
            model.poll(vectors[entry], without=(entry, label))[0]
            for entry, label in pairs
        ]
    )
    return replace(model, calibration=_fit_logistic(raw_scores, pairs[:, 1], counts))


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    raw_scores: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Platt scaling. Smoothed targets keep them finite on perfectly separable data."""
    num_toxic = sample_weights @ labels
    num_clean = sample_weights @ (1 - labels)
    targets = np.where(labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    design = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    coefficients = np.zeros(2)
    # The curvature of the logistic loss is bounded by 1/4, so these steps converge from any starting point.
    step = (
        np.linalg.pinv(design.T * sample_weights @ design / 4)
        @ design.T
        * sample_weights
    )
    for _ in range(5000):
        coefficients += step @ (targets - _sigmoid(design @ coefficients))
    return max(float(coefficients[0]), 0.0), float(coefficients[1])


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    (vectors, vector_ids), (slope, intercept) = (
        _build_tfidf_vectors(_term_counts(model.words, texts), model.idf),
        model.calibration,
    )
    vocab = model.words.to_numpy(zero_copy_only=False)
    results = []
    for terms, weights in vectors:
        raw_score, neighbours = model.poll((terms, weights))
        results.append(
            (
                _sigmoid(slope * raw_score + intercept),
                vocab[terms[terms > 0] - 1].tolist(),
                neighbours,
            )
        )
    return pa.array(results, _RESULT_TYPE).take(vector_ids)
