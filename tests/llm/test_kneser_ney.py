import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from tallyworks.llm import mapped_arrays
from tallyworks.llm.jobs import language_model_scores
from tallyworks.llm.ngrams import kneser_ney
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.sources.readers import read_table
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

START, END = "start", "end"


def tokens_of(text: str | None) -> tuple:
    return (START, *(text or "").encode().lower().split(), END)


class ReferenceKneserNey:
    """Reference implementation of modified Kneser-Ney smoothing, with n-grams stored as tuples of words."""

    def __init__(self, texts: list[str | None], order: int):
        self.order, self.counts = order, Counter()
        for tokens in map(tokens_of, texts):
            self.counts.update(
                tokens[i : i + n]
                for n in range(1, order + 1)
                for i in range(len(tokens) - n + 1)
            )
        del self.counts[(START,)]
        continuation_counts = Counter(ngram[1:] for ngram in self.counts)
        self.followers = defaultdict(dict)
        count_of_counts = defaultdict(Counter)
        for ngram, count in self.counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            count_of_counts[len(ngram)][adjusted_count] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in count_of_counts.items()
        }
        self.masses = {
            context: (
                sum(counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)] for c in counts.values()
                ),
            )
            for context, counts in self.followers.items()
        }
        self.vocabulary = len(self.followers[()])
        self.tokens = sum(self.counts[(token,)] for token in self.followers[()])

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        y, discounts = n[1] / (n[1] + 2 * n[2]), [0.0]
        for k in (1, 2, 3):
            discount = k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0
            discounts.append(discount if 0 < discount < k else discounts[-1] or 0.75)
        return discounts

    def probability(self, context: tuple, token) -> float:
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (self.vocabulary + 1)
        )
        if context not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = self.masses[context], self.followers[
            context
        ].get(token, 0)
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        counts = [self.counts[(token,)] for token in tokens[1:]]
        base_score = sum(
            math.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
            for count in counts
        )
        probs = (
            self.probability(tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(map(math.log10, probs)),
        )


def score_texts(spark, model, texts: list) -> list:
    docs_df = with_conflicting_columns(documents(spark, texts))
    return [
        result
        for _, result in sorted(
            docs_df.select("doc_id", kneser_ney.score(model, "text")).collect()
        )
    ]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_SHARD", 60_000)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 50, 80) for seed in range(60)),
        "ka lo " * 20_000,
    ]
    train_texts.append(
        " ".join("x" * length + suffix for length in range(50) for suffix in "ab\0")
    )
    queries = [
        *train_texts,
        generate_text(99, 300),
        generate_text(98, 30, "bb"),
        "KA Lo",
    ]
    model = kneser_ney.train(
        with_conflicting_columns(documents(spark, train_texts)), order
    )
    reference = ReferenceKneserNey(train_texts, order)
    assert model.shards > 1 and (model.tokens, model.vocabulary) == (
        reference.tokens,
        reference.vocabulary,
    )
    for text, actual in zip(queries, score_texts(spark, model, queries)):
        assert actual[:4] == pytest.approx(reference.scores(text), rel=1e-9)


def test_reloaded_model_first_word_probabilities_sum_to_one(spark, tmp_path):
    # With bigrams, P(w | start) is the probability of the text "w" divided by P(end | w).
    train_texts = ["a b", "a c a", "b", "c c b a", "a b"]
    kneser_ney.train(documents(spark, train_texts), order=2, folder=str(tmp_path))
    model = kneser_ney.KneserNeyModel.load(spark, str(tmp_path))
    reference = ReferenceKneserNey(train_texts, 2)
    words = ["a", "b", "c", "unseen"]
    empty_prob, *single_word_probs = (
        10**result.score for result in score_texts(spark, model, ["", *words])
    )
    first_word_probs = [
        prob / reference.probability((word.encode(),), END)
        for word, prob in zip(words, single_word_probs)
    ]
    assert empty_prob + sum(first_word_probs) == pytest.approx(1)


def test_tables_on_unmounted_storage_are_copied_to_executors(spark, monkeypatch):
    monkeypatch.setattr(mapped_arrays, "mounted_path", lambda uri: None)
    train_texts = [generate_text(seed, 30) for seed in range(5)]
    model = kneser_ney.train(documents(spark, train_texts))
    assert all(Path(SparkFiles.get(Path(uri).name)).is_dir() for uri in model.addresses)
    assert score_texts(spark, model, ["ka lo"])[0][:4] == pytest.approx(
        ReferenceKneserNey(train_texts, 3).scores("ka lo")
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = kneser_ney.train(documents(spark, []))
    assert score_texts(spark, model, ["a b", None]) == [
        (3, 0, 0.0, 0.0, 1.0),
        (1, 0, 0.0, 0.0, 1.0),
    ]


def test_job_fits_only_on_training_split(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(values(read_table(spark, data_dir, DOCUMENTS), "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        kneser_ney.NGRAM_ORDER,
    )
    rows = language_model_scores(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.tokens,
        )
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(texts[row.doc_id]))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_df = language_model_scores(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score
