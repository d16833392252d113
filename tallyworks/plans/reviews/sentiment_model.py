"""A naive Bayes sentiment classifier over n-grams of up to three tokens, cross-fitted in a single pass.

Reviews are assigned to folds by a hash of their id and scored by a model trained on the other folds,
which prevents label leakage. A naive Bayes model consists only of counts, so each fold's model is
the sum of the other folds' counts and one aggregation trains them all. The model is stored as a
table with one row per fold and 64-bit n-gram hash, so it can scale to any vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    explode_outer,
    greatest,
    inline_outer,
    lit,
    log,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    upper,
    when,
    xxhash64,
)

from tallyworks.functions.columns import count_labels, alias_columns, sums
from tallyworks.functions.numeric import or_zero
from tallyworks.operators.lookup import join_dimension
from tallyworks.plans.reviews.tagging import SENTIMENTS
from tallyworks.sources.workspace import stage

NUM_FOLDS = 5
MAX_NGRAM_LENGTH = 3
SMOOTHING = 1.0

# Matches words and sentence-ending punctuation.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[.!?]"


def _extract_hashed_ngrams(reviews: DataFrame) -> DataFrame:
    """Explode each review's full text into one row per hashed n-gram (`phrase`).

    A review with no tokens yields a single row with a null `phrase`.
    """
    # Uppercasing first also case-folds letters that have no single-character uppercase form.
    tokens = regexp_extract_all(lower(upper("review_text")), lit(_TOKEN_PATTERN), 0)
    token_cols = [f"word_{offset}" for offset in range(MAX_NGRAM_LENGTH)]
    shifted_tokens = {
        name: F.slice("tokens", offset + 1, array_size("tokens"))
        for offset, name in enumerate(token_cols)
    }
    ngram_hashes = [
        xxhash64(lit(n), *token_cols[:n]) for n in range(1, len(token_cols) + 1)
    ]
    review_cols = ["review_id", "sentiment_label", "fold"]
    return (
        reviews.select(*review_cols, tokens.alias("tokens"))
        .select(*review_cols, inline_outer(arrays_zip(*alias_columns(shifted_tokens))))
        .select(
            *review_cols,
            explode_outer(
                when(col(token_cols[0]).isNotNull(), array(*ngram_hashes))
            ).alias("phrase"),
        )
    )


def _label_counts() -> list[Column]:
    return alias_columns(
        count_labels(
            "sentiment_label", {sentiment: sentiment for sentiment in SENTIMENTS}
        )
    )


def _compute_out_of_fold_counts(fold_counts: DataFrame, *keys: str) -> DataFrame:
    """For each fold, sum the counts from all other folds."""
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    return (
        fold_counts.withColumn("fold", explode(other_folds))
        .groupBy("fold", *keys)
        .agg(*sums(*SENTIMENTS))
    )


def _compute_smoothed_ngram_counts(labelled_reviews: DataFrame) -> DataFrame:
    """Compute Laplace-smoothed out-of-fold sentiment counts for each fold and n-gram in its training vocabulary."""
    ngram_counts = _compute_out_of_fold_counts(
        _extract_hashed_ngrams(labelled_reviews)
        .filter(col("phrase").isNotNull())
        .groupBy("fold", "phrase")
        .agg(*_label_counts()),
        "phrase",
    )
    return ngram_counts.withColumns(
        {sentiment: col(sentiment) + SMOOTHING for sentiment in SENTIMENTS}
    )


def predict_out_of_fold(reviews: DataFrame) -> DataFrame:
    """Return each review's `predicted` sentiment and a `confidence` from 0 to 1, which tends to be overestimated."""
    reviews_with_fold = reviews.withColumn(
        "fold", pmod(F.hash("review_id"), lit(NUM_FOLDS))
    )
    labelled_reviews = reviews_with_fold.filter(
        col("sentiment_label").isin(*SENTIMENTS)
    )
    ngram_counts = stage(_compute_smoothed_ngram_counts(labelled_reviews))
    # Totals and priors have one row per fold, so both are safe to broadcast.
    log_totals = ngram_counts.groupBy("fold").agg(
        *(log(F.sum(name)).alias(f"{name}_total") for name in SENTIMENTS)
    )
    log_priors = _compute_out_of_fold_counts(
        labelled_reviews.groupBy("fold").agg(*_label_counts())
    ).select(
        "fold",
        *(log1p(sentiment).alias(f"{sentiment}_prior") for sentiment in SENTIMENTS),
    )
    score_components = (
        join_dimension(
            _extract_hashed_ngrams(reviews_with_fold),
            ngram_counts,
            ["fold", "phrase"],
            spread_by="review_id",
        )
        .groupBy("review_id", "sentiment_label", "fold")
        .agg(
            count(SENTIMENTS[0]).alias("known_phrases"),
            *(F.sum(log(name)).alias(name) for name in SENTIMENTS),
        )
        .join(broadcast(log_totals), "fold", "left")
        .join(broadcast(log_priors), "fold", "left")
    )

    log_likelihoods = {
        name: or_zero(col(name) - col("known_phrases") * col(f"{name}_total"))
        for name in SENTIMENTS
    }
    # Each token is counted once per n-gram length; dividing by the number of lengths reduces overconfidence.
    scores = {
        name: log_likelihoods[name] / MAX_NGRAM_LENGTH + or_zero(f"{name}_prior")
        for name in SENTIMENTS
    }
    scored_reviews = score_components.withColumns(scores)
    max_score = greatest(*SENTIMENTS)
    predicted = coalesce(
        *(
            when(col(sentiment) == max_score, sentiment)
            for sentiment in reversed(SENTIMENTS)
        )
    )
    confidence = 1 / sum(exp(col(sentiment) - max_score) for sentiment in SENTIMENTS)
    return scored_reviews.select(
        "review_id",
        "sentiment_label",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )
