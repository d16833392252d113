"""Classification and reporting jobs for product reviews."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.plans.reviews import classification, report, sentiment_model, tagging
from tallyworks.sources.language_model import (
    LanguageModel,
    ModelError,
    get_configured_model,
)
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import PRODUCT_REVIEWS
from tallyworks.sources.workspace import checkpoint, stage

log = logging.getLogger(__name__)


def review_reply_tagging(
    spark: SparkSession,
    data_dir: str,
    replies_path: str | None = None,
    max_unanswered: int = 0,
) -> DataFrame:
    """Tag each review with the sentiment and theme parsed from the classifier's free-form replies.

    Replies come from the reviews table unless `replies_path` points to the output of `review_llm_classification`.
    Reviews without a reply default to neutral, so `ValueError` is raised if that output has more than
    `max_unanswered` failed batches.
    """
    reviews = read_table(spark, data_dir, PRODUCT_REVIEWS)
    if not replies_path:
        return tagging.tag_from_replies(reviews, reviews)
    replies = spark.read.schema(classification.REPLIES_SCHEMA).parquet(replies_path)
    if (
        unanswered_count := replies.filter(col("classifier_reply").isNull()).count()
    ) > max_unanswered:
        raise ValueError(
            f"{unanswered_count} batches in {replies_path} are unanswered; classify them again"
        )
    return tagging.tag_from_replies(reviews, replies)


def review_sentiment_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replies_path: str | None = None,
    max_unanswered: int = 0,
) -> DataFrame:
    """Write and return the metrics for the weekly voice of the customer report."""
    tag_counts = checkpoint(
        report.count_reviews_by_tag(
            review_reply_tagging(spark, data_dir, replies_path, max_unanswered)
        )
    )
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return folder.write_table(
        "review_sentiment_report", report.build_review_report(tag_counts)
    )


def review_keyword_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review a theme from keywords in its product name, for runs without a classifier."""
    tagged_reviews = tagging.with_keyword_tags(
        read_table(spark, data_dir, PRODUCT_REVIEWS)
    )
    return tagged_reviews.select("review_id", "keyword", "theme", "sentiment")


def review_report_sample(
    spark: SparkSession, data_dir: str, count: int = 8, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of reviews to quote in the report."""
    return report.sample_quotes(
        read_table(spark, data_dir, PRODUCT_REVIEWS), count, seed
    )


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's sentiment with a model trained in Spark on the manual labels of other reviews."""
    return sentiment_model.predict_out_of_fold(
        read_table(spark, data_dir, PRODUCT_REVIEWS)
    )


def review_llm_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel | None = None,
    batch_size: int = 25,
    parallel_requests: int = 8,
) -> DataFrame:
    """Classify all reviews in batches with a language model, then write and return its raw replies.

    Every reply is retained in `review_reply_log`, so a rerun sends only new, changed or failed batches.
    `review_replies` holds the latest run's batches and is not overwritten if all of them failed.
    Failed batches are written to `review_unanswered_batches`. If no model is passed or set in the session
    config, replies are built from manual labels and keywords and written to `review_offline_replies`.
    """
    model = model or get_configured_model(spark)
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    reviews = read_table(spark, data_dir, PRODUCT_REVIEWS)
    if model is None:
        return folder.write_table(
            "review_offline_replies",
            classification.build_offline_replies(reviews, batch_size),
        )

    log_path = folder.path("review_reply_log")
    replies = stage(
        classification.classify_reviews(
            reviews, model, log_path, batch_size, parallel_requests
        )
    )
    reply_count, failure_count, sample_error = replies.agg(
        F.count("classifier_reply"), F.count("error"), F.max("error")
    ).first()
    folder.write_table(
        "review_unanswered_batches",
        replies.dropna(subset="error").drop("classifier_reply"),
    )
    if failure_count and not reply_count:
        raise ModelError(f"no batch was answered: {sample_error}")
    if failure_count:
        log.warning(
            "%d of %d batches were not answered, for example: %s",
            failure_count,
            reply_count + failure_count,
            sample_error,
        )
    return folder.write_table("review_replies", replies)
