"""Voice of the customer report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import or_zero, percent
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.reviews.tagging import SENTIMENTS


def count_reviews_by_tag(tagged_reviews: DataFrame) -> DataFrame:
    """Count reviews by product, sentiment and theme. These counts are the report's only input."""
    return tagged_reviews.groupBy("product", "sentiment", "theme").count()


def _sentiment_count(sentiment: str) -> Column:
    return or_zero(F.sum(when(col("sentiment") == sentiment, col("count"))))


def build_review_report(
    tag_counts: DataFrame, max_themes: int = 4, max_products: int = 5
) -> DataFrame:
    """Report sentiment shares, the top complaint themes and the products with the highest negative review rate.

    `tag_counts` is the output of `count_reviews_by_tag`.
    """
    share_structs = (
        struct(
            lit(sentiment).alias("label"),
            _sentiment_count(sentiment).alias("reviews"),
            percent(_sentiment_count(sentiment), F.sum("count")).alias("pct"),
        )
        for sentiment in SENTIMENTS
    )
    sentiment_shares = tag_counts.agg(array(*share_structs).alias("shares")).select(
        inline("shares")
    )

    negative_count = _sentiment_count("negative")
    top_complaints = (
        tag_counts.filter(col("sentiment") == "negative")
        .groupBy(col("theme").alias("label"))
        .agg(negative_count.alias("reviews"))
        .orderBy(desc("reviews"), "label")
        .limit(max_themes)
        .withColumn("pct", percent("reviews", tag_counts.agg(negative_count).scalar()))
    )
    at_risk_products = (
        tag_counts.filter(col("product").isNotNull())
        .groupBy(col("product").alias("label"))
        .agg(
            negative_count.alias("reviews"),
            percent(negative_count, F.sum("count")).alias("pct"),
        )
        .orderBy(desc("pct"), "label")
        .limit(max_products)
    )
    sections = {
        "sentiment": sentiment_shares,
        "complaint_theme": top_complaints,
        "product_risk": at_risk_products,
    }
    return union_by_name(
        *(
            df.select(lit(section).alias("section"), "*")
            for section, df in sections.items()
        )
    )


def sample_quotes(
    reviews: DataFrame, sample_size: int, seed: int, excerpt_length: int = 70
) -> DataFrame:
    """Return a uniform sample of review excerpts. Sampling by a hash of the id makes it independent of row order."""
    sampled_reviews = reviews.orderBy(
        xxhash64(lit(seed).cast("bigint"), "review_id"), "review_id"
    ).limit(sample_size)
    return sampled_reviews.select(
        "review_id",
        "product",
        substring("review_text", 1, excerpt_length).alias("excerpt"),
    )
