"""Tag reviews with a sentiment and theme using classifier replies or keyword matching."""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    split,
    struct,
)

from tallyworks.functions.columns import decode
from tallyworks.functions.text import first_keyword

SENTIMENTS = ("positive", "negative", "neutral")
THEMES = (
    "product_quality",
    "delivery",
    "packaging",
    "pricing",
    "customer_support",
    "effectiveness",
    "other",
)
DEFAULT_TAGS = {"sentiment": "neutral", "theme": "other"}

# Matches at least three pipe-delimited fields; the first has 1 to 18 digits, possibly mixed with other characters.
_TAG_LINE_PATTERN = r"\A[^|0-9]*(?:[0-9][^|0-9]*){1,18}\|[^|]*\|"

# Maps product name keywords to themes. Earlier entries take precedence.
KEYWORD_THEMES = {
    "protein": "effectiveness",
    "serum": "product_quality",
    "yoga": "product_quality",
    "sleep": "effectiveness",
    "resistance": "product_quality",
    "dumbbell": "product_quality",
    "lotion": "packaging",
    "collagen": "product_quality",
    "diffuser": "product_quality",
    "kadha": "delivery",
    "lip": "pricing",
    "vitamin": "product_quality",
    "omega": "effectiveness",
    "foam": "product_quality",
    "rose": "effectiveness",
    "bamboo": "customer_support",
}


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse `id|sentiment|theme` lines, keeping the last one per review id and ignoring all other text.

    `replies` must have a `classifier_reply` column and a `review_id` column that determines reply order.
    """
    lines = replies.filter(col("classifier_reply").isNotNull()).select(
        col("review_id").alias("reply_no"),
        posexplode(split("classifier_reply", "\n")).alias("line_no", "line"),
    )
    tag_lines = lines.filter(col("line").rlike(_TAG_LINE_PATTERN)).withColumn(
        "fields", split("line", r"\|")
    )
    fields = col("fields")
    sentiment, theme = (
        lower(btrim(fields[index], lit(string.whitespace))) for index in (1, 2)
    )
    last_tag = max_by(
        struct(sentiment.alias("sentiment"), theme.alias("theme")),
        struct("reply_no", "line_no"),
    )
    review_id = (
        regexp_replace(fields[0], "[^0-9]", "").cast("bigint").alias("review_id")
    )
    return (
        tag_lines.groupBy(review_id)
        .agg(last_tag.alias("tag"))
        .select("review_id", "tag.*")
    )


def tag_from_replies(reviews: DataFrame, replies: DataFrame) -> DataFrame:
    """Tag each review with the classifier's sentiment and theme, using `DEFAULT_TAGS` for unmatched reviews."""
    joined = reviews.select("review_id", "product").join(
        parse_replies(replies), "review_id", "left"
    )
    return joined.withColumn("tagged", col("sentiment").isNotNull()).fillna(
        DEFAULT_TAGS
    )


def with_keyword_tags(reviews: DataFrame) -> DataFrame:
    """Add the `keyword` matched in the product name, its `theme`, and the manual label as `sentiment`."""
    return reviews.withColumn(
        "keyword", first_keyword("product", KEYWORD_THEMES)
    ).withColumns(
        {
            "theme": decode("keyword", KEYWORD_THEMES, DEFAULT_TAGS["theme"]),
            "sentiment": coalesce("sentiment_label", lit(DEFAULT_TAGS["sentiment"])),
        }
    )
