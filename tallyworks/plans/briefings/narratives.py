"""Generate narratives from report metrics that are already aggregated to totals and short lists."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    format_number,
    format_string,
    lit,
    printf,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tallyworks.functions.columns import decode
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.influencers.returns import count_recommendations, shortlist
from tallyworks.sources.language_model import (
    OFFLINE_MODEL_NAME,
    LanguageModel,
    query_model,
    get_model_name,
)

SCOPE_NOTE = "All figures are totals over the whole history so far, not over one week."
PROMPT_TEMPLATE = (
    "Write the %s briefing for the management team, in Markdown. Start with a summary of at most 150 words, "
    f"then give three recommendations. Use only the figures below and quote those you rely on. {SCOPE_NOTE}\n\n%s"
)


class SectionTemplate(NamedTuple):
    """Text template for a briefing section. `advice` is a format string that takes the section's labels."""

    heading: str
    advice: str | None = None


SECTIONS = {
    "total_revenue": SectionTemplate("Net revenue"),
    "total_units": SectionTemplate("Units sold"),
    "avg_discount": SectionTemplate("Mean discount in percent"),
    "top_product": SectionTemplate(
        "Products with the most revenue", "Keep the best sellers in stock: %s."
    ),
    "top_discount": SectionTemplate(
        "Deepest mean discounts in percent",
        "Test whether these sell with less discount: %s.",
    ),
    "category_revenue": SectionTemplate("Revenue by category"),
    "best_month": SectionTemplate("Best month"),
    "worst_month": SectionTemplate(
        "Weakest month", "Find out what held sales back in %s."
    ),
    "sentiment": SectionTemplate("Percent of reviews by sentiment"),
    "complaint_theme": SectionTemplate(
        "Percent of complaints by theme", "Give each of these complaints an owner: %s."
    ),
    "product_risk": SectionTemplate(
        "Highest percent of negative reviews",
        "Check the quality of these products: %s.",
    ),
    "recommendations": SectionTemplate("Influencers by recommendation"),
    "best": SectionTemplate(
        "Best returns in percent", "Move budget to these influencers: %s."
    ),
    "worst": SectionTemplate(
        "Worst returns in percent", "Renegotiate or end these partnerships: %s."
    ),
}


def briefing_figures(
    sales: DataFrame, reviews: DataFrame, influencers: DataFrame
) -> DataFrame:
    """Union the sales, review and influencer metrics into `topic`, `section`, `label` and `value` columns."""
    rated_influencers = influencers.filter(col("recommendation").isNotNull())
    metric_dfs = [
        sales.select(lit("sales"), "section", "label", "value"),
        reviews.select(lit("reviews"), "section", "label", "pct"),
        count_recommendations(rated_influencers).select(
            lit("influencers"), lit("recommendations"), "*"
        ),
        shortlist(rated_influencers).select(
            lit("influencers"), "shortlist", "influencer_id", "roi_pct"
        ),
    ]
    return union_by_name(
        *(df.toDF("topic", "section", "label", "value") for df in metric_dfs)
    ).dropna()


def _format_bullet_list(column: str) -> Column:
    """Aggregate the column's non-null values into a Markdown list, in `SECTIONS` order."""
    indexed_bullet = struct("position", concat(lit("- "), column).alias("bullet"))
    return array_join(sort_array(collect_list(indexed_bullet))["bullet"], "\n")


def generate_briefings(metrics: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return one row per topic with the formatted `facts`, the generated `narrative` and its `author`.

    Falls back to a text template if there is no model or the request fails. Failures are recorded in `error`.
    """
    value_text = regexp_replace(format_number("value", 1), r"\.0$", "")
    entry_text = when(col("label") == "all", value_text).otherwise(
        format_string("%s (%s)", "label", value_text)
    )
    sort_key = when(col("section") == "worst", col("value")).otherwise(-col("value"))
    entry = struct(sort_key, "label", entry_text.alias("figure"))
    heading = decode(
        "section", {name: section.heading for name, section in SECTIONS.items()}
    )
    advice = decode(
        "section",
        {name: section.advice for name, section in SECTIONS.items() if section.advice},
    )
    topics = (
        metrics.filter(col("section").isin(*SECTIONS))
        .groupBy("topic", "section")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "topic",
            array_position(lit(list(SECTIONS)), col("section")).alias("position"),
            concat(heading, lit(": "), array_join("entries.figure", "; ")).alias(
                "fact"
            ),
            printf(advice, array_join("entries.label", ", ")).alias("advice"),
        )
        .groupBy("topic")
        .agg(
            _format_bullet_list("fact").alias("facts"),
            _format_bullet_list("advice").alias("advice"),
        )
    )

    if model is None:
        responses = topics.withColumns(
            dict.fromkeys(("reply", "error"), lit(None).cast("string"))
        )
    else:
        prompts = topics.withColumn(
            "prompt", format_string(PROMPT_TEMPLATE, "topic", "facts")
        )
        responses = query_model(prompts, model, parallel_requests=1)
    fallback_text = format_string(
        f"## Summary\n\n{SCOPE_NOTE}\n\n%s\n\n## Recommendations\n\n%s",
        "facts",
        "advice",
    )
    return responses.select(
        "topic",
        "facts",
        coalesce("reply", fallback_text).alias("narrative"),
        when(col("reply").isNull(), OFFLINE_MODEL_NAME)
        .otherwise(get_model_name(model))
        .alias("author"),
        "error",
    )
