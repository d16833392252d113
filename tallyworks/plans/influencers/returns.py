"""Marketing metrics per influencer, ROI ranking with recommendations, and portfolio totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from tallyworks.functions.columns import bucketize, alias_columns, label_sort_key
from tallyworks.functions.numeric import (
    money_percent,
    money_ratio,
    money_total,
    percent,
)
from tallyworks.functions.stats import correlation
from tallyworks.operators.distribution import describe, with_overall_rank
from tallyworks.operators.reshape import union_by_name, top, with_placeholder_row
from tallyworks.plans.web.events import (
    AD_CLICK,
    AD_IMPRESSION,
    EVENT_KEY,
    PURCHASE,
    is_event,
)

# Minimum ROI percentage for each recommendation. Anything below the lowest threshold is 'DROP'.
RECOMMENDATION_THRESHOLDS = {80: "SCALE", 10: "MONITOR", -20: "OPTIMIZE"}
# Tiers in ascending order of audience size.
TIERS = ("Small", "Medium", "Large", "Star")
ROI_QUARTILES = {"p25_roi": 0.25, "median_roi": 0.5, "p75_roi": 0.75}


def _roi_pct() -> Column:
    return money_percent(col("revenue") - col("spend"), "spend")


def compute_influencer_totals(events: DataFrame) -> DataFrame:
    """Deduplicate referred events and aggregate reach, ad events, conversions, spend and revenue per influencer."""
    referred_events = events.filter(col("referrer.influencer_id").isNotNull()).select(
        *EVENT_KEY, "referrer.*", "cookie_id", "event_type", "cost_usd", "revenue_usd"
    )
    return (
        referred_events.distinct()
        .groupBy("influencer_id")
        .agg(
            F.min("platform").alias("platform"),
            F.min("tier").alias("tier"),
            count_distinct("cookie_id").alias("reach"),
            count_if(is_event(AD_IMPRESSION)).alias("impressions"),
            count_if(is_event(AD_CLICK)).alias("ad_clicks"),
            count_if(is_event(PURCHASE)).alias("conversions"),
            money_total("cost_usd").alias("spend"),
            money_total("revenue_usd").alias("revenue"),
        )
    )


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add the standard marketing ratios; each is null when its denominator is zero."""
    return totals.withColumns(
        {
            "ctr_pct": percent("ad_clicks", "reach"),
            "conv_rate_pct": percent("conversions", "ad_clicks"),
            "cpa": money_ratio("spend", "conversions"),
            "romi": money_ratio("revenue", "spend"),
            "cpm": 1000 * money_ratio("spend", "impressions"),
            "revenue_per_1k": 1000 * money_ratio("revenue", "reach"),
            "roi_pct": F.round(_roi_pct(), 1),
        }
    )


def ranking(metrics: DataFrame) -> DataFrame:
    """Add each influencer's ROI rank and recommendation; both are null when there is no spend."""
    ranked = with_overall_rank(metrics, "roi_pct", "roi_rank", row_id="influencer_id")
    return ranked.withColumn(
        "recommendation", bucketize("roi_pct", "DROP", RECOMMENDATION_THRESHOLDS)
    )


def count_recommendations(ranked: DataFrame) -> DataFrame:
    """Count influencers per recommendation."""
    return ranked.groupBy("recommendation").agg(count("*").alias("influencers"))


def shortlist(ranked: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` best 'SCALE' influencers and the `top_n` worst 'DROP' or 'OPTIMIZE' influencers by ROI."""
    best = top(
        ranked.filter(col("recommendation") == "SCALE"),
        top_n,
        [desc("roi_pct"), "influencer_id"],
    )
    worst = top(
        ranked.filter(col("recommendation").isin("DROP", "OPTIMIZE")),
        top_n,
        ["roi_pct", "influencer_id"],
    )
    combined = union_by_name(
        best.withColumn("shortlist", lit("best")),
        worst.withColumn("shortlist", lit("worst")),
    )
    return combined.select(
        "shortlist",
        "place",
        "influencer_id",
        "spend",
        "revenue",
        "roi_pct",
        "recommendation",
    )


def compute_portfolio_returns(totals: DataFrame) -> DataFrame:
    """Compute ROI by platform, by tier and overall.

    `portfolio_roi_pct` is the ROI on the group's total spend. The `avg_` columns are unweighted means across
    influencers, so a few low-spend, high-ROI outliers can skew them far above the portfolio figure.
    """
    unpivoted = totals.withColumn("all", lit("all")).unpivot(
        ["spend", "revenue", "conversions"],
        ["platform", "tier", "all"],
        "dimension",
        "label",
    )
    aggregates = {
        "influencers": count("spend"),
        "spend": money_total("spend"),
        "revenue": money_total("revenue"),
        "portfolio_roi_pct": money_percent(
            money_total("revenue") - money_total("spend"), money_total("spend")
        ),
        "avg_roi_pct": avg(_roi_pct()),
        "avg_romi": avg(money_ratio("revenue", "spend")),
        "avg_cpa": avg(money_ratio("spend", "conversions")),
    }
    return (
        with_placeholder_row(unpivoted, dimension="all", label="all")
        .groupBy("dimension", "label")
        .agg(*alias_columns(aggregates))
    )


def compute_engagement_correlation(metrics: DataFrame) -> DataFrame:
    """Compute the correlation between influencers' click-through and purchase rates for each platform.

    Both rates use reach as the denominator. Purchases per click would introduce a spurious negative correlation.
    """
    return (
        metrics.withColumn("purchase_pct", percent("conversions", "reach"))
        .groupBy("platform")
        .agg(
            count("*").alias("influencers"),
            avg("ctr_pct").alias("avg_ctr_pct"),
            avg("purchase_pct").alias("avg_purchase_pct"),
            correlation("ctr_pct", "purchase_pct").alias("correlation"),
        )
    )


def compute_roi_distribution(
    metrics: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Compute the five-number summary of ROI per platform and per tier, with the box plot order in `place`.

    Platforms are ordered by descending median. The given `tiers` always appear, in that order, before any others.
    """
    unpivoted = metrics.dropna(subset="roi_pct").unpivot(
        "roi_pct", ["platform", "tier"], "dimension", "label"
    )
    tier_rows = metrics.sparkSession.range(1).select(
        lit("tier").alias("dimension"),
        explode(lit(list(tiers)).cast("array<string>")).alias("label"),
    )
    # `roi_pct` has one decimal, so medians are multiples of 0.05. Scale and round so equal medians tie exactly.
    median_sort_key = -F.round(col("median_roi") * 20)
    sort_key = when(col("dimension") == "platform", median_sort_key).otherwise(
        label_sort_key("label", tiers)
    )
    return describe(
        union_by_name(unpivoted, tier_rows),
        ["dimension", "label"],
        "roi_pct",
        ROI_QUARTILES,
    ).select(
        "dimension",
        "label",
        row_number()
        .over(
            Window.partitionBy("dimension").orderBy(sort_key, asc_nulls_last("label"))
        )
        .alias("place"),
        col("count").alias("influencers"),
        col("min").alias("min_roi"),
        *ROI_QUARTILES,
        col("max").alias("max_roi"),
    )
