"""Influencer jobs that read clickstream events from influencer-referred visits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyworks.plans.influencers import returns
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import WEB_EVENTS
from tallyworks.sources.workspace import checkpoint, stage


def _load_influencer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.compute_influencer_totals(read_table(spark, data_dir, WEB_EVENTS))


def influencer_roi_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each influencer's marketing metrics, ROI rank and recommendation.

    Writes them as CSV in rank order, along with recommendation counts and a shortlist of the best and worst five.
    """
    metrics = stage(
        returns.with_ratios(
            _load_influencer_totals(spark, data_dir).drop("platform", "tier")
        )
    )
    ranked = checkpoint(returns.ranking(metrics))
    OutputFolder.for_data(spark, data_dir, output_dir).publish(
        csv={
            "influencer_metrics": ranked.orderBy(
                asc_nulls_last("roi_rank"), "influencer_id"
            ),
            "influencer_recommendations": returns.count_recommendations(ranked),
            "influencer_shortlist": returns.shortlist(ranked),
        }
    )
    return ranked


def influencer_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ROI on influencer spend by platform, by tier and overall."""
    return returns.compute_portfolio_returns(_load_influencer_totals(spark, data_dir))


def influencer_engagement_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between click-through rate and purchases per user reached, for each platform."""
    return returns.compute_engagement_correlation(
        returns.with_ratios(_load_influencer_totals(spark, data_dir))
    )


def influencer_roi_spread(
    spark: SparkSession, data_dir: str, tiers: Sequence[str] = returns.TIERS
) -> DataFrame:
    """Return the ROI distribution per platform and per tier. `tiers` sets the tier order."""
    return returns.compute_roi_distribution(
        returns.with_ratios(_load_influencer_totals(spark, data_dir)), tiers
    )
