"""Analytics jobs for the web shop's clickstream events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.web import funnel, visits
from tallyworks.plans.web.visits import Campaign
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import WEB_EVENTS
from tallyworks.sources.workspace import stage

# Default campaign calendar.
CAMPAIGNS = (
    Campaign("A", date(2020, 1, 1), date(2020, 1, 14)),
    Campaign("B", date(2020, 1, 15), date(2020, 1, 28)),
    Campaign("C", date(2020, 2, 1), date(2020, 3, 31)),
)


def web_visit_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaigns: Sequence[Campaign] = CAMPAIGNS,
) -> DataFrame:
    """Write and return the base table for campaign analysis, with one row per visit."""
    visit_summary = visits.summarize_visits(
        read_table(spark, data_dir, WEB_EVENTS), campaigns
    )
    return OutputFolder.for_data(spark, data_dir, output_dir).write_table(
        "web_visit_summary", visit_summary
    )


def web_campaign_uplift(
    spark: SparkSession, data_dir: str, campaigns: Sequence[Campaign] = CAMPAIGNS
) -> DataFrame:
    """Return the purchase uplift associated with each campaign's ad impressions and clicks."""
    return visits.compute_campaign_uplift(
        visits.summarize_visits(read_table(spark, data_dir, WEB_EVENTS), campaigns)
    )


def web_traffic_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return monthly and overall site traffic. Also write the three most viewed pages."""
    events = read_table(spark, data_dir, WEB_EVENTS)
    visit_totals = stage(visits.compute_visit_totals(events))
    tables = {
        "web_traffic_metrics": visits.summarize_monthly_traffic(events, visit_totals),
        "web_top_pages": visits.get_top_pages(events),
    }
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "web_traffic_metrics"
    ]


def web_product_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the product and category funnels. Also write the best sellers and mean conversion rates."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    product_funnel = folder.write_table(
        "web_product_funnel",
        funnel.build_product_funnel(read_table(spark, data_dir, WEB_EVENTS)),
    )
    published_tables = folder.publish(
        {
            "web_category_funnel": funnel.build_category_funnel(product_funnel),
            "web_most_purchased": funnel.get_most_purchased_products(product_funnel),
            "web_mean_conversion": funnel.compute_mean_conversion_rates(product_funnel),
        }
    )
    funnels_by_grain = {
        "product": product_funnel,
        "category": published_tables["web_category_funnel"],
    }
    return union_by_name(
        *(
            table.select(lit(grain).alias("grain"), "*")
            for grain, table in funnels_by_grain.items()
        )
    )


def approx_page_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's monthly audience using fixed-size sketches to avoid shuffling identifiers."""
    return visits.estimate_page_audience(read_table(spark, data_dir, WEB_EVENTS))
