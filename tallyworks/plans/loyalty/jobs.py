"""Loyalty jobs over the delivery orders. Members are customers who have ever started a subscription."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.loyalty import customers
from tallyworks.plans.loyalty.customers import PointsScheme
from tallyworks.plans.subscriptions.lifecycle import get_join_dates
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import DELIVERY_ORDERS, SUBSCRIPTIONS


def loyalty_customer_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scheme: PointsScheme = PointsScheme(),
) -> DataFrame:
    """Write and return each customer's spend, visits, dish preferences and points. Also write the most ordered dish."""
    orders = read_table(spark, data_dir, DELIVERY_ORDERS)
    tables = {
        "loyalty_customer_profile": customers.build_customer_profiles(orders, scheme),
        "loyalty_most_bought_dish": customers.get_most_ordered_dish(orders),
    }
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "loyalty_customer_profile"
    ]


def loyalty_membership_split(
    spark: SparkSession,
    data_dir: str,
    points_until: date = date(2021, 1, 31),
    scheme: PointsScheme = PointsScheme(),
) -> DataFrame:
    """Summarize each member's purchases before and after joining, and the points earned as a member."""
    members = get_join_dates(read_table(spark, data_dir, SUBSCRIPTIONS))
    return customers.summarize_member_purchases(
        read_table(spark, data_dir, DELIVERY_ORDERS), members, points_until, scheme
    )


def loyalty_member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchased portion with its member flag and its rank by date among the member's purchases."""
    members = get_join_dates(read_table(spark, data_dir, SUBSCRIPTIONS))
    return customers.rank_member_purchases(
        read_table(spark, data_dir, DELIVERY_ORDERS), members
    )
