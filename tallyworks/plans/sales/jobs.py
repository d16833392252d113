"""Sales jobs for delivery orders. Cancelled orders are included."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.sales import impact, weekly
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import DELIVERY_ORDERS

CHANGE_DATE = date(2020, 6, 15)


def weekly_sales_cleanse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the cleaned weekly sales table."""
    weekly_sales = weekly.clean_weekly_sales(
        read_table(spark, data_dir, DELIVERY_ORDERS)
    )
    return OutputFolder.for_data(spark, data_dir, output_dir).write_table(
        "clean_weekly_sales", weekly_sales
    )


def weekly_sales_start_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounting weeks by starting weekday, to check that they all start on the same one."""
    return weekly.get_week_start_days(read_table(spark, data_dir, DELIVERY_ORDERS))


def weekly_sales_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks with no orders for each region."""
    return weekly.find_missing_weeks(read_table(spark, data_dir, DELIVERY_ORDERS))


def sales_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly sales shares by platform, region and customer group."""
    return weekly.compute_sales_mix(read_table(spark, data_dir, DELIVERY_ORDERS))


def sales_segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer group's share of sales per platform."""
    return weekly.compute_segment_contribution(
        read_table(spark, data_dir, DELIVERY_ORDERS)
    )


def sales_before_after(
    spark: SparkSession,
    data_dir: str,
    change_date: date = CHANGE_DATE,
    weeks: Sequence[int] = (4, 12),
    earlier_years: int = 2,
) -> DataFrame:
    """Compare sales before and after a change, with earlier years as a seasonal baseline."""
    return impact.compare_sales_before_after(
        read_table(spark, data_dir, DELIVERY_ORDERS), change_date, weeks, earlier_years
    )


def sales_impact_ranking(
    spark: SparkSession, data_dir: str, change_date: date = CHANGE_DATE, weeks: int = 12
) -> DataFrame:
    """Rank business segments by percentage change in sales after `change_date`, largest decline first."""
    return impact.rank_segments_by_impact(
        read_table(spark, data_dir, DELIVERY_ORDERS), change_date, weeks
    )
