"""Delivery jobs that read food orders from all platforms."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.delivery import kitchen, operations, platforms
from tallyworks.plans.delivery.cleansing import clean_deliveries, clean_portions
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import union_feeds, read_path, read_table
from tallyworks.sources.schemas import DELIVERY_ORDERS


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_deliveries(read_table(spark, data_dir, DELIVERY_ORDERS))


def _load_portions(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return clean_portions(_load_deliveries(spark, data_dir), fields)


def delivery_orders_cleanse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned deliveries and their portions as two tables, and return the deliveries."""
    deliveries = _load_deliveries(spark, data_dir)
    tables = {
        "clean_deliveries": deliveries.drop("dishes"),
        "clean_portions": clean_portions(deliveries),
    }
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "clean_deliveries"
    ]


def delivery_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overall delivery volume and the range between the fastest and slowest deliveries."""
    return operations.summarize_deliveries(_load_deliveries(spark, data_dir))


def delivery_runner_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability and speed metrics for each courier."""
    return operations.compute_runner_metrics(_load_deliveries(spark, data_dir))


def delivery_runner_starts(
    spark: SparkSession, data_dir: str, first_day: date = date(2021, 1, 1)
) -> DataFrame:
    """Count new couriers per week, using each courier's first order as their start date."""
    return operations.count_new_runners_by_week(
        _load_deliveries(spark, data_dir), first_day
    )


def delivery_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order volume and recipe customizations per customer. Guests are grouped into one row."""
    return operations.count_customizations_by_customer(
        _load_deliveries(spark, data_dir)
    )


def delivery_prep_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average preparation time by order size."""
    return operations.compute_avg_prep_time(_load_deliveries(spark, data_dir))


def delivery_margin(
    spark: SparkSession, data_dir: str, cost_per_km: float = 0.30, extra_price: int = 1
) -> DataFrame:
    """Compute monthly revenue from delivered orders, net of courier costs."""
    return operations.compute_monthly_margin(
        _load_deliveries(spark, data_dir), cost_per_km, extra_price
    )


def delivery_dish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered and delivered portions by dish."""
    return kitchen.count_portions_by_dish(_load_portions(spark, data_dir, "dish"))


def delivery_customer_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered and delivered portions by customer and dish."""
    return kitchen.count_portions_by_dish(
        _load_portions(spark, data_dir, "dish"), by=["customer_id"]
    )


def kitchen_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's standard ingredients as recorded in its orders."""
    return kitchen.get_recipe_versions(
        _load_portions(spark, data_dir, "dish", "recipe")
    )


def kitchen_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable order line and ingredient list for each portion."""
    return kitchen.build_kitchen_tickets(
        _load_portions(spark, data_dir, "dish", *kitchen.INGREDIENT_LIST_COLUMNS)
    )


def ingredient_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize extras, exclusions and delivered quantity by ingredient."""
    return kitchen.compute_ingredient_usage(
        _load_portions(spark, data_dir, *kitchen.INGREDIENT_LIST_COLUMNS)
    )


def platform_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write all platforms' orders to one table and return a platform comparison.

    `feeds` maps each platform name to a Parquet or CSV path relative to `data_dir`. If omitted,
    the job reads the delivery orders table, which already has a platform column.
    """
    if feeds:
        relaxed_schema = replace(DELIVERY_ORDERS, required=())
        sources = {
            name: read_path(spark, f"{data_dir}/{path}", relaxed_schema)
            for name, path in feeds.items()
        }
        orders = union_feeds(sources, tag="platform")
    else:
        orders = read_table(spark, data_dir, DELIVERY_ORDERS)
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return platforms.compare_platforms(folder.write_table("combined_orders", orders))


def platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each platform's orders by where, when and how they were placed."""
    return platforms.compute_order_mix(read_table(spark, data_dir, DELIVERY_ORDERS))


def platform_dish_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mix of dishes ordered on each platform."""
    return platforms.compute_dish_mix(read_table(spark, data_dir, DELIVERY_ORDERS))
