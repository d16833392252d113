"""Retail jobs over order lines, orders and the product catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.operators.lookup import prefilter_facts
from tallyworks.plans.retail import product_report, purchases, sales_report
from tallyworks.plans.retail.lines import (
    build_product_catalogue,
    filter_complete_lines,
    filter_priced_lines,
)
from tallyworks.plans.subscriptions.lifecycle import get_join_dates
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import (
    DELIVERY_ORDERS,
    LINEITEM,
    ORDERS,
    PART,
    SUBSCRIPTIONS,
)
from tallyworks.sources.workspace import checkpoint, run_concurrently, stage, stage_all


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_lines(read_table(spark, data_dir, LINEITEM))


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_product_catalogue(read_table(spark, data_dir, PART))


def _stage_report_inputs(
    lines: DataFrame, order_periods: DataFrame, catalogue: DataFrame
) -> list[DataFrame]:
    """Return product totals, segment totals and order quartiles. Each is staged because it is reused."""
    order_products = stage(
        product_report.aggregate_order_products(lines, order_periods, catalogue)
    )
    product_totals, order_revenues = stage_all(
        product_report.compute_product_totals(order_products),
        product_report.compute_order_revenues(order_products),
    )
    return [
        product_totals,
        *stage_all(
            product_report.compute_segment_totals(product_totals),
            product_report.compute_order_quartiles(order_revenues),
        ),
    ]


def sales_business_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_count: int = 5,
) -> DataFrame:
    """Write and return the weekly sales report: totals, top-N rankings, and category and monthly breakdowns."""
    totals = checkpoint(
        sales_report.compute_sales_totals(
            _read_order_lines(spark, data_dir), _read_products(spark, data_dir)
        )
    )
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return folder.write_table(
        "sales_business_report", sales_report.build_sales_report(totals, top_count)
    )


def retail_monthly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write and return the product report for the month containing the date `month`, or for all months if omitted.

    Also writes segment and category totals, best sellers and transaction metrics. Every table is
    partitioned by month, and a single-month run overwrites only that month's partitions.
    """
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    month_start = month.replace(day=1) if month else None

    def write_partitioned(
        name: str, df: DataFrame, small_partitions: bool = True
    ) -> DataFrame:
        monthly = df.withColumnRenamed("period", "month_start")
        if month_start:
            return folder.write_period(name, monthly, "month_start", month_start)
        return folder.write_table(name, monthly, "month_start", small_partitions)

    order_periods = product_report.get_order_periods(
        read_table(spark, data_dir, ORDERS), month_start
    )
    lines = _read_order_lines(spark, data_dir)
    if month_start:
        order_periods = stage(order_periods)
        lines = prefilter_facts(lines, order_periods, "order_id")
    product_totals, segment_totals, quartiles = _stage_report_inputs(
        lines, order_periods, _read_products(spark, data_dir)
    )
    product_metrics = product_report.compute_product_metrics(
        product_totals, segment_totals, quartiles
    )
    report, *_ = run_concurrently(
        spark,
        lambda: write_partitioned(
            "retail_product_report", product_metrics, small_partitions=False
        ),
        lambda: write_partitioned(
            "retail_group_totals", product_report.roll_up_segment_totals(segment_totals)
        ),
        lambda: write_partitioned(
            "retail_best_sellers", product_report.get_best_sellers(product_totals)
        ),
        lambda: write_partitioned(
            "retail_transaction_figures",
            product_report.compute_transaction_metrics(quartiles, segment_totals),
        ),
    )
    return report


def retail_product_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product report over the whole history, taken as a single period."""
    order_periods = product_report.get_order_periods(
        read_table(spark, data_dir, ORDERS)
    ).withColumn("period", lit("all"))
    inputs = _stage_report_inputs(
        _read_order_lines(spark, data_dir),
        order_periods,
        _read_products(spark, data_dir),
    )
    return product_report.compute_product_metrics(*inputs).drop("period")


def retail_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery orders for members and non-members."""
    members = get_join_dates(read_table(spark, data_dir, SUBSCRIPTIONS))
    return purchases.summarize_transactions(
        read_table(spark, data_dir, DELIVERY_ORDERS), members
    )


def retail_basket_triples(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the three-product combinations most frequently bought together."""
    return purchases.find_top_basket_triples(
        read_table(spark, data_dir, LINEITEM), _read_products(spark, data_dir), count
    )


def discount_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between discount and revenue for each category."""
    lines = filter_priced_lines(read_table(spark, data_dir, LINEITEM))
    return sales_report.compute_discount_correlation(
        lines, _read_products(spark, data_dir)
    )


def product_discount_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean discount and net revenue for a scatter plot."""
    return sales_report.compute_product_discount_metrics(
        filter_priced_lines(read_table(spark, data_dir, LINEITEM)),
        _read_products(spark, data_dir),
    )
