"""Product report by `period`, such as a month. Revenue is gross (before discounts)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    grouping,
    lit,
    row_number,
    struct,
    when,
)

from tallyworks.functions.columns import sums
from tallyworks.functions.dates import month_start
from tallyworks.functions.numeric import percent, ratio
from tallyworks.operators.distribution import describe
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.sizing import KnownKeyCounts, SharedSample

AMOUNT_COLUMNS = ("quantity", "revenue", "discount")
SEGMENT_KEYS = ("period", "category", "segment")
REVENUE_QUARTILES = {"p25_revenue": 0.25, "median_revenue": 0.5, "p75_revenue": 0.75}


def get_order_periods(orders: DataFrame, month: date | None = None) -> DataFrame:
    """Map each dated order to its `period`, the first day of its month.

    If `month` is given, keep only orders in the month starting on that date.
    """
    ordered_at = col("o_orderdate")
    if month:
        start, end = (
            add_months(lit(month), offset).cast("timestamp_ntz") for offset in (0, 1)
        )
        orders = orders.filter((ordered_at >= start) & (ordered_at < end))
    dated_orders = orders.filter(ordered_at.isNotNull())
    return dated_orders.select(
        col("o_orderkey").alias("order_id"), month_start(ordered_at).alias("period")
    )


def aggregate_order_products(
    line_items: DataFrame, order_periods: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate line items to one row per order and product, with the order's period.

    Line items with no match in `order_periods` or `products` are dropped. Orders are joined before
    aggregating so that line items from other periods are filtered out early.
    """
    sample = SharedSample(line_items.select("order_id", "product_id"))
    product_dim = products.select("product_id", "category", "segment")
    hashed_lines = line_items.withColumnRenamed("gross", "revenue").withColumn(
        "line", F.hash("product_id", *AMOUNT_COLUMNS)
    )
    period_lines = join_dimension(
        hashed_lines,
        order_periods,
        ["order_id"],
        spread_by="line",
        how="inner",
        sample_from=sample,
    )
    order_products = period_lines.groupBy("order_id", "product_id", "period").agg(
        *sums(*AMOUNT_COLUMNS)
    )
    return join_dimension(
        order_products,
        product_dim,
        ["product_id"],
        spread_by="order_id",
        how="inner",
        sample_from=sample,
    )


def compute_product_totals(order_products: DataFrame) -> DataFrame:
    """Sum amounts and count `orders` per period and product."""
    keys = ["period", "product_id", "category", "segment"]
    return order_products.groupBy(*keys).agg(
        *sums(*AMOUNT_COLUMNS), count("*").alias("orders")
    )


def compute_order_revenues(order_products: DataFrame) -> DataFrame:
    """Return the period and total revenue of each order."""
    return (
        order_products.groupBy("period", "order_id")
        .agg(*sums("revenue"))
        .drop("order_id")
    )


def compute_order_quartiles(order_revenues: DataFrame) -> DataFrame:
    """Compute each period's order count (`transactions`) and exact revenue quartiles from `compute_order_revenues`."""
    period_stats = describe(order_revenues, ["period"], "revenue", REVENUE_QUARTILES)
    return period_stats.select(
        "period", col("count").alias("transactions"), *REVENUE_QUARTILES
    )


def compute_segment_totals(product_totals: DataFrame) -> DataFrame:
    """Aggregate product totals by period and segment, including the product count and maximum product quantity."""
    return product_totals.groupBy(*SEGMENT_KEYS).agg(
        *sums(*AMOUNT_COLUMNS, "orders"),
        count("*").alias("products"),
        F.max("quantity").alias("best_quantity"),
    )


def roll_up_segment_totals(segment_totals: DataFrame) -> DataFrame:
    """Roll up amounts by segment and by category; `grain` identifies the aggregation level."""
    grain = when(grouping("segment") == 1, "category").otherwise("segment")
    grouped = segment_totals.groupingSets(
        [SEGMENT_KEYS, ("period", "category")], *SEGMENT_KEYS
    )
    return grouped.agg(grain.alias("grain"), *sums(*AMOUNT_COLUMNS))


def compute_transaction_metrics(
    quartiles: DataFrame, segment_totals: DataFrame
) -> DataFrame:
    """Add the average distinct product count and discount per order to the output of `compute_order_quartiles`."""
    period_totals = segment_totals.groupBy("period").agg(*sums("orders", "discount"))
    return quartiles.join(period_totals, "period").select(
        *quartiles.columns,
        ratio("orders", "transactions").alias("avg_distinct_products"),
        ratio("discount", "transactions").alias("avg_discount"),
    )


def get_best_sellers(product_totals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each period's `top_n` products by revenue. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("period").orderBy(desc("revenue"), "product_id")
    )
    return product_totals.select(
        "period", rank.alias("place"), "product_id", "revenue"
    ).filter(col("place") <= top_n)


def compute_product_metrics(
    product_totals: DataFrame, segment_totals: DataFrame, quartiles: DataFrame
) -> DataFrame:
    """Compute revenue shares, penetration and best-seller flags from the output of `compute_product_totals`.

    Categories can be heavily skewed, so category totals are computed from one row per segment
    and joined back instead of using a window over the product rows.
    """
    # A struct join key keeps the join null-safe when the segment or category is null.
    segment_key = struct(*SEGMENT_KEYS).alias("shelf")
    category_window = Window.partitionBy("period", "category")
    period_window = Window.partitionBy("period")
    segment_metrics = segment_totals.select(
        segment_key,
        col("revenue").alias("segment_revenue"),
        col("best_quantity").alias("segment_best"),
        F.sum("revenue").over(period_window).alias("period_revenue"),
        F.sum("revenue").over(category_window).alias("category_revenue"),
        F.max("best_quantity").over(category_window).alias("category_best"),
    )
    key_counts = KnownKeyCounts(
        segment_totals.select("period", segment_key, "products"), count="products"
    )
    with_order_stats = join_dimension(
        product_totals,
        quartiles,
        ["period"],
        spread_by="product_id",
        sample_from=key_counts,
    )
    return join_dimension(
        with_order_stats.select("*", segment_key),
        segment_metrics,
        ["shelf"],
        spread_by="product_id",
        sample_from=key_counts,
    ).select(
        "period",
        "product_id",
        "category",
        "segment",
        *AMOUNT_COLUMNS,
        percent("revenue", "segment_revenue").alias("product_share_pct"),
        percent("segment_revenue", "category_revenue").alias("segment_share_pct"),
        percent("category_revenue", "period_revenue").alias("category_share_pct"),
        percent("orders", "transactions").alias("penetration_pct"),
        (col("quantity") == col("segment_best")).alias("top_in_segment"),
        (col("quantity") == col("category_best")).alias("top_in_category"),
    )
