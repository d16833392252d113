"""Transaction summaries and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    explode,
    lit,
    to_date,
    when,
)

from tallyworks.functions.numeric import is_finite, money_ratio, or_zero, percent, ratio
from tallyworks.operators.baskets import top_triples
from tallyworks.operators.distribution import describe
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.reshape import global_window, with_placeholder_row
from tallyworks.plans.retail.product_report import REVENUE_QUARTILES


def summarize_transactions(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Summarize distinct products per order, revenue quartiles and discounts for members, non-members and 'all'."""
    purchases = orders.select(
        "order_id",
        "customer_id",
        to_date("order_time").alias("order_date"),
        "order_value",
        "discount_amount",
        or_zero(array_size(array_compact(array_distinct("dishes.dish")))).alias(
            "products"
        ),
    )
    buyer_group = when(col("join_date") <= col("order_date"), "member").otherwise(
        "non-member"
    )
    purchases_by_group = join_dimension(
        purchases, members, ["customer_id"], spread_by="order_id"
    ).withColumn("buyer_group", explode(array(buyer_group, lit("all"))))
    purchases_by_group = with_placeholder_row(purchases_by_group, buyer_group="all")
    aggregates = {
        "transactions": count("products"),
        "products": F.sum("products"),
        "discount": F.sum("discount_amount"),
        "discounts": count("discount_amount"),
    }
    return describe(
        purchases_by_group,
        ["buyer_group"],
        "order_value",
        REVENUE_QUARTILES,
        aggregates,
    ).select(
        "buyer_group",
        "transactions",
        percent("transactions", F.max("transactions").over(global_window())).alias(
            "share_pct"
        ),
        ratio("products", "transactions").alias("avg_distinct_products"),
        col("mean").alias("avg_revenue"),
        money_ratio("discount", "discounts").alias("avg_discount"),
        *REVENUE_QUARTILES,
    )


def find_top_basket_triples(
    line_items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the product name triples most often ordered together, counting only line items with at least one unit."""
    basket_items = line_items.filter(
        is_finite("l_quantity") & (col("l_quantity") >= 1)
    ).select(col("l_orderkey").alias("basket"), col("l_partkey").alias("item_id"))
    item_names = (
        products.filter(col("product").isNotNull())
        .select("product_id", "product")
        .toDF("item_id", "item")
    )
    return top_triples(basket_items, item_names, top_n).toDF(
        "product_a", "product_b", "product_c", "baskets", "place"
    )
