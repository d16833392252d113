"""Conversion funnels from product view to purchase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, lit

from tallyworks.functions.columns import alias_columns, sums
from tallyworks.functions.numeric import percent
from tallyworks.operators.reshape import union_by_name, top
from tallyworks.plans.web.events import (
    CART_ADD,
    EVENT_KEY,
    PAGE_VIEW,
    PURCHASE,
    is_event,
)

PRODUCT_KEYS = ("product_category", "product_id")
STAGES = ("views", "cart_adds", "abandoned", "purchases")
RATES = {
    "view_to_cart_pct": ("cart_adds", "views"),
    "cart_to_purchase_pct": ("purchases", "cart_adds"),
    "view_to_purchase_pct": ("purchases", "views"),
}


def _with_rates(funnel: DataFrame) -> DataFrame:
    return funnel.withColumns(
        {name: percent(*stages) for name, stages in RATES.items()}
    )


def build_product_funnel(events: DataFrame) -> DataFrame:
    """Return views, cart adds, abandoned carts, purchases and conversion rates per product.

    Abandoned carts and purchases are counted once per visit. Cart adds are deduplicated by visit and product
    before the join to purchases, so even a long visit contributes at most one row per product to that join.
    """
    product_events = events.filter(col("product_id").isNotNull())
    event_counts = (
        product_events.select(*EVENT_KEY, *PRODUCT_KEYS, "event_type")
        .distinct()
        .groupBy(*PRODUCT_KEYS)
        .agg(
            count_if(is_event(PAGE_VIEW)).alias("views"),
            count_if(is_event(CART_ADD)).alias("cart_adds"),
        )
    )
    cart_items = (
        product_events.filter(is_event(CART_ADD))
        .select("visit_id", *PRODUCT_KEYS)
        .distinct()
    )
    purchase_visits = (
        events.filter(is_event(PURCHASE))
        .select("visit_id")
        .distinct()
        .withColumn("bought", lit(True))
    )
    cart_outcomes = (
        cart_items.join(purchase_visits, "visit_id", "left")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            count_if(col("bought").isNull()).alias("abandoned"),
            count("bought").alias("purchases"),
        )
    )
    return _with_rates(
        union_by_name(event_counts, cart_outcomes)
        .fillna(0, list(STAGES))
        .groupBy(*PRODUCT_KEYS)
        .agg(*sums(*STAGES))
    )


def build_category_funnel(product_funnel: DataFrame) -> DataFrame:
    """Roll up the product funnel by category."""
    return _with_rates(product_funnel.groupBy("product_category").agg(*sums(*STAGES)))


def get_most_purchased_products(product_funnel: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` products by the number of visits in which they were purchased."""
    return top(
        product_funnel.select(*PRODUCT_KEYS, "purchases"),
        n,
        [desc("purchases"), "product_id", "product_category"],
    )


def compute_mean_conversion_rates(product_funnel: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean of each conversion rate across products."""
    return product_funnel.agg(
        *alias_columns({f"avg_{rate}": avg(rate) for rate in RATES})
    )
