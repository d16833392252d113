"""Aggregate clickstream events into visits and compute traffic and campaign metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    to_date,
    when,
)

from tallyworks.functions.columns import first_match, holds, alias_columns, sums
from tallyworks.functions.dates import month_start, month_text
from tallyworks.functions.numeric import percent, ratio
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.reshape import union_by_name, top, with_placeholder_row
from tallyworks.plans.web.events import (
    AD_CLICK,
    AD_IMPRESSION,
    CART_ADD,
    EVENT_KEY,
    PAGE_VIEW,
    PURCHASE,
    is_event,
)

EVENT_COUNTS = {
    "page_views": PAGE_VIEW,
    "cart_adds": CART_ADD,
    "purchases": PURCHASE,
    "impressions": AD_IMPRESSION,
    "ad_clicks": AD_CLICK,
}


@dataclass(frozen=True)
class Campaign:
    """A marketing campaign with inclusive start and end dates."""

    name: str
    start: date
    end: date


def compute_visit_totals(events: DataFrame) -> DataFrame:
    """Return one row per visit with deduplicated event counts.

    Each bucket of 64 sequence numbers is encoded as one bitmask per event type. Setting a bit is
    idempotent, so duplicates are removed by the same map-side aggregation that reduces events to visits.
    Very long visits are split into one group per bucket, which limits skew.
    """
    bucket_id = shiftright("sequence_number", 6)
    event_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("sequence_number", lit(64))
    )
    masks = {
        name: bit_or(when(is_event(code), event_bit).otherwise(0))
        for name, code in EVENT_COUNTS.items()
    }
    bucket_totals = events.groupBy("visit_id", bucket_id).agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("visit_start"),
        *(bit_count(mask).alias(name) for name, mask in masks.items()),
        bool_or(holds(is_event(PAGE_VIEW) & (col("page_name") == "Checkout"))).alias(
            "saw_checkout"
        ),
    )
    return bucket_totals.groupBy("visit_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("visit_start").alias("visit_start"),
        *sums(*EVENT_COUNTS),
        bool_or("saw_checkout").alias("saw_checkout"),
    )


def _collect_cart_products(events: DataFrame) -> DataFrame:
    """Concatenate each visit's cart product names in event order, collecting only the fields needed."""
    cart_adds = events.filter(
        is_event(CART_ADD)
        & col("product_id").isNotNull()
        & col("page_name").isNotNull()
    )
    sorted_items = sort_array(collect_set(struct("sequence_number", "page_name")))
    return cart_adds.groupBy("visit_id").agg(
        array_join(sorted_items["page_name"], ", ").alias("cart_products")
    )


def summarize_visits(events: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Return each visit's event counts, ordered cart products and the first listed campaign active at its start."""
    visit_date = to_date("visit_start")
    campaign_name = first_match(
        (visit_date.between(c.start, c.end), c.name) for c in campaigns
    )
    visits = compute_visit_totals(events).join(
        _collect_cart_products(events), "visit_id", "left"
    )
    return visits.select(
        "visit_id",
        "user_id",
        "visit_start",
        "page_views",
        "cart_adds",
        "impressions",
        "ad_clicks",
        (col("purchases") > 0).cast("int").alias("purchase"),
        campaign_name.cast("string").alias("campaign"),
        "cart_products",
    )


def compute_campaign_uplift(visits: DataFrame) -> DataFrame:
    """Compute purchase rate and uplift by campaign and ad exposure from the output of `summarize_visits`."""
    totals = sums("page_views", "cart_adds", "purchase")
    exposure = first_match(
        [(F.max("ad_clicks") > 0, "clicked"), (F.max("impressions") > 0, "saw")], "none"
    )
    exposure_groups = (
        visits.filter(col("campaign").isNotNull() & col("user_id").isNotNull())
        .groupBy("campaign", "user_id")
        .agg(exposure.alias("exposure"), count("*").alias("visits"), *totals)
        .groupBy("campaign", "exposure")
        .agg(count("*").alias("users"), *sums("visits"), *totals)
    )
    purchase_pct = percent("purchase", "visits")
    unexposed_pct = F.max(when(col("exposure") == "none", purchase_pct)).over(
        Window.partitionBy("campaign")
    )
    return exposure_groups.select(
        "campaign",
        "exposure",
        "users",
        "visits",
        ratio("page_views", "visits").alias("avg_page_views"),
        ratio("cart_adds", "visits").alias("avg_cart_adds"),
        purchase_pct.alias("purchase_pct"),
        (purchase_pct - unexposed_pct).alias("uplift_pp"),
    )


def summarize_monthly_traffic(events: DataFrame, visit_totals: DataFrame) -> DataFrame:
    """Summarize visits, users, events, purchase rate and checkout abandonment by visit start month and overall.

    `visit_totals` is the output of `compute_visit_totals` for the same events. The overall row has period 'all'.
    """
    visits = visit_totals.withColumn("month", month_start("visit_start"))
    bought = col("purchases") > 0
    activity = visits.rollup("month").agg(
        count("*").alias("visits"),
        *sums(*EVENT_COUNTS),
        percent(count_if(bought), count("*")).alias("purchase_visit_pct"),
        percent(
            count_if(col("saw_checkout") & ~bought), count_if("saw_checkout")
        ).alias("checkout_abandon_pct"),
    )
    signed_in = (
        events.filter(col("user_id").isNotNull())
        .select("visit_id", "user_id", "cookie_id")
        .distinct()
    )
    audience = (
        join_dimension(
            signed_in,
            visits.select("visit_id", "month"),
            ["visit_id"],
            "cookie_id",
            "inner",
            sample_from=events,
        )
        .groupingSets([["month", "user_id"], ["user_id"]], "month", "user_id")
        .agg(count_distinct("cookie_id").alias("cookies"))
        .groupBy("month")
        .agg(count("*").alias("users"), avg("cookies").alias("cookies_per_user"))
    )

    period = coalesce(month_text("month"), lit("all")).alias("period")
    metrics = [
        "visits",
        "users",
        "cookies_per_user",
        *EVENT_COUNTS,
        "purchase_visit_pct",
        "checkout_abandon_pct",
    ]
    summary = (
        with_placeholder_row(union_by_name(activity, audience), month=None)
        .groupBy(period)
        .agg(*sums(*metrics))
    )
    return summary.fillna(0, ["visits", "users", *EVENT_COUNTS])


def get_top_pages(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top `limit` pages by deduplicated view count."""
    views = events.filter(is_event(PAGE_VIEW) & col("page_name").isNotNull()).select(
        *EVENT_KEY, "page_name"
    )
    view_counts = (
        views.distinct().groupBy("page_name").agg(count("*").alias("page_views"))
    )
    return top(view_counts, limit, [desc("page_views"), "page_name"])


def estimate_page_audience(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct visits, cookies and users per page and month with HyperLogLog (about 1% error at 14 bits)."""
    id_cols = {"visits": "visit_id", "cookies": "cookie_id", "users": "user_id"}
    estimates = {
        name: hll_sketch_estimate(hll_sketch_agg(column, sketch_bits))
        for name, column in id_cols.items()
    }
    views = events.filter(is_event(PAGE_VIEW))
    return views.groupBy(
        month_start("event_time").alias("month_start"), "page_name"
    ).agg(*alias_columns(estimates))
