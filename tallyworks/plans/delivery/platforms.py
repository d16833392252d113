"""Comparison reports for competing delivery platforms. Cancelled orders are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, hour, lpad

from tallyworks.functions.dates import weekday_name, weekday_number
from tallyworks.functions.numeric import decimal_mean, or_zero, percent
from tallyworks.functions.text import first_number
from tallyworks.operators.reshape import fill_grid, totals_by_dimension, global_window


def compare_platforms(
    orders: DataFrame, peak_hours: range = range(18, 22)
) -> DataFrame:
    """Compute order value, discount, delivery time and peak-hour metrics for each platform.

    `peak_pct_of_own` is the percentage of a platform's orders placed during peak hours;
    `peak_share_pct` is its share of peak-hour orders across all platforms.
    """
    platform_metrics = orders.groupBy("platform").agg(
        count("*").alias("orders"),
        decimal_mean("order_value").alias("avg_order_value"),
        decimal_mean("discount_amount").alias("avg_discount"),
        decimal_mean(col("order_value") - or_zero("discount_amount")).alias(
            "avg_net_value"
        ),
        avg(first_number("duration")).alias("avg_delivery_minutes"),
        percent(count_if(col("payment_method") == "UPI"), count("*")).alias("upi_pct"),
        count_if(hour("order_time").isin(*peak_hours)).alias("peak_orders"),
    )
    peak_shares = {
        "peak_pct_of_own": percent("peak_orders", "orders"),
        "peak_share_pct": percent(
            "peak_orders", F.sum("peak_orders").over(global_window())
        ),
    }
    return platform_metrics.withColumns(peak_shares).drop("peak_orders")


def compute_order_mix(orders: DataFrame) -> DataFrame:
    """Count each platform's orders by city, payment method, hour and weekday, zero-filling missing combinations."""
    dimensions = {
        "city": "city",
        "payment_method": "payment_method",
        "hour": lpad(hour("order_time").cast("string"), 2, "0"),
        "weekday": weekday_name(weekday_number("order_time")),
    }
    order_counts = totals_by_dimension(
        orders, dimensions, {"orders": count("*")}, keys=["platform"]
    )
    share = percent(
        "orders", F.sum("orders").over(Window.partitionBy("platform", "dimension"))
    )
    return fill_grid(order_counts, ["dimension", "label"], across="platform").select(
        "platform", "dimension", "label", "orders", share.alias("share_pct")
    )


def compute_dish_mix(orders: DataFrame) -> DataFrame:
    """Count each platform's portions by dish, zero-filling dishes sold only on other platforms."""
    portions = orders.select("platform", explode("dishes.dish").alias("dish")).filter(
        col("dish").isNotNull()
    )
    portion_counts = portions.groupBy("platform", "dish").agg(
        count("*").alias("portions")
    )
    share = percent("portions", F.sum("portions").over(Window.partitionBy("platform")))
    grid = fill_grid(portion_counts, ["dish"], across="platform")
    return grid.select("platform", "dish", "portions", share.alias("share_pct"))
