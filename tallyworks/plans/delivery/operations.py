"""Runner, customer and margin metrics. Every function takes the output of `cleansing.clean_deliveries`."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    count_if,
    lit,
    to_date,
    when,
    zip_with,
)

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.dates import (
    month_start,
    relative_week_start,
    relative_week_number,
)
from tallyworks.functions.numeric import or_zero, percent, ratio
from tallyworks.functions.text import has_value, list_entries

# Pickup wait times at or below this threshold are treated as recording errors.
MIN_WAIT_MINUTES = 1


def _if_delivered(value: ColumnOrName) -> Column:
    return when(col("delivered"), as_column(value))


def _sum_over_portions(
    values: ColumnOrName, measure: Callable[[Column], Column]
) -> Column:
    """Sum `measure` over an order's array of portion values, returning zero if there are none."""
    return or_zero(
        aggregate(
            values, lit(0).cast("bigint"), lambda acc, value: acc + measure(value)
        )
    )


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return a single row with order, portion and delivery counts, the largest delivery and the duration range."""
    duration = _if_delivered("duration_min")
    return deliveries.agg(
        F.count("*").alias("orders"),
        or_zero(F.sum("portions")).alias("portions_ordered"),
        count_if("delivered").alias("delivered"),
        F.count("cancellation").alias("cancelled"),
        F.max(_if_delivered("portions")).alias("largest_delivery"),
        F.min(duration).alias("shortest_minutes"),
        F.max(duration).alias("longest_minutes"),
        (F.max(duration) - F.min(duration)).alias("duration_range"),
    )


def compute_runner_metrics(deliveries: DataFrame) -> DataFrame:
    """Compute each runner's success rate, plus wait time, distance, duration and speed for delivered orders."""
    wait_minutes = _if_delivered(
        when(col("wait_minutes") > MIN_WAIT_MINUTES, col("wait_minutes"))
    )
    duration = _if_delivered("duration_min")
    speed = _if_delivered("speed_kmh")
    assigned_orders = deliveries.filter(col("runner_id").isNotNull())
    return assigned_orders.groupBy("runner_id").agg(
        F.count("*").alias("orders"),
        count_if("delivered").alias("delivered"),
        percent(count_if("delivered"), F.count("*")).alias("success_pct"),
        avg(wait_minutes).alias("avg_pickup_minutes"),
        avg(_if_delivered("distance_km")).alias("avg_km"),
        (F.max(duration) - F.min(duration)).alias("duration_range"),
        avg(speed).alias("avg_speed_kmh"),
        F.min(speed).alias("min_speed_kmh"),
        F.max(speed).alias("max_speed_kmh"),
    )


def count_new_runners_by_week(deliveries: DataFrame, start_date: date) -> DataFrame:
    """Count runners by the week of their first order, using seven-day periods from `start_date`."""
    assigned_orders = deliveries.filter(col("runner_id").isNotNull())
    runners = assigned_orders.groupBy("runner_id").agg(
        to_date(F.min("order_time")).alias("started")
    )
    weekly_counts = runners.groupBy(
        relative_week_number("started", start_date).alias("week_no")
    ).agg(F.count("*").alias("runners"))
    return weekly_counts.select(
        "week_no",
        relative_week_start("week_no", start_date).alias("week_start"),
        "runners",
    )


def count_customizations_by_customer(deliveries: DataFrame) -> DataFrame:
    """Count each customer's ordered and delivered portions, and how many delivered portions were customized."""
    change_type_counts = zip_with(
        "dishes.exclusions",
        "dishes.extras",
        lambda exclusions, extras: has_value(exclusions).cast("int")
        + has_value(extras).cast("int"),
    )

    def count_delivered_with_changes(*target_counts: int) -> Column:
        portion_count = array_size(
            F.filter("kinds_of_change", lambda count: count.isin(*target_counts))
        )
        return or_zero(F.sum(portion_count))

    return (
        deliveries.withColumn("kinds_of_change", _if_delivered(change_type_counts))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("portions").alias("portions_ordered"),
            or_zero(F.sum(_if_delivered("portions"))).alias("portions_delivered"),
            count_delivered_with_changes(1, 2).alias("changed"),
            count_delivered_with_changes(0).alias("unchanged"),
            count_delivered_with_changes(2).alias("both_changes"),
            or_zero(F.max(_if_delivered("portions"))).alias("largest_order"),
            avg(_if_delivered("distance_km")).alias("avg_km"),
        )
    )


def compute_avg_prep_time(deliveries: DataFrame) -> DataFrame:
    """Compute the average order-to-pickup time of delivered orders, grouped by portion count."""
    valid_deliveries = deliveries.filter(
        col("delivered")
        & (col("portions") > 0)
        & (col("wait_minutes") > MIN_WAIT_MINUTES)
    )
    prep_times = valid_deliveries.groupBy("portions").agg(
        F.count("*").alias("orders"), avg("wait_minutes").alias("avg_prep_minutes")
    )
    return prep_times.withColumn(
        "minutes_per_portion", ratio("avg_prep_minutes", "portions")
    )


def compute_monthly_margin(
    deliveries: DataFrame, cost_per_km: float = 0.30, extra_price: int = 1
) -> DataFrame:
    """Compute monthly revenue from delivered dishes net of runner costs, with and without a charge for extras."""
    extras_count = _sum_over_portions(
        "dishes.extras", lambda extras: array_size(list_entries(extras))
    )
    monthly_totals = (
        deliveries.filter("delivered")
        .groupBy(month_start("order_time").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(_sum_over_portions("dishes.price", or_zero)).alias("dish_revenue"),
            (F.sum(extras_count) * extra_price).alias("extras_revenue"),
            (F.sum("distance_km") * cost_per_km).alias("runner_cost"),
        )
    )
    margin = col("dish_revenue") - col("runner_cost")
    return monthly_totals.withColumns(
        {"margin": margin, "margin_with_extras": margin + col("extras_revenue")}
    )
