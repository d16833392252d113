"""Weekly sales and breakdowns by platform, region and customer group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    lit,
    month,
    sequence,
    to_date,
    weekofyear,
    when,
    year,
)

from tallyworks.functions.columns import alias_columns, sums
from tallyworks.functions.dates import (
    iso_year,
    monday_of,
    month_start,
    month_text,
    parse_short_date,
    weekday_name,
    weekday_number,
)
from tallyworks.functions.numeric import (
    MONEY_TOTAL_TYPE,
    money_percent,
    money_ratio,
    money_total,
)
from tallyworks.functions.text import has_value
from tallyworks.operators.reshape import fill_grid, totals_by_dimension
from tallyworks.plans.sales.segments import UNKNOWN, customer_group_columns

WEEKS_PER_YEAR = 52


def clean_weekly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by accounting week, region, platform, segment and customer type, and add calendar fields.

    Orders are pre-aggregated on the raw strings so that `week_date` is parsed once per group
    instead of once per order. Unparseable dates become null.
    """
    keys = ["sales_region", "platform", "segment", "customer_type"]
    raw_totals = orders.groupBy("week_date", *keys).agg(
        count("*").alias("transactions"), *sums("order_value")
    )
    segment = when(
        has_value("segment", placeholders=("", "null")), col("segment")
    ).otherwise(UNKNOWN)
    weekly_sales = (
        raw_totals.withColumns(
            {"week_start": parse_short_date("week_date"), "segment": segment}
        )
        .groupBy("week_start", *keys)
        .agg(*sums("transactions"), money_total("order_value").alias("sales_amount"))
    )
    return weekly_sales.select(
        "week_start",
        *keys,
        weekofyear("week_start").alias("week_number"),
        month("week_start").alias("month_number"),
        year("week_start").alias("calendar_year"),
        *alias_columns(customer_group_columns()),
        "transactions",
        "sales_amount",
        (col("sales_amount") / col("transactions"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("avg_transaction"),
    )


def get_week_start_days(orders: DataFrame) -> DataFrame:
    """Count accounting weeks and transactions by the week's starting weekday, which is null for unparseable dates."""
    week_date_counts = (
        orders.groupBy("week_date")
        .count()
        .withColumn("week_start", parse_short_date("week_date"))
    )
    return week_date_counts.groupBy(
        weekday_name(weekday_number("week_start")).alias("weekday_name")
    ).agg(
        count_distinct("week_start").alias("weeks"),
        F.sum("count").alias("transactions"),
    )


def find_missing_weeks(orders: DataFrame) -> DataFrame:
    """Return the ISO weeks (1 to 52) in which a region had no orders, for every year present in the data."""
    order_date = to_date("order_time")
    week_bit = call_function("shiftleft", lit(1).cast("bigint"), weekofyear(order_date))
    week_bitmasks = orders.groupBy(
        "sales_region", iso_year(order_date).alias("iso_year")
    ).agg(bit_or(week_bit).alias("weeks_seen"))
    return (
        fill_grid(week_bitmasks, ["sales_region"], across="iso_year")
        .withColumn("week_number", explode(sequence(lit(1), lit(WEEKS_PER_YEAR))))
        .filter(
            col("sales_region").isNotNull()
            & (bit_get("weeks_seen", "week_number") == 0)
        )
        .drop("weeks_seen")
    )


def compute_sales_mix(orders: DataFrame) -> DataFrame:
    """Compute monthly and yearly sales by platform, region, age band and demographic.

    `avg_transaction` is the average transaction value over the whole period. `mean_of_weekly_avg` is
    the unweighted mean of the weekly averages, which overweights low-volume weeks.
    """
    dated_orders = orders.withColumns(
        {"month": month_start("order_time"), "week": monday_of("order_time")}
    )
    dimensions = {
        "platform": "platform",
        "sales_region": "sales_region",
        **customer_group_columns(),
    }
    aggregates = {"transactions": count("*"), "sales_amount": F.sum("order_value")}
    keys = ["period", "dimension", "label"]
    rollup_aggregates = [
        *sums("transactions"),
        money_total("sales_amount").alias("sales_amount"),
    ]
    avg_transaction = money_ratio("sales_amount", "transactions")
    period_totals = (
        totals_by_dimension(
            dated_orders, dimensions, aggregates, keys=["month", "week"]
        )
        .withColumn(
            "period", explode(array(month_text("month"), date_format("month", "yyyy")))
        )
        .groupBy(*keys, "week")
        .agg(*rollup_aggregates)
        .groupBy(*keys)
        .agg(*rollup_aggregates, avg(avg_transaction).alias("mean_of_weekly_avg"))
    )
    period_sales = F.sum("sales_amount").over(Window.partitionBy("period", "dimension"))
    return period_totals.select(
        *keys,
        *aggregates,
        money_percent("sales_amount", period_sales).alias("share_pct"),
        avg_transaction.alias("avg_transaction"),
        "mean_of_weekly_avg",
    )


def compute_segment_contribution(orders: DataFrame) -> DataFrame:
    """Compute the share of platform sales for each combination of age band and demographic."""
    segment_totals = orders.groupBy(
        "platform", *alias_columns(customer_group_columns())
    ).agg(
        count("*").alias("transactions"),
        money_total("order_value").alias("sales_amount"),
    )
    platform_sales = F.sum("sales_amount").over(Window.partitionBy("platform"))
    return segment_totals.withColumn(
        "share_pct", money_percent("sales_amount", platform_sales)
    )
