"""Compare sales over equal-length periods before and after a business change."""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit, struct, when

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.numeric import MONEY_TOTAL_TYPE, money_percent, money_total
from tallyworks.operators.reshape import totals_by_dimension, global_window
from tallyworks.plans.sales.segments import customer_group_columns


def subtract_iso_years(day: date, years: int) -> date:
    """Return the same ISO week and weekday `years` earlier, falling back to week 52 if that year has no week 53."""
    iso_year, week, weekday = day.isocalendar()
    last_week = date(iso_year - years, 12, 28).isocalendar().week
    return date.fromisocalendar(iso_year - years, min(week, last_week), weekday)


def _ordered_between(start: date, end: date) -> Column:
    """Build a half-open range predicate on the raw `order_time`, so Parquet can skip row groups."""
    start_time, end_time = (lit(day).cast("timestamp_ntz") for day in (start, end))
    return (col("order_time") >= start_time) & (col("order_time") < end_time)


def _in_comparison_window(change_date: date, weeks: int) -> Column:
    return _ordered_between(
        change_date - timedelta(weeks=weeks), change_date + timedelta(weeks=weeks)
    )


def _before_after_sales_aggregates(change_date: date, weeks: int) -> dict[str, Column]:
    duration = timedelta(weeks=weeks)
    periods = {
        "sales_before": (change_date - duration, change_date),
        "sales_after": (change_date, change_date + duration),
    }
    return {
        name: money_total(when(_ordered_between(*bounds), col("order_value")))
        for name, bounds in periods.items()
    }


def _with_sales_change(period_totals: DataFrame) -> DataFrame:
    before = col("sales_before").cast(MONEY_TOTAL_TYPE)
    after = col("sales_after").cast(MONEY_TOTAL_TYPE)
    return period_totals.withColumns(
        {
            "sales_before": before,
            "sales_after": after,
            "sales_change": (after - before).cast(MONEY_TOTAL_TYPE),
            "change_pct": money_percent(after - before, before),
        }
    )


def compare_sales_before_after(
    orders: DataFrame, change_date: date, weeks: Sequence[int], earlier_years: int
) -> DataFrame:
    """Compute the sales change for each period length in `weeks`, with the same weeks of earlier years as a control."""
    comparison_dates = [
        subtract_iso_years(change_date, years) for years in range(earlier_years + 1)
    ]
    comparisons = (
        struct(
            lit(day).alias("change_date"),
            lit(week_count).alias("weeks"),
            *alias_columns(_before_after_sales_aggregates(day, week_count))
        )
        for day in comparison_dates
        for week_count in weeks
    )
    orders_in_window = orders.filter(
        reduce(
            operator.or_,
            (_in_comparison_window(day, max(weeks)) for day in comparison_dates),
        )
    )
    return _with_sales_change(
        orders_in_window.agg(array(*comparisons).alias("comparisons")).select(
            inline("comparisons")
        )
    )


def rank_segments_by_impact(
    orders: DataFrame, change_date: date, weeks: int
) -> DataFrame:
    """Rank regions, platforms and customer groups by percentage change in sales, largest decline first."""
    dimensions = {
        name: name for name in ("sales_region", "platform", "customer_type")
    } | customer_group_columns()
    orders_in_window = orders.filter(_in_comparison_window(change_date, weeks))
    sales_changes = _with_sales_change(
        totals_by_dimension(
            orders_in_window,
            dimensions,
            _before_after_sales_aggregates(change_date, weeks),
        )
    )
    rank = F.rank().over(global_window().orderBy(asc_nulls_last("change_pct")))
    return sales_changes.withColumn(
        "impact_rank", when(col("change_pct").isNotNull(), rank)
    )
