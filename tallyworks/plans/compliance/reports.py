"""Periodic reports on alert volume and handling."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lag,
    lit,
    when,
)

from tallyworks.functions.columns import count_labels, alias_columns, sums
from tallyworks.functions.dates import (
    month_from_number,
    month_number,
    month_start,
    month_text,
    relative_week_start,
    relative_week_number,
)
from tallyworks.functions.numeric import or_zero, percent, percent_change, ratio
from tallyworks.operators.reshape import (
    fill_grid,
    fill_periods,
    union_by_name,
    global_window,
    with_placeholder_row,
)
from tallyworks.plans.accounts import ledger

RESOLUTION_DEADLINE_DAYS = 7

# Map each report column to the alert label it counts.
ALERT_TYPES = {
    "structuring": "Structuring",
    "velocity": "Velocity",
    "high_risk_country": "High-Risk Country",
    "round_amount": "Round-Amount",
    "dormant": "Dormant-Reactivation",
}
ALERT_STATES = {
    "open_alerts": "Open",
    "escalated_alerts": "Escalated",
    "closed_alerts": "Closed",
}


def _alert_handling_counts() -> dict[str, Column]:
    return {
        "alerts": count("*"),
        **count_labels("alert_status", ALERT_STATES),
        "sla_breaches": count_if(col("resolution_days") > RESOLUTION_DEADLINE_DAYS),
    }


def _period_report(
    feed: DataFrame, alerts: DataFrame, to_period: Callable[[str], Column]
) -> DataFrame:
    """Aggregate transactions and alerts by period, filling gaps. Combines them with a union to avoid a join."""
    days_to_close = when(col("alert_status") == "Closed", col("resolution_days"))
    alert_aggs = {
        **_alert_handling_counts(),
        **count_labels("alert_type", ALERT_TYPES),
        "closing_days": F.sum(days_to_close),
        "timed_closings": count(days_to_close),
    }
    transactions = ledger.transactions(feed, "booked_on")
    combined = union_by_name(
        transactions.groupBy(to_period("booked_on").alias("period")).agg(
            count("*").alias("transactions")
        ),
        alerts.groupBy(to_period("alert_date").alias("period")).agg(
            *alias_columns(alert_aggs)
        ),
    )
    period_totals = combined.groupBy("period").agg(*sums("transactions", *alert_aggs))
    return fill_periods(period_totals, "period").select(
        "period",
        "transactions",
        "alerts",
        *ALERT_TYPES,
        *ALERT_STATES,
        or_zero(ratio("closing_days", "timed_closings")).alias("avg_resolution_days"),
        "sla_breaches",
        or_zero(percent("alerts", "transactions")).alias("alert_rate_pct"),
    )


def weekly_report(feed: DataFrame, alerts: DataFrame, first_day: date) -> DataFrame:
    """Summarize alerts by type and status in seven-day periods anchored at `first_day`."""
    weekly_totals = _period_report(
        feed, alerts, lambda date_column: relative_week_number(date_column, first_day)
    )
    week_start = relative_week_start("period", first_day)
    return weekly_totals.select(
        col("period").alias("week_no"), week_start.alias("week_start"), "*"
    ).drop("period")


def peak_structuring_week(report: DataFrame) -> DataFrame:
    """Return the week with the most structuring alerts, breaking ties by earliest week."""
    return (
        report.orderBy(desc("structuring"), "week_no")
        .limit(1)
        .select("week_no", "week_start", "structuring")
    )


def monthly_report(feed: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize alerts by calendar month, with month-over-month changes in alerts and SLA breaches."""

    def compute_change_pct(metric: str) -> Column:
        previous = lag(metric).over(global_window().orderBy("period"))
        return when(previous.isNotNull(), or_zero(percent_change(metric, previous)))

    monthly_totals = _period_report(feed, alerts, month_number).select(
        month_from_number("period").alias("month_start"),
        "*",
        compute_change_pct("alerts").alias("alert_change_pct"),
        compute_change_pct("sla_breaches").alias("breach_change_pct"),
    )
    return monthly_totals.drop("period", "high_risk_country", "round_amount", "dormant")


def alert_scorecard(alerts: DataFrame) -> DataFrame:
    """Compute alert handling metrics by alert type and month, with subtotals and a grand total."""
    count_aggs = _alert_handling_counts()
    counts = alerts.groupBy("alert_type", month_start("alert_date").alias("month")).agg(
        *alias_columns(count_aggs)
    )
    with_totals = counts.cube("alert_type", "month").agg(
        (grouping("alert_type") == 1).alias("all_types"), *sums(*count_aggs)
    )
    periods = with_totals.withColumn(
        "period", coalesce(month_text("month"), lit("Total"))
    ).drop("month")
    return fill_grid(
        with_placeholder_row(periods, all_types=True, period="Total"),
        ["all_types", "alert_type"],
        "period",
    )
