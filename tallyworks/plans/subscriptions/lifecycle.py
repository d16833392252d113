"""Subscription lifecycle metrics: trials, plan transitions and churn.

Rows are deduplicated first. This leaves at most one row per customer, day and plan, which keeps
per-customer window partitions small.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tallyworks.functions.columns import decode
from tallyworks.functions.dates import month_start
from tallyworks.functions.numeric import percent
from tallyworks.operators.reshape import global_window

# The plan codes and their names.
TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = range(5)
PLAN_NAMES = {
    TRIAL: "trial",
    BASIC: "basic monthly",
    PRO_MONTHLY: "pro monthly",
    PRO_ANNUAL: "pro annual",
    CHURN: "churn",
}


def _is_plan(plan_code: int) -> Column:
    return col("plan_code") == plan_code


def build_plan_history(subscriptions: DataFrame) -> DataFrame:
    """Return each plan start with its per-customer `step_no`, previous plan and days on that plan."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "start_date", "plan_code"
    )
    return subscriptions.distinct().select(
        "customer_id",
        row_number().over(customer_window).alias("step_no"),
        "plan_code",
        decode("plan_code", PLAN_NAMES).alias("plan_name"),
        "start_date",
        lag("plan_code").over(customer_window).alias("from_plan"),
        datediff("start_date", lag("start_date").over(customer_window)).alias(
            "days_on_previous"
        ),
    )


def _with_days_to_annual(plan_starts: DataFrame) -> DataFrame:
    """Add `days_to_annual` to annual plan starts on or after the customer's first trial."""
    first_trial_date = F.min(when(_is_plan(TRIAL), col("start_date"))).over(
        Window.partitionBy("customer_id")
    )
    days_since_trial = datediff("start_date", first_trial_date)
    return plan_starts.withColumn(
        "days_to_annual",
        when(_is_plan(PRO_ANNUAL) & (days_since_trial >= 0), days_since_trial),
    )


def compute_kpis(subscriptions: DataFrame, year: int) -> DataFrame:
    """Return one row of KPIs: overall churn, immediate post-trial churn, and upgrades and downgrades in `year`."""
    in_year = F.year("start_date") == year
    customer_metrics = (
        _with_days_to_annual(build_plan_history(subscriptions))
        .groupBy("customer_id")
        .agg(
            bool_or(_is_plan(CHURN)).alias("churned"),
            bool_or(
                _is_plan(CHURN) & (col("step_no") == 2) & (col("from_plan") == TRIAL)
            ).alias("left_after_trial"),
            bool_or(_is_plan(PRO_ANNUAL) & in_year).alias("went_annual"),
            bool_or(
                _is_plan(BASIC) & (col("from_plan") == PRO_MONTHLY) & in_year
            ).alias("downgraded"),
            F.min("days_to_annual").alias("days_to_annual"),
        )
    )
    return customer_metrics.agg(
        count("*").alias("customers"),
        count_if("churned").alias("churned"),
        count_if("left_after_trial").alias("churned_after_trial"),
        percent(count_if("churned"), count("*")).alias("churn_pct"),
        percent(count_if("left_after_trial"), count("*")).alias(
            "churn_after_trial_pct"
        ),
        count_if("went_annual").alias(f"annual_{year}"),
        count_if("downgraded").alias(f"downgrades_{year}"),
        avg("days_to_annual").alias("avg_days_to_annual"),
    )


def count_monthly_trial_starts(subscriptions: DataFrame) -> DataFrame:
    """Count trial starts per month."""
    trials = subscriptions.filter(_is_plan(TRIAL)).distinct()
    return trials.groupBy(month_start("start_date").alias("month_start")).agg(
        count("*").alias("trials")
    )


def count_plan_starts_after(subscriptions: DataFrame, year: int) -> DataFrame:
    """Count starts per plan after the given year."""
    later_starts = subscriptions.filter(
        col("start_date") > date(year, 12, 31)
    ).distinct()
    plan_name = decode("plan_code", PLAN_NAMES).alias("plan_name")
    return later_starts.groupBy("plan_code", plan_name).agg(count("*").alias("starts"))


def compute_plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count plan transitions per year, with each one's share of that year's transitions from the same plan."""
    transitions = (
        build_plan_history(subscriptions)
        .filter(col("from_plan").isNotNull())
        .groupBy(
            F.year("start_date").alias("move_year"),
            "from_plan",
            col("plan_code").alias("to_plan"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            avg("days_on_previous").alias("avg_days"),
        )
    )
    share = percent(
        "moves", F.sum("moves").over(Window.partitionBy("move_year", "from_plan"))
    )
    return transitions.select(
        "move_year",
        "from_plan",
        "to_plan",
        "moves",
        "customers",
        share.alias("share_pct"),
        "avg_days",
    )


def get_current_plans(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's latest plan and first start date.

    Same-day ties resolve to the highest plan code. Supports batch and streaming DataFrames.
    """
    customers = subscriptions.groupBy("customer_id").agg(
        F.max(struct("start_date", "plan_code")).alias("latest"),
        F.min("start_date").alias("first_start"),
    )
    return customers.select(
        "customer_id",
        "latest.plan_code",
        col("latest.start_date").alias("plan_since"),
        "first_start",
        (col("latest.plan_code") == CHURN).alias("churned"),
    )


def compute_plan_mix(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return the customer count and share per plan, including churn, at the end of the `as_of` date."""
    current_plans = get_current_plans(subscriptions.filter(col("start_date") <= as_of))
    plan_counts = current_plans.groupBy("plan_code").agg(count("*").alias("customers"))
    return plan_counts.withColumn(
        "share_pct", percent("customers", F.sum("customers").over(global_window()))
    )


def compute_upgrade_lag(subscriptions: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Bucket customers by days from first trial to annual plan. The first bucket includes day 0."""
    upgrade_lags = (
        _with_days_to_annual(
            subscriptions.filter(col("plan_code").isin(TRIAL, PRO_ANNUAL)).distinct()
        )
        .filter(col("days_to_annual").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("days_to_annual").alias("days"))
    )
    bucket = col("bucket")
    return (
        upgrade_lags.groupBy(
            greatest(ceil(col("days") / bucket_days), lit(1))
            .cast("int")
            .alias("bucket")
        )
        .agg(count("*").alias("customers"), avg("days").alias("avg_days"))
        .select(
            bucket,
            when(bucket == 1, 0)
            .otherwise((bucket - 1) * bucket_days + 1)
            .alias("from_day"),
            (bucket * bucket_days).alias("to_day"),
            "customers",
            "avg_days",
        )
    )


def get_join_dates(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's membership join date, defined as their earliest plan start."""
    return subscriptions.groupBy("customer_id").agg(
        F.min("start_date").alias("join_date")
    )
