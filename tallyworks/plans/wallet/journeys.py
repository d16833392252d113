"""User journey metrics: activation, retention, payment failures, feature adoption and age cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    to_date,
    unix_date,
    when,
)

from tallyworks.functions.columns import bucketize, alias_columns, sums
from tallyworks.functions.numeric import decimal_mean, or_zero, percent, ratio
from tallyworks.operators.reshape import union_by_name, global_window


def _is_failed() -> Column:
    """Flag any non-success status, since users also see declined, pending and reversed payments as failures."""
    return col("transaction_status") != "Success"


def _age_group() -> Column:
    return coalesce(bucketize("sender_age", "11-14", {15: "15-19"}), lit("unknown"))


def _first_payment_value(value: Column) -> Column:
    return min_by(value, struct("txn_time", "transaction_id"))


def build_journey_funnel(
    payments: DataFrame, active_payments: int = 3, active_days: int = 30
) -> DataFrame:
    """Return a one-row funnel of total, repeat and active users, plus those who churned after a failed first payment.

    A user is active with at least `active_payments` payments on dates at most `active_days` apart. Payments
    are pre-aggregated so the rolling window reads one row per user and day, regardless of payment volume.
    """
    daily_totals = payments.groupBy(
        "sender_id", unix_date(to_date("txn_time")).alias("day")
    ).agg(count("*").alias("payments"), bool_or(_is_failed()).alias("failed"))
    activity_window = (
        Window.partitionBy("sender_id").orderBy("day").rangeBetween(-active_days, 0)
    )
    user_metrics = (
        daily_totals.withColumn("in_span", F.sum("payments").over(activity_window))
        .groupBy("sender_id")
        .agg(
            *sums("payments"),
            bool_or("failed").alias("failed"),
            F.max("in_span").alias("busiest_span")
        )
    )

    has_single_payment = col("payments") == 1
    funnel = user_metrics.agg(
        count("*").alias("users"),
        count_if(~has_single_payment).alias("second_payment_users"),
        count_if(col("busiest_span") >= active_payments).alias("active_users"),
        count_if(has_single_payment).alias("one_payment_users"),
        count_if(has_single_payment & col("failed")).alias("failed_first_users"),
    )
    rate_definitions = {
        "first_to_second_pct": ("second_payment_users", "users"),
        "second_to_active_pct": ("active_users", "second_payment_users"),
        "overall_active_pct": ("active_users", "users"),
        "churn_after_fail_pct": ("failed_first_users", "one_payment_users"),
    }
    return funnel.withColumns(
        {
            name: or_zero(percent(*operands))
            for name, operands in rate_definitions.items()
        }
    )


def compute_retention_by_first_outcome(payments: DataFrame) -> DataFrame:
    """Return the share of users who made another payment, grouped by the outcome of their first payment."""
    user_metrics = payments.groupBy("sender_id").agg(
        count("*").alias("payments"),
        _first_payment_value(_is_failed()).alias("first_failed"),
    )
    first_outcome = when(col("first_failed"), "failure").otherwise("success")
    return (
        user_metrics.groupBy(first_outcome.alias("first_outcome"))
        .agg(
            count("*").alias("users"),
            count_if(col("payments") > 1).alias("returning_users"),
        )
        .withColumn("retention_pct", percent("returning_users", "users"))
    )


def compute_failure_rates(payments: DataFrame) -> DataFrame:
    """Return overall, first-use and repeat-use failure rates by payment type and age group (including 'all').

    Repeat counts are derived by subtracting first uses from the totals, which avoids ranking each user's payments.
    """
    outcomes = payments.withColumns({"age_group": _age_group(), "failed": _is_failed()})
    first_uses = (
        outcomes.groupBy("sender_id", "transaction_type")
        .agg(_first_payment_value(struct("age_group", "failed")).alias("first"))
        .select("transaction_type", "first.*")
    )

    def count_outcomes(df: DataFrame, total_alias: str, failed_alias: str) -> DataFrame:
        agg_exprs = {total_alias: count("*"), failed_alias: count_if("failed")}
        return df.groupBy("transaction_type", "age_group").agg(
            *alias_columns(agg_exprs)
        )

    outcome_counts = union_by_name(
        count_outcomes(outcomes, "payments", "failures"),
        count_outcomes(first_uses, "first_uses", "first_failures"),
    )
    totals = (
        outcome_counts.fillna(0)
        .withColumn("age_group", explode(array("age_group", lit("all"))))
        .groupBy("transaction_type", "age_group")
        .agg(*sums("payments", "failures", "first_uses", "first_failures"))
    )
    repeat_payments = col("payments") - col("first_uses")
    repeat_failures = col("failures") - col("first_failures")
    return totals.select(
        "transaction_type",
        "age_group",
        "payments",
        "first_uses",
        percent("failures", "payments").alias("failure_pct"),
        percent("first_failures", "first_uses").alias("first_failure_pct"),
        percent(repeat_failures, repeat_payments).alias("repeat_failure_pct"),
    )


def feature_adoption(payments: DataFrame) -> DataFrame:
    """Return the distinct users of each app feature, as a count and as a percentage of all users."""
    user_counts = payments.rollup("feature_used").agg(
        count_distinct("sender_id").alias("users")
    )
    # The rollup's grand total row has the largest count, so the maximum is the total number of users.
    adoption_rates = user_counts.withColumn(
        "adoption_pct", percent("users", F.max("users").over(global_window()))
    )
    return adoption_rates.filter(col("feature_used").isNotNull())


def summarize_age_cohorts(payments: DataFrame) -> DataFrame:
    """Summarize payment amount, session length, success rate and activity per age cohort."""
    cohorts = payments.groupBy(_age_group().alias("age_group")).agg(
        count_distinct("sender_id").alias("users"),
        count("*").alias("payments"),
        decimal_mean("amount").alias("avg_amount"),
        avg("session_minutes").alias("avg_session_minutes"),
        percent(count_if(~_is_failed()), count("*")).alias("success_pct"),
    )
    return cohorts.withColumn("payments_per_user", ratio("payments", "users"))
