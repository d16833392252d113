"""Subscription lifecycle and billing jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.subscriptions import billing, lifecycle
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import SUBSCRIPTIONS

REPORT_YEAR = 2020


def subscription_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write and return the KPIs for `year`. Also write monthly trial starts and plan starts after that year."""
    subscriptions = read_table(spark, data_dir, SUBSCRIPTIONS)
    tables = {
        "subscription_kpis": lifecycle.compute_kpis(subscriptions, year),
        "subscription_trial_starts": lifecycle.count_monthly_trial_starts(
            subscriptions
        ),
        "subscription_later_starts": lifecycle.count_plan_starts_after(
            subscriptions, year
        ),
    }
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "subscription_kpis"
    ]


def subscription_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's plan history for onboarding analysis."""
    return lifecycle.build_plan_history(read_table(spark, data_dir, SUBSCRIPTIONS))


def subscription_trial_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial starts per month."""
    return lifecycle.count_monthly_trial_starts(
        read_table(spark, data_dir, SUBSCRIPTIONS)
    )


def subscription_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conversions, upgrades, downgrades and cancellations per year."""
    return lifecycle.compute_plan_transitions(
        read_table(spark, data_dir, SUBSCRIPTIONS)
    )


def subscription_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = date(REPORT_YEAR, 12, 31)
) -> DataFrame:
    """Return the plan mix as of the given date."""
    return lifecycle.compute_plan_mix(read_table(spark, data_dir, SUBSCRIPTIONS), as_of)


def subscription_upgrade_lag(
    spark: SparkSession, data_dir: str, bucket_days: int = 30
) -> DataFrame:
    """Return the distribution of days from first trial to annual plan."""
    return lifecycle.compute_upgrade_lag(
        read_table(spark, data_dir, SUBSCRIPTIONS), bucket_days
    )


def subscription_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date = date(2021, 4, 30),
    tariffs: Sequence[billing.Tariff] = billing.TARIFFS,
) -> DataFrame:
    """Write and return the billing ledger. Also write revenue per month and plan."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    subscriptions = read_table(spark, data_dir, SUBSCRIPTIONS)
    ledger = folder.write_table(
        "subscription_billing",
        billing.generate_charges(subscriptions, last_day, tariffs),
    )
    folder.write_table(
        "subscription_monthly_revenue", billing.compute_monthly_revenue(ledger)
    )
    return ledger
