"""Account jobs that read the bank's reporting feed and customer master data."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.accounts import balances, nodes, storage
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import BANK_TRANSACTIONS, RISK_PROFILES
from tallyworks.sources.workspace import stage


def account_monthly_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each customer's monthly net change and closing balance."""
    flows = stage(
        balances.monthly_flows(read_table(spark, data_dir, BANK_TRANSACTIONS))
    )
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return folder.write_table(
        "account_monthly_statement", balances.monthly_balances(flows)
    )


def account_balance_transitions(
    spark: SparkSession, data_dir: str, margin_pct: int = 5
) -> DataFrame:
    """Return the percentages of customers whose balance grew, shrank or turned negative after their first month."""
    flows = balances.monthly_flows(read_table(spark, data_dir, BANK_TRANSACTIONS))
    return balances.balance_transitions(flows, margin_pct)


def account_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deposits, purchases, withdrawals and active customers by month."""
    return balances.activity_summary(
        read_table(spark, data_dir, BANK_TRANSACTIONS), by_month=True
    )


def account_overall_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per transaction type and the typical depositor over the whole history."""
    return balances.activity_summary(
        read_table(spark, data_dir, BANK_TRANSACTIONS), by_month=False
    )


def node_reallocation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts, storage node counts and node allocation durations by region."""
    return nodes.reallocation_stats(read_table(spark, data_dir, RISK_PROFILES))


def account_storage_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each region's daily data storage demand from customers with a positive balance."""
    feed = read_table(spark, data_dir, BANK_TRANSACTIONS)
    profiles = read_table(spark, data_dir, RISK_PROFILES)
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return folder.write_table(
        "account_storage_demand", storage.daily_demand(feed, profiles)
    )
