"""Data storage demand by region, where each customer's quota is based on their balance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number

from tallyworks.functions.columns import alias_columns, sums
from tallyworks.functions.numeric import MONEY_TOTAL_TYPE, money_total
from tallyworks.operators.reshape import fill_grid
from tallyworks.plans.accounts import ledger
from tallyworks.plans.accounts.balances import signed_amount


def daily_demand(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute accounts to date, funded accounts and the sum of positive balances by region and booking date.

    Computes deltas for each customer's active days and takes a running total per region, which avoids
    generating customer rows for inactive days.
    """
    by_customer_day = ledger.customer_transactions(
        feed, "booked_on", "txn_type", "amount"
    ).groupBy("customer_id", col("booked_on").alias("balance_date"))
    customer_window = Window.partitionBy("customer_id").orderBy("balance_date")
    closing_balance = F.sum("change").over(customer_window)
    opening_balance = closing_balance - col("change")
    deltas = {
        "accounts": (row_number().over(customer_window) == 1).cast("int"),
        "funded_accounts": (closing_balance > 0).cast("int")
        - (opening_balance > 0).cast("int"),
        "storage_units": greatest(closing_balance, lit(0))
        - greatest(opening_balance, lit(0)),
    }
    regional_deltas = (
        by_customer_day.agg(money_total(signed_amount()).alias("change"))
        .select("customer_id", "balance_date", *alias_columns(deltas))
        .join(profiles.select("customer_id", "bank_region"), "customer_id", "left")
        .groupBy("balance_date", "bank_region")
        .agg(*sums(*deltas))
    )
    cumulative_window = Window.partitionBy("bank_region").orderBy("balance_date")
    demand = fill_grid(regional_deltas, ["balance_date"], across="bank_region").select(
        "bank_region",
        "balance_date",
        *(F.sum(name).over(cumulative_window).alias(name) for name in deltas)
    )
    return demand.withColumn(
        "storage_units", col("storage_units").cast(MONEY_TOTAL_TYPE)
    )
