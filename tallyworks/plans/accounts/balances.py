"""Balances and activity per customer and month. Window functions run only on monthly customer aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    last_day,
    lead,
    row_number,
    when,
)

from tallyworks.functions.columns import first_match, alias_columns
from tallyworks.functions.dates import month_from_number, month_number, month_start
from tallyworks.functions.numeric import (
    MONEY_TOTAL_TYPE,
    decimal_mean,
    money_total,
    or_zero,
    percent,
)
from tallyworks.functions.text import has_text
from tallyworks.operators.reshape import fill_periods
from tallyworks.plans.accounts import ledger

CREDIT_TYPES = ("deposit",)
DEBIT_TYPES = ("purchase", "withdrawal")


def signed_amount() -> Column:
    """Return the amount for credits, the negated amount for debits, and null otherwise."""
    txn_type = col("txn_type")
    amount = col("amount")
    return first_match(
        [(txn_type.isin(*CREDIT_TYPES), amount), (txn_type.isin(*DEBIT_TYPES), -amount)]
    )


def monthly_flows(feed: DataFrame) -> DataFrame:
    """Aggregate transaction count and net change by customer and `month` number, for active months only."""
    return (
        ledger.customer_transactions(feed, "booked_on", "txn_type", "amount")
        .groupBy("customer_id", month_number("booked_on").alias("month"))
        .agg(
            count("*").alias("transactions"),
            money_total(signed_amount()).alias("monthly_change"),
        )
    )


def monthly_balances(flows: DataFrame) -> DataFrame:
    """Compute each customer's net change and closing balance for every feed month, including inactive months."""
    cumulative_window = Window.partitionBy("customer_id").orderBy("month")
    return fill_periods(flows, "month", keys=["customer_id"]).select(
        "customer_id",
        last_day(month_from_number("month")).alias("month_end"),
        "transactions",
        "monthly_change",
        F.sum("monthly_change")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("closing_balance"),
    )


def balance_transitions(flows: DataFrame, margin_pct: int = 5) -> DataFrame:
    """Return a one-row summary of closing balance changes from each customer's first month to the next."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    next_month_is_active = lead("month").over(customer_window) == col("month") + 1
    next_change = or_zero(
        when(next_month_is_active, lead("monthly_change").over(customer_window))
    )
    balances = flows.select(
        row_number().over(customer_window).alias("month_no"),
        col("monthly_change").alias("first"),
        (col("monthly_change") + next_change).alias("second"),
    ).filter(col("month_no") == 1)

    first_balance = col("first")
    second_balance = col("second")
    conditions = {
        "negative_first_pct": first_balance < 0,
        "positive_first_pct": first_balance > 0,
        "grew_pct": (first_balance > 0)
        & (second_balance * 100 > first_balance * (100 + margin_pct)),
        "shrank_pct": (first_balance > 0)
        & (second_balance * 100 < first_balance * (100 - margin_pct)),
        "turned_negative_pct": (first_balance > 0) & (second_balance < 0),
    }
    percentages = {
        name: percent(count_if(condition), count("*"))
        for name, condition in conditions.items()
    }
    return balances.agg(count("*").alias("customers"), *alias_columns(percentages))


def activity_summary(feed: DataFrame, by_month: bool) -> DataFrame:
    """Compute totals by transaction type, per-depositor averages and active customer counts, monthly or overall."""
    period_columns = {"month_start": month_start("booked_on")} if by_month else {}
    txn_types = (*CREDIT_TYPES, *DEBIT_TYPES)
    amounts = {
        txn_type: when(col("txn_type") == txn_type, col("amount"))
        for txn_type in txn_types
    }
    counts = {
        f"{txn_type}s": count_if(col("txn_type") == txn_type) for txn_type in txn_types
    }
    totals = {f"{txn_type}_amount": F.sum(amounts[txn_type]) for txn_type in txn_types}
    customer_totals = (
        ledger.transactions(feed, "customer_id", "booked_on", "txn_type", "amount")
        .groupBy(*alias_columns(period_columns), "customer_id")
        .agg(
            *alias_columns(counts),
            *alias_columns(totals),
            decimal_mean(amounts["deposit"]).alias("mean_deposit"),
        )
    )

    is_depositor = has_text("customer_id") & (col("deposits") > 0)
    is_active = (
        is_depositor
        & (col("deposits") > 1)
        & (col("purchases") + col("withdrawals") > 0)
    )
    return customer_totals.groupBy(*period_columns).agg(
        *(or_zero(F.sum(name)).alias(name) for name in counts),
        *(money_total(name).alias(name) for name in totals),
        count_if(is_depositor).alias("depositors"),
        avg(when(is_depositor, col("deposits"))).alias("avg_deposit_count"),
        avg(when(is_depositor, col("mean_deposit"))).alias("avg_deposit_amount"),
        count_if(is_active).alias("active_customers"),
    )
