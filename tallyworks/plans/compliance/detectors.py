"""Detect structuring, duplicate postings and orphan alerts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_date, when

from tallyworks.functions.numeric import MONEY_TOTAL_TYPE
from tallyworks.functions.text import canonical_label, has_text
from tallyworks.operators.dedup import find_duplicate_candidates
from tallyworks.operators.lookup import join_dimension
from tallyworks.plans.accounts import ledger
from tallyworks.sources.workspace import stage


@dataclass(frozen=True)
class StructuringRule:
    """Flags at least `min_count` cash or wire payments just under the reporting limit within `days` days."""

    lowest_amount: int = 9000
    reporting_limit: int = 10000
    channels: Sequence[str] = ("Cash", "NEFT")
    days: int = 7
    min_count: int = 4

    def qualifies(self) -> Column:
        """Return a predicate for records that match the rule's amount range and channels and have a customer ID."""
        in_range = (col("amount") >= self.lowest_amount) & (
            col("amount") < self.reporting_limit
        )
        return (
            in_range
            & canonical_label("channel", self.channels).isNotNull()
            & has_text("customer_id")
        )

    def span(self) -> WindowSpec:
        """Return a rolling window over a customer's daily totals, covering `days` days through the current day."""
        return (
            Window.partitionBy("customer_id")
            .orderBy(unix_date("booked_on"))
            .rangeBetween(1 - self.days, 0)
        )


def structuring(
    feed: DataFrame, rule: StructuringRule = StructuringRule()
) -> DataFrame:
    """Return each customer and end date whose rolling window of daily totals triggers the rule."""
    # A transaction qualifies based on its first record, so keep non-qualifying records (IDs only) for deduplication.
    flagged = feed.withColumn(
        "payment", when(rule.qualifies(), struct("customer_id", "booked_on", "amount"))
    )
    daily_totals = (
        ledger.transactions(flagged, "payment")
        .filter(col("payment").isNotNull())
        .select("payment.*")
        .groupBy("customer_id", "booked_on")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    rolling_window = rule.span()
    rolling_totals = daily_totals.select(
        "customer_id",
        col("booked_on").alias("span_end"),
        F.sum("payments").over(rolling_window).alias("txn_count"),
        F.sum("amount")
        .over(rolling_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_amount"),
        F.min("booked_on").over(rolling_window).alias("first_day"),
    )
    return rolling_totals.filter(col("txn_count") >= rule.min_count)


def find_duplicate_postings(feed: DataFrame) -> DataFrame:
    """Find transactions with the same customer, date and amount, flagging all but the lowest ID with `is_surplus`."""
    dedup_keys = ["amount", "booked_on", "customer_id"]
    postings = ledger.customer_transactions(feed, "booked_on", "amount").filter(
        col("amount").isNotNull()
    )
    # Duplicates are rare, so prefilter to candidates to avoid shuffling the full ledger on both sides of the join.
    candidates = stage(
        find_duplicate_candidates(
            postings, dedup_keys, spread_by="transaction_id", sample_from=feed
        )
    )
    duplicate_groups = (
        candidates.groupBy(*dedup_keys)
        .agg(
            count("*").alias("group_size"),
            F.min("transaction_id").alias("kept_transaction_id"),
        )
        .filter(col("group_size") > 1)
    )
    duplicates = join_dimension(
        candidates,
        duplicate_groups,
        dedup_keys,
        spread_by="transaction_id",
        how="inner",
    )
    return duplicates.select(
        *postings.columns, "group_size", "kept_transaction_id"
    ).withColumn("is_surplus", col("transaction_id") != col("kept_transaction_id"))


def find_orphan_alerts(alerts: DataFrame, feed: DataFrame) -> DataFrame:
    """Find alerts whose transaction ID is null or missing from the feed."""
    transaction_ids = feed.select("transaction_id").distinct()
    orphans = join_dimension(
        alerts,
        transaction_ids,
        ["transaction_id"],
        spread_by="alert_id",
        how="left_anti",
    )
    reason = when(col("transaction_id").isNull(), "no id").otherwise("unknown id")
    return orphans.select(
        "alert_id",
        "transaction_id",
        "alert_type",
        "alert_date",
        "alert_status",
        reason.alias("reason"),
    )
