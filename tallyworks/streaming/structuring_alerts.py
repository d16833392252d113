"""Streaming structuring alerts that handle late-arriving and duplicate payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_distinct, date_add, explode

from tallyworks.operators.lookup import join_dimension
from tallyworks.plans.compliance.detectors import StructuringRule
from tallyworks.streaming.history import HistoryTable
from tallyworks.streaming.upsert_table import UpsertTable


def filter_suspicious_payments(
    transactions: DataFrame, rule: StructuringRule
) -> DataFrame:
    """Filter to transactions that match the rule, and select the columns needed to count them."""
    return transactions.filter(rule.qualifies()).select(
        "customer_id", "transaction_id", "booked_on"
    )


def add_batch(
    alerts: UpsertTable, rule: StructuringRule, batch: DataFrame, batch_id: int
) -> None:
    """Recount the sliding windows affected by a batch from `filter_suspicious_payments`, and upsert the alerts.

    Other windows may be only partially loaded and so undercounted. The table's merge ignores those lower counts.
    """
    history = HistoryTable(f"{alerts.path}/history", "booked_on")
    payments = batch.distinct()
    in_range_df = history.near(batch, days=rule.days - 1)
    history_df = join_dimension(
        in_range_df,
        batch.select("customer_id").distinct(),
        ["customer_id"],
        "transaction_id",
        "left_semi",
    )
    window_ends = array(*(date_add("booked_on", offset) for offset in range(rule.days)))
    window_counts = (
        payments.unionByName(history_df)
        .withColumn("first_alert_day", explode(window_ends))
        .groupBy("customer_id", "first_alert_day")
        .agg(count_distinct("transaction_id").alias("peak_count"))
    )
    alerts.upsert(window_counts.filter(col("peak_count") >= rule.min_count), batch_id)
    history.append(payments, batch_id)
