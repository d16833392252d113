"""Streaming quick-retry alerts for out-of-order data: a failure may arrive any time before or after its retry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, lit

from tallyworks.operators.lookup import join_dimension
from tallyworks.plans.fraud.rules import with_quick_retry
from tallyworks.sources.readers import read_existing
from tallyworks.sources.schemas import UPI_TRANSACTIONS
from tallyworks.streaming.append_log import AppendLog
from tallyworks.streaming.history import HistoryTable

ALERT_COLUMNS = ("transaction_id", "sender_id", "receiver_id", "txn_time", "amount")


def attempts(payments: DataFrame) -> DataFrame:
    """Filter to successful or failed payments with a receiver, and select the columns needed to detect retries."""
    is_candidate = (
        col("transaction_status").isin("Success", "Failed")
        & col("receiver_id").isNotNull()
    )
    return payments.filter(is_candidate).select(*ALERT_COLUMNS, "transaction_status")


def _find_alerts(attempts_df: DataFrame) -> DataFrame:
    return with_quick_retry(attempts_df).filter("quick_retry").select(*ALERT_COLUMNS)


def _find_new_alerts(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return alerts across the batch and its history, excluding those already raised by `history_df` alone."""
    is_stored = col("stored")
    transaction_id = col("transaction_id")
    attempts_df = batch_df.withColumn("stored", lit(False)).unionByName(
        history_df.withColumn("stored", lit(True))
    )
    alerts = with_quick_retry(
        attempts_df, among={"after_stored_failure": is_stored}
    ).filter("quick_retry")
    # An earlier batch already alerted on any stored success after a stored failure, so skip its duplicates too.
    is_prior_alert = (
        is_stored & col("after_stored_failure") & transaction_id.isNotNull()
    )
    already_written = bool_or(is_prior_alert).over(Window.partitionBy(transaction_id))
    return (
        alerts.withColumn("written", already_written)
        .filter(~col("written"))
        .select(*ALERT_COLUMNS)
    )


@dataclass(frozen=True)
class RetryAlertStore:
    """Stores alerts and payment attempt history in a job's output directory. Batch writes are idempotent."""

    spark: SparkSession
    output_dir: str

    @property
    def path(self) -> str:
        """The root directory of this store."""
        return f"{self.output_dir}/retry_alerts"

    @property
    def _alerts(self) -> AppendLog:
        return AppendLog(self.spark, f"{self.path}/alerts")

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write new alerts for a batch of `attempts` and append the batch to history. Usable with `foreachBatch`."""
        history = HistoryTable(f"{self.path}/history", "txn_time")
        join_keys = ["sender_id", "receiver_id"]
        batch_keys = batch_df.select(*join_keys).distinct()
        history_df = join_dimension(
            history.near(batch_df, days=1),
            batch_keys,
            join_keys,
            "transaction_id",
            how="left_semi",
        )
        if batch_id > 0:
            history_df.persist()
        try:
            new_alerts = (
                _find_new_alerts(batch_df, history_df)
                if batch_id > 0
                else _find_alerts(batch_df)
            )
            self._alerts.append(new_alerts, batch_id)
        finally:
            history_df.unpersist()
        history.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return all committed alerts, one per successful retry."""
        schema = ", ".join(
            f"{name} {UPI_TRANSACTIONS.columns[name]}" for name in ALERT_COLUMNS
        )
        return read_existing(self.spark, self._alerts.folders(), schema)
