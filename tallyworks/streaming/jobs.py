"""Streaming jobs. Each incrementally processes files added since its last run and returns its output table.

Checkpoints and state are stored in `output_dir`: pass the same directory again to resume. If omitted, the job
starts from scratch in a temporary directory. With `poll_seconds`, a job keeps running and polls for new files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.compliance.detectors import StructuringRule
from tallyworks.plans.fraud.rates import compute_daily_totals
from tallyworks.plans.subscriptions.lifecycle import get_current_plans
from tallyworks.sources.readers import read_stream
from tallyworks.sources.schemas import (
    BANK_TRANSACTIONS,
    SUBSCRIPTIONS,
    UPI_TRANSACTIONS,
)
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming import monitors, retry_alerts, structuring_alerts

Sink = Callable[[DataFrame, int], None]


def _with_cached_batch(sink: Sink) -> Sink:
    """Wrap a sink to cache each micro-batch, avoiding recomputation when the sink reads it more than once."""

    def cached_sink(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            sink(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return cached_sink


def _run_stream(
    stream_df: DataFrame, sink: Sink, table_path: str, poll_seconds: int | None
) -> None:
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", f"{table_path}/_progress"
    ).start().awaitTermination()


def stream_daily_fraud_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the daily payment count, fraud count and fraud rate."""
    table = monitors.daily_fraud_table(spark, output_dir or new_scratch_path(spark))
    payments = read_stream(spark, data_dir, UPI_TRANSACTIONS, files_per_batch)
    _run_stream(compute_daily_totals(payments), table.upsert, table.path, poll_seconds)
    return table.read()


def stream_current_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each subscriber's current plan. A late-arriving change never overwrites a newer one."""
    table = monitors.current_plan_table(spark, output_dir or new_scratch_path(spark))
    subscriptions = read_stream(spark, data_dir, SUBSCRIPTIONS, files_per_batch)
    # The table's merge function already combines each customer's versions, so the stream itself is stateless.
    _run_stream(
        subscriptions,
        lambda df, batch_id: table.upsert(get_current_plans(df), batch_id),
        table.path,
        poll_seconds,
    )
    return table.read()


def stream_structuring_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    rule: StructuringRule = StructuringRule(),
) -> DataFrame:
    """Upsert one alert for each customer who splits payments to stay under the reporting threshold."""
    table = monitors.structuring_table(spark, output_dir or new_scratch_path(spark))
    transactions = read_stream(spark, data_dir, BANK_TRANSACTIONS, files_per_batch)
    payments = structuring_alerts.filter_suspicious_payments(transactions, rule)
    _run_stream(
        payments,
        _with_cached_batch(partial(structuring_alerts.add_batch, table, rule)),
        table.path,
        poll_seconds,
    )
    return table.read()


def stream_retry_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write one alert for each successful payment that quickly follows a failed one to the same receiver."""
    store = retry_alerts.RetryAlertStore(spark, output_dir or new_scratch_path(spark))
    payments = read_stream(spark, data_dir, UPI_TRANSACTIONS, files_per_batch)
    _run_stream(
        retry_alerts.attempts(payments),
        _with_cached_batch(store.add_batch),
        store.path,
        poll_seconds,
    )
    return store.read()
