"""Win-back nudges for users who are inactive after a failed first payment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyworks.functions.columns import holds
from tallyworks.functions.dates import seconds
from tallyworks.operators.lookup import join_dimension
from tallyworks.sources.workspace import stage


@dataclass(frozen=True)
class Nudge:
    """A message due `after_hours` after the failure, with optional cashback on the user's first successful payment."""

    name: str
    after_hours: int
    cashback: int = 0


NUDGES = (Nudge("retry_hint", 24), Nudge("cashback_offer", 72, cashback=5))


def get_due_winback_nudges(
    payments: DataFrame, nudges: Sequence[Nudge] = NUDGES
) -> DataFrame:
    """Return one row per due nudge for each user whose first payment failed.

    Nudges are evaluated as of the latest `txn_time` in `payments` and skipped if the user made another
    payment before the due time.
    """
    is_success = col("transaction_status") == "Success"
    sort_key = struct("txn_time", "transaction_id")
    first_payment = F.min(
        struct(
            "txn_time",
            "transaction_id",
            "receiver_id",
            "amount",
            is_success.alias("succeeded"),
        )
    )
    first_success_id = F.min(when(is_success, sort_key))["transaction_id"]
    users = payments.groupBy("sender_id").agg(
        first_payment.alias("first"), first_success_id.alias("next_success_id")
    )
    failed_first_users = stage(users.filter(~col("first.succeeded")))

    payment_times = payments.select("sender_id", "transaction_id", "txn_time")
    first_payment_ids = failed_first_users.select(
        "sender_id", col("first.transaction_id").alias("first_id")
    )
    cohort_payments = join_dimension(
        payment_times,
        first_payment_ids,
        ["sender_id"],
        spread_by="transaction_id",
        how="inner",
    )
    repeat_payments = cohort_payments.filter(col("transaction_id") != col("first_id"))
    second_payment_times = repeat_payments.groupBy("sender_id").agg(
        F.min("txn_time").alias("returned_at")
    )

    nudge_structs = (
        struct(
            lit(nudge.name).alias("nudge"),
            (col("first.txn_time") + seconds(3600 * nudge.after_hours)).alias("due_at"),
            when(col("next_success_id").isNotNull(), nudge.cashback)
            .otherwise(0)
            .alias("cashback"),
        )
        for nudge in nudges
    )
    scheduled_nudges = failed_first_users.join(
        second_payment_times, "sender_id", "left"
    ).select("*", inline(array(*nudge_structs)))
    latest_txn_time = payments.agg(F.max("txn_time")).scalar()
    return scheduled_nudges.filter(
        (col("due_at") <= latest_txn_time) & ~holds(col("returned_at") < col("due_at"))
    ).select(
        "sender_id",
        "nudge",
        "due_at",
        col("first.transaction_id").alias("failed_transaction_id"),
        "first.receiver_id",
        "first.amount",
        "next_success_id",
        "cashback",
    )
