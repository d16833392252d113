"""The compliance review queue of customers and their required actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyworks.functions.columns import sums
from tallyworks.functions.numeric import or_zero
from tallyworks.plans.accounts import ledger
from tallyworks.plans.compliance.detectors import StructuringRule
from tallyworks.plans.compliance.monitoring import UNRESOLVED_STATUSES

ACTIONS = ("file_report", "enrich_profile", "refresh_kyc")
# Assume the highest risk rating until a customer has a profile.
DEFAULT_RISK_RATING = "High"


def build_review_queue(
    feed: DataFrame,
    profiles: DataFrame,
    alerts: DataFrame,
    rule: StructuringRule = StructuringRule(),
) -> DataFrame:
    """Return customers who trigger the structuring rule, have no risk profile or have incomplete KYC."""
    unresolved_counts = (
        alerts.filter(col("alert_status").isin(*UNRESOLVED_STATUSES))
        .groupBy("transaction_id")
        .count()
    )
    # Both sides are already partitioned by transaction_id, so this join needs no extra shuffle.
    daily_totals = (
        ledger.customer_transactions(
            feed.withColumn("split", rule.qualifies()), "booked_on", "split"
        )
        .join(unresolved_counts, "transaction_id", "left")
        .groupBy("customer_id", "booked_on")
        .agg(
            count("*").alias("transactions"),
            or_zero(F.sum("count")).alias("unresolved_alerts"),
            count_if("split").alias("split"),
        )
    )
    customer_totals = (
        daily_totals.withColumn("in_span", F.sum("split").over(rule.span()))
        .groupBy("customer_id")
        .agg(
            *sums("transactions", "unresolved_alerts"),
            (F.max("in_span") >= rule.min_count).alias("file_report")
        )
    )

    profile_lookup = profiles.select(
        "customer_id", "risk_rating", "kyc_status", lit(True).alias("has_profile")
    )
    no_profile = col("has_profile").isNull()
    queue = customer_totals.join(profile_lookup, "customer_id", "left").select(
        "customer_id",
        when(no_profile, DEFAULT_RISK_RATING)
        .otherwise(col("risk_rating"))
        .alias("risk_rating"),
        "kyc_status",
        "transactions",
        "unresolved_alerts",
        "file_report",
        no_profile.alias("enrich_profile"),
        (~no_profile & ~col("kyc_status").eqNullSafe("Complete")).alias("refresh_kyc"),
    )
    return queue.filter(greatest(*ACTIONS))


def action_counts(queue: DataFrame) -> DataFrame:
    """Count queued customers and their transactions per action, including actions with no customers."""
    totals = (
        struct(
            lit(action).alias("action"),
            count_if(action).alias("customers"),
            or_zero(F.sum(when(col(action), col("transactions")))).alias(
                "transactions"
            ),
        )
        for action in ACTIONS
    )
    return queue.agg(array(*totals).alias("totals")).select(inline("totals"))
