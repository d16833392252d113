"""The consolidated monitoring view of transactions, customer profiles and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyworks.functions.columns import decode, sums
from tallyworks.operators.dedup import keep_first
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.accounts import ledger

# Data quality flags for transactions with no risk profile or with a know-your-customer (KYC) issue.
NO_PROFILE_FLAG = "CRITICAL: No Risk Profile"
KYC_FLAGS = {
    "Missing": "WARN: Missing KYC",
    "Expired": "WARN: KYC Expired",
    "Pending": "INFO: KYC Pending",
}
UNRESOLVED_STATUSES = ("Open", "Escalated")


def consolidated_view(
    feed: DataFrame, profiles: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Enrich each transaction with its customer profile, first alert, alert count and data quality flag."""
    linked_alerts = alerts.filter(col("transaction_id").isNotNull()).drop(
        "alert_status"
    )
    first_alerts = keep_first(
        linked_alerts, ["transaction_id"], ["alert_id"], count_as="alert_count"
    )
    # Both sides are already partitioned by transaction_id, so this join needs no extra shuffle.
    with_alerts = ledger.transactions(feed, "customer_id", "booked_on", "amount").join(
        first_alerts, "transaction_id", "left"
    )
    customers = profiles.select(
        "customer_id",
        "risk_rating",
        "kyc_status",
        "customer_segment",
        "account_age_months",
    ).withColumn("has_profile", lit(True))
    enriched = join_dimension(
        with_alerts,
        customers,
        ["customer_id"],
        spread_by="transaction_id",
        sample_from=feed,
    )

    no_profile = col("has_profile").isNull()
    kyc_status = coalesce("kyc_status", lit("Missing"))
    return enriched.select(
        "transaction_id",
        "customer_id",
        "booked_on",
        "amount",
        when(no_profile, "Not Found")
        .otherwise(col("risk_rating"))
        .alias("risk_rating"),
        kyc_status.alias("kyc_status"),
        when(no_profile, "Unknown")
        .otherwise(col("customer_segment"))
        .alias("customer_segment"),
        "account_age_months",
        coalesce("alert_count", lit(0)).alias("alert_count"),
        coalesce("alert_id", lit("No Alert")).alias("alert_id"),
        "alert_type",
        "alert_date",
        "resolution_days",
        when(no_profile, NO_PROFILE_FLAG)
        .otherwise(decode(kyc_status, KYC_FLAGS, "OK"))
        .alias("dq_flag"),
    )


def flag_counts(view: DataFrame) -> DataFrame:
    """Count transactions by data quality flag."""
    return view.groupBy("dq_flag").agg(count("*").alias("transactions"))


def dashboard_summary(
    transactions: DataFrame, profiles: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return a one-row summary for the compliance dashboard. `transactions` must have one row per transaction."""
    counts = union_by_name(
        transactions.agg(count("*").alias("transactions")),
        alerts.agg(
            count("*").alias("alerts"),
            count_if(col("alert_status").isin(*UNRESOLVED_STATUSES)).alias(
                "unresolved_alerts"
            ),
            count_if(col("alert_type") == "Structuring").alias("structuring_alerts"),
        ),
        profiles.agg(
            count_if(col("risk_rating") == "High").alias("high_risk_customers")
        ),
    )
    return counts.agg(*sums(*counts.columns))
