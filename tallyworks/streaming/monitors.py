"""Monitoring tables and the merge functions used to upsert into them.

Open a table with a job's output directory and call `read` to query it while the job runs. No monitor uses a
watermark, because late-arriving rows must never be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from tallyworks.streaming.upsert_table import UpsertTable


def daily_fraud_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the fraud table, keyed by day. Counts only grow, so the latest version has the most transactions."""

    def merge(versions: DataFrame) -> DataFrame:
        latest = max_by(struct(*versions.columns), "transactions")
        return versions.groupBy("txn_date").agg(latest.alias("day")).select("day.*")

    schema = "txn_date date, transactions bigint, frauds bigint, fraud_amount decimal(22,2), fraud_rate_pct double"
    return UpsertTable(spark, f"{output_dir}/daily_fraud_rate", schema, merge)


def current_plan_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the plan table, keyed by customer. Merging keeps the latest plan and the earliest start date."""

    def merge(versions: DataFrame) -> DataFrame:
        latest = F.max(struct("plan_since", "plan_code", "churned"))
        return versions.groupBy("customer_id").agg(
            latest["plan_code"].alias("plan_code"),
            latest["plan_since"].alias("plan_since"),
            F.min("first_start").alias("first_start"),
            latest["churned"].alias("churned"),
        )

    schema = "customer_id bigint, plan_code int, plan_since date, first_start date, churned boolean"
    return UpsertTable(spark, f"{output_dir}/current_plan", schema, merge)


def structuring_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the alert table, keyed by customer. Late rows can only make the date earlier or the count higher."""

    def merge(versions: DataFrame) -> DataFrame:
        return versions.groupBy("customer_id").agg(
            F.min("first_alert_day").alias("first_alert_day"),
            F.max("peak_count").alias("peak_count"),
        )

    schema = "customer_id string, first_alert_day date, peak_count bigint"
    return UpsertTable(spark, f"{output_dir}/structuring_alerts", schema, merge)
