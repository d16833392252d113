"""Data quality jobs over the bank's reporting feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.quality import audit
from tallyworks.plans.quality.validation import FLAG_COLUMNS, DEDUP_KEY, validate_feed
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import BANK_TRANSACTIONS, RISK_PROFILES
from tallyworks.sources.workspace import checkpoint, run_concurrently


def _run_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Validate the feed once and derive every output from the written rows. Return those rows and their audit log."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    feed = read_table(spark, data_dir, BANK_TRANSACTIONS)
    customers = read_table(spark, data_dir, RISK_PROFILES)
    validated = folder.write_table(
        "validated_transactions", validate_feed(feed, customers)
    )
    audit_log, _, _ = run_concurrently(
        spark,
        lambda: checkpoint(audit.audit_log(validated)),
        lambda: folder.write_table(
            "quality_scorecard", audit.build_quality_scorecard(validated)
        ),
        lambda: folder.write_csv(
            "clean_transactions", validated.select(*feed.columns, *FLAG_COLUMNS)
        ),
    )
    folder.write_csv("audit_log", audit_log)
    return validated, audit_log


def dq_clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated feed with dates and channels normalized and remaining issues flagged.

    Writes the cleaned rows as CSV, along with their audit log and scorecard.
    """
    validated, _ = _run_validation(spark, data_dir, output_dir)
    return validated.select(
        "line_no", *DEDUP_KEY, "category", "transaction_status", "memo", *FLAG_COLUMNS
    )


def dq_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the feed as in `dq_clean_transactions` and return the per-rule audit log for that run."""
    _, audit_log = _run_validation(spark, data_dir, output_dir)
    return audit_log


def dq_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return issue counts and quality scores before and after cleaning, without writing the cleaned rows."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    feed = read_table(spark, data_dir, BANK_TRANSACTIONS).select("line_no", *DEDUP_KEY)
    validated = validate_feed(feed, read_table(spark, data_dir, RISK_PROFILES))
    scorecard = folder.write_table(
        "quality_scorecard", audit.build_quality_scorecard(validated)
    )
    folder.write_csv("quality_issue_changes", audit.compute_issue_changes(scorecard))
    return scorecard
