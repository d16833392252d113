"""Compliance jobs that read the bank's transaction feed, customer master data and AML alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.compliance import detectors, monitoring, reports, review_queue
from tallyworks.plans.compliance.detectors import StructuringRule
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import AML_ALERTS, BANK_TRANSACTIONS, RISK_PROFILES


def _read_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BANK_TRANSACTIONS)


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AML_ALERTS)


def aml_consolidated_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the monitoring table of transactions enriched with profile, alert and data quality flag.

    Also writes transaction counts per flag and the dashboard summary.
    """
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    profiles = read_table(spark, data_dir, RISK_PROFILES)
    alerts = _alerts(spark, data_dir)
    view = folder.write_table(
        "aml_consolidated_view",
        monitoring.consolidated_view(
            _read_transaction_feed(spark, data_dir), profiles, alerts
        ),
    )
    folder.publish(
        {
            "aml_flag_counts": monitoring.flag_counts(view),
            "aml_headline_counts": monitoring.dashboard_summary(view, profiles, alerts),
        }
    )
    return view


def aml_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting transactions, alerts, unresolved and structuring alerts, and high-risk customers."""
    transactions = (
        _read_transaction_feed(spark, data_dir).select("transaction_id").distinct()
    )
    profiles = read_table(spark, data_dir, RISK_PROFILES)
    return monitoring.dashboard_summary(
        transactions, profiles, _alerts(spark, data_dir)
    )


def aml_weekly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2026, 1, 1),
) -> DataFrame:
    """Write and return the weekly alert report. Also writes the week with the most structuring alerts."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    report = reports.weekly_report(
        _read_transaction_feed(spark, data_dir), _alerts(spark, data_dir), first_day
    )
    saved_report = folder.write_table("aml_weekly_report", report)
    folder.write_table(
        "aml_peak_structuring_week", reports.peak_structuring_week(saved_report)
    )
    return saved_report


def aml_monthly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly alert report with month-over-month changes."""
    report = reports.monthly_report(
        _read_transaction_feed(spark, data_dir), _alerts(spark, data_dir)
    )
    return OutputFolder.for_data(spark, data_dir, output_dir).write_table(
        "aml_monthly_report", report
    )


def aml_alert_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert handling metrics by alert type and month, including totals."""
    return reports.alert_scorecard(_alerts(spark, data_dir))


def aml_structuring(
    spark: SparkSession, data_dir: str, rule: StructuringRule = StructuringRule()
) -> DataFrame:
    """Detect customers who split cash or wire payments to stay under the reporting limit."""
    return detectors.structuring(_read_transaction_feed(spark, data_dir), rule)


def aml_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate postings with different transaction IDs and identify which to keep."""
    return detectors.find_duplicate_postings(_read_transaction_feed(spark, data_dir))


def aml_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that cannot be investigated because they have no matching transaction."""
    return detectors.find_orphan_alerts(
        _alerts(spark, data_dir), _read_transaction_feed(spark, data_dir)
    )


def aml_customer_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: StructuringRule = StructuringRule(),
) -> DataFrame:
    """Write and return the customers who need a structuring report, a risk profile or a KYC refresh.

    Also writes customer and transaction counts per action.
    """
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    profiles = read_table(spark, data_dir, RISK_PROFILES)
    queue = review_queue.build_review_queue(
        _read_transaction_feed(spark, data_dir),
        profiles,
        _alerts(spark, data_dir),
        rule,
    )
    saved_queue = folder.write_table("aml_customer_review_queue", queue)
    folder.write_table(
        "aml_review_action_counts", review_queue.action_counts(saved_queue)
    )
    return saved_queue
