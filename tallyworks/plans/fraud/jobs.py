"""Fraud analytics jobs for wallet payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.plans.fraud import rates, risk_model, rules
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import UPI_TRANSACTIONS
from tallyworks.sources.workspace import checkpoint


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPI_TRANSACTIONS)


def fraud_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, date range and fraud totals of the payment history."""
    return rates.summarize_fraud(
        rates.compute_segment_totals(_read_payments(spark, data_dir))
    )


def fraud_rate_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute fraud rates by time of day, app, payment type and device.

    Writes the profile along with the fraud overview, which serves as its baseline.
    """
    segments = checkpoint(rates.compute_segment_totals(_read_payments(spark, data_dir)))
    tables = {
        "fraud_rate_profile": rates.compute_rates_by_segment(segments),
        "fraud_overview": rates.summarize_fraud(segments),
    }
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "fraud_rate_profile"
    ]


def fraud_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by amount band, to detect amounts structured to stay just below a limit."""
    return rates.compute_rates_by_amount_band(_read_payments(spark, data_dir))


def fraud_amount_histogram(
    spark: SparkSession, data_dir: str, width: int = 500
) -> DataFrame:
    """Build a histogram of amounts for all payments and for fraudulent payments."""
    return rates.build_amount_histogram(_read_payments(spark, data_dir), width)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles for fraudulent and legitimate payments in one pass using mergeable sketches."""
    return rates.estimate_amount_percentiles(_read_payments(spark, data_dir))


def fraud_new_receiver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud risk of payments to new and known receivers."""
    return rates.compute_new_receiver_odds(_read_payments(spark, data_dir))


def fraud_city_pairs(
    spark: SparkSession, data_dir: str, min_payments: int = 20, count: int = 20
) -> DataFrame:
    """Return the highest-risk city pairs among those that meet the `min_payments` threshold."""
    return rates.get_riskiest_city_pairs(
        _read_payments(spark, data_dir), min_payments, count
    )


def fraud_type_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payment counts and amounts by fraud type and payment type, including a grand total."""
    return rates.compute_type_subtotals(_read_payments(spark, data_dir))


def fraud_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fraud type's share of confirmed cases."""
    return rates.compute_fraud_type_shares(_read_payments(spark, data_dir))


def fraud_hour_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekday-by-hour matrix of fraud rates for a heatmap."""
    return rates.build_hour_weekday_matrix(_read_payments(spark, data_dir))


def fraud_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly fraud rate to show seasonal spikes."""
    return rates.compute_monthly_trend(_read_payments(spark, data_dir))


def fraud_rolling_rate(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """The daily fraud rate with its moving average."""
    return rates.compute_rolling_rate(_read_payments(spark, data_dir), days)


def fraud_rule_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments flagged for review by at least one fraud rule."""
    rule_names = [
        "late_large",
        "new_large",
        "limit_dodge",
        "quick_retry",
        "risky_device",
    ]
    flagged_payments = rules.flag_payments_for_review(_read_payments(spark, data_dir))
    return flagged_payments.select(
        "transaction_id", "sender_id", "txn_time", "amount", *rule_names, "rules_hit"
    )


def fraud_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fraud rule against the labelled payment history."""
    return rules.backtest_rules(_read_payments(spark, data_dir))


def fraud_retry_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud by sequence of failed and successful payment attempts."""
    return rules.summarize_retry_patterns(_read_payments(spark, data_dir))


def fraud_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Score fraud risk for payments on or after `score_from`, using a model trained only on earlier payments."""
    payments = _read_payments(spark, data_dir)
    in_training_period = col("txn_time") < lit(score_from).cast("timestamp_ntz")
    scorecard = risk_model.fit_scorecard(payments.filter(in_training_period))
    return scorecard.score(payments.filter(~in_training_period)).select(
        "transaction_id", "risk_score", "is_fraud"
    )
