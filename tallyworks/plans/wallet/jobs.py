"""User analytics jobs for wallet payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.wallet import journeys
from tallyworks.plans.wallet.nudges import NUDGES, Nudge, get_due_winback_nudges
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import UPI_TRANSACTIONS


def user_journey_funnel(
    spark: SparkSession, data_dir: str, active_payments: int = 3, active_days: int = 30
) -> DataFrame:
    """Return the conversion funnel from first payment to second payment to active use."""
    return journeys.build_journey_funnel(
        read_table(spark, data_dir, UPI_TRANSACTIONS), active_payments, active_days
    )


def retention_after_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user retention after successful and failed first payments."""
    return journeys.compute_retention_by_first_outcome(
        read_table(spark, data_dir, UPI_TRANSACTIONS)
    )


def payment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall, first-use and repeat-use failure rates by payment type and age group."""
    return journeys.compute_failure_rates(read_table(spark, data_dir, UPI_TRANSACTIONS))


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of users who have used each app feature at least once."""
    return journeys.feature_adoption(read_table(spark, data_dir, UPI_TRANSACTIONS))


def age_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment metrics across age cohorts."""
    return journeys.summarize_age_cohorts(read_table(spark, data_dir, UPI_TRANSACTIONS))


def wallet_winback_nudges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    nudges: Sequence[Nudge] = NUDGES,
) -> DataFrame:
    """Write and return the win-back nudges due for users who were inactive after a failed first payment."""
    due_nudges = get_due_winback_nudges(
        read_table(spark, data_dir, UPI_TRANSACTIONS), nudges
    )
    return OutputFolder.for_data(spark, data_dir, output_dir).write_table(
        "wallet_winback_nudges", due_nudges
    )
