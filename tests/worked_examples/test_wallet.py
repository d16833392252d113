"""Worked examples for the wallet jobs.

User a makes three payment attempts within 30 days, and user b within 31.
User b pays again exactly when the win-back offer is due.
"""

import pytest

from tallyworks.sources.schemas import UPI_TRANSACTIONS
from tests.helpers import write_tables
from tests.worked_examples.examples import Example, parametrize_examples, make_rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    payments = make_rows(
        UPI_TRANSACTIONS,
        "transaction_id sender_id txn_time transaction_status transaction_type sender_age feature_used amount "
        "session_minutes",
        ("a3", "a", "2024-01-31 23:00", "Success", "P2P", 14, None, "30", 4.0),
        ("a2", "a", "2024-01-15 10:00", "Failed", "P2P", 14, "split", "20", None),
        ("a1", "a", "2024-01-01 10:00", "Success", "P2P", 14, "split", "10", 2.0),
        ("b1", "b", "2024-01-01 10:00", "Failed", "P2P", 15, "scan", "40", None),
        ("b2", "b", "2024-01-04 10:00", "Success", "P2P", 15, "split", "50", None),
        ("b3", "b", "2024-02-01 00:00", "Success", "P2P", 15, None, "60", None),
        ("c1", "c", "2024-01-30 12:00", "Pending", "Bill", None, None, "70", None),
        ("d1", "d", "2024-01-02 10:00", "Success", "Bill", 15, None, "50", None),
        receiver_id="shop",
    )
    return write_tables(
        tmp_path_factory.mktemp("wallet"), {"upi_transactions": payments}
    )


@parametrize_examples(
    Example("user_journey_funnel", [(4, 2, 1, 2, 1, 50, 50, 25, 50)]),
    Example(
        "retention_after_first_payment", [("success", 2, 1, 50), ("failure", 2, 1, 50)]
    ),
    Example("feature_adoption", [("split", 2, 50), ("scan", 1, 25)]),
    Example(
        "payment_failure_rates",
        [
            ("P2P", "11-14", 3, 1, 100 / 3, 0, 50),
            ("P2P", "15-19", 3, 1, 100 / 3, 100, 0),
            ("P2P", "all", 6, 2, 100 / 3, 50, 25),
            ("Bill", "unknown", 1, 1, 100, 100, None),
            ("Bill", "15-19", 1, 1, 0, 0, None),
            ("Bill", "all", 2, 2, 50, 50, None),
        ],
    ),
    Example(
        "age_cohort_comparison",
        [
            ("11-14", 1, 3, 20, 3, 200 / 3, 3),
            ("15-19", 2, 4, 50, None, 75, 2),
            ("unknown", 1, 1, 70, None, 0, 1),
        ],
    ),
    Example(
        "wallet_winback_nudges",
        [
            ("b", "retry_hint", "2024-01-02 10:00:00", "b1", "shop", 40, "b2", 0),
            ("b", "cashback_offer", "2024-01-04 10:00:00", "b1", "shop", 40, "b2", 5),
            ("c", "retry_hint", "2024-01-31 12:00:00", "c1", "shop", 70, None, 0),
        ],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, example):
    example.check(spark, data_dir)
