"""Worked examples for the fraud jobs.

Covers amounts on band boundaries, retries after 299 and 300 seconds, a payment with a null fraud label,
and a month with no payments.
"""

import pytest

from tallyworks.sources.schemas import UPI_TRANSACTIONS
from tests.helpers import write_tables
from tests.worked_examples.examples import Example, parametrize_examples, make_rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    payments = make_rows(
        UPI_TRANSACTIONS,
        "transaction_id txn_time transaction_status amount is_fraud fraud_type is_new_receiver transaction_type "
        "upi_app sender_city receiver_city",
        (
            "1",
            "2024-01-01 04:59:00",
            "Failed",
            "2000.50",
            0,
            None,
            0,
            "P2P",
            "X",
            "A",
            "B",
        ),
        (
            "2",
            "2024-01-01 05:03:59",
            "Success",
            "10000.50",
            1,
            "Phishing",
            1,
            "P2P",
            "X",
            "A",
            "B",
        ),
        (
            "3",
            "2024-01-07 23:00:00",
            "Failed",
            "4999",
            None,
            None,
            1,
            "P2P",
            "Y",
            "A",
            "B",
        ),
        (
            "4",
            "2024-01-07 23:05:00",
            "Success",
            "499.50",
            1,
            None,
            0,
            "Bill",
            "Y",
            "B",
            "A",
        ),
        (
            "5",
            "2024-01-08 12:00:00",
            "Success",
            "500",
            0,
            None,
            0,
            "Bill",
            "Y",
            "A",
            "A",
        ),
        (
            "6",
            "2024-03-01 12:00:00",
            "Success",
            "25001",
            0,
            None,
            0,
            "Bill",
            "Y",
            "A",
            "A",
        ),
        sender_id="s",
    )
    return write_tables(
        tmp_path_factory.mktemp("fraud"), {"upi_transactions": payments}
    )


@parametrize_examples(
    Example(
        "fraud_amount_bands",
        [
            ("micro", 1, 1, 100, 499.5),
            ("low", 2, 0, 0, 1250.25),
            ("exactly 4999", 1, 0, 0, 4999),
            ("medium", 1, 1, 100, 10000.5),
            ("very high", 1, 0, 0, 25001),
        ],
    ),
    Example(
        "fraud_amount_histogram",
        [(0, 500, 1, 1, 100), (500, 1000, 1, 0, 0)],
        "amount_from < 2000",
    ),
    Example(
        "fraud_new_receiver_odds",
        [("New Receiver", 2, 1, 50, 2, 3), ("Known Receiver", 4, 1, 25, 1, 1)],
    ),
    Example(
        "fraud_monthly_trend",
        [("2024-01", 5, 2, 40, None, None), ("2024-03", 1, 0, 0, 40, -100)],
    ),
    Example(
        "fraud_hour_weekday_matrix",
        [(7, 22, "Sunday", 0, 0, 0), (7, 23, "Sunday", 2, 1, 50)],
        "weekday_no = 7 AND hour_of_day > 21",
    ),
    Example(
        "fraud_city_pairs",
        [("A", "B", 1, 3, 1, 100 / 3, 10000.5)],
        settings={"min_payments": 2},
    ),
    Example(
        "fraud_type_subtotals",
        [
            ("detail", None, "P2P", 2, 6999.5, 3499.75),
            ("detail", None, "Bill", 3, 26000.5, 26000.5 / 3),
            ("subtotal", None, None, 5, 33000, 6600),
            ("total", None, None, 6, 43000.5, 7166.75),
        ],
        "fraud_type IS NULL",
    ),
    Example("fraud_type_shares", [("Phishing", 1, 10000.5, 50), (None, 1, 499.5, 50)]),
    Example(
        "fraud_overview", [(6, "2024-01-01", "2024-03-01", 2, 100 / 3, 43000.5, 10500)]
    ),
    Example(
        "fraud_retry_patterns",
        [
            ("failed_then_success", 1, 1, 100),
            ("failed_then_fraud", 1, 1, 100),
            ("direct_fraud", 2, 2, 0),
            ("normal", 2, 0, 0),
        ],
    ),
    Example(
        "fraud_rolling_rate",
        [
            ("2024-01-01", 2, 1, 50, 2, 1, 50, 50),
            ("2024-01-07", 2, 1, 50, 4, 2, 50, 50),
            ("2024-01-08", 1, 0, 0, 5, 2, 40, 100 / 3),
            ("2024-03-01", 1, 0, 0, 6, 2, 100 / 3, 0),
        ],
    ),
    Example(
        "fraud_rate_profile",
        [
            ("upi_app", "X", 2, 1, 50, 6000.5, 10000.5, 10000.5, 50, 1.5, 1),
            ("upi_app", "Y", 4, 1, 25, 7749.875, 499.5, 499.5, 50, 0.75, 2),
            ("time_of_day", "Late Night", 1, 0, 0, 2000.5, None, 0, 0, 0, 3),
        ],
        "dimension = 'upi_app' OR label = 'Late Night'",
    ),
    Example(
        "stream_daily_fraud_rate",
        [("2024-01-07", 2, 1, 499.5, 50)],
        "txn_date = '2024-01-07'",
    ),
)
def test_job_returns_expected_rows(spark, data_dir, example):
    example.check(spark, data_dir)
