"""Worked examples for the banking jobs.

Covers structuring (four payments over exactly seven days), a duplicate transaction ID, an overdraft,
and customers without a risk profile.
"""

from datetime import date

import pytest

from tallyworks.plans.compliance.jobs import aml_customer_review_queue
from tallyworks.sources.schemas import AML_ALERTS, BANK_TRANSACTIONS, RISK_PROFILES
from tests.helpers import values, write_tables
from tests.worked_examples.examples import Example, parametrize_examples, make_rows

STAYS = [
    (1, date(2026, 1, 1), date(2026, 1, 11)),
    (1, date(2026, 1, 1), date(2026, 1, 11)),
    (1, date(2026, 2, 1), date(2026, 2, 6)),
    (2, date(2026, 3, 1), date(2026, 3, 6)),
    (3, date(2026, 4, 1), date(9999, 12, 31)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    transactions = make_rows(
        BANK_TRANSACTIONS,
        "line_no transaction_id customer_id booked_on txn_type amount channel",
        (9, "t1", "k", "2026-04-01", "deposit", "1", "Card"),
        (1, "t1", "k", "2026-01-01", "deposit", "9000", "Cash"),
        (2, "t2", "k", "2026-01-01", "deposit", "9000", "c.a.s.h"),
        (3, "t3", "k", "2026-01-07", "deposit", "9999.99", "NEFT"),
        (4, "t4", "k", "2026-01-07", "withdrawal", "9000", "Cash"),
        (5, "t5", "m", "2026-01-01", "purchase", "50", "Card"),
        (6, "t6", "x", "2026-02-01", "deposit", "20", "Card"),
        (7, "t7", " ", "2026-03-01", "deposit", "5", "Card"),
    )
    alerts = make_rows(
        AML_ALERTS,
        "alert_id transaction_id alert_type alert_date alert_status resolution_days",
        ("a1", "t1", "Structuring", "2026-01-02", "Open", None),
        ("a2", "t1", "Structuring", "2026-01-03", "Closed", 8),
        ("a3", None, None, "2026-03-02", "Open", None),
        ("a4", "T1", "Structuring", "2026-03-02", "Escalated", 7),
    )
    profiles = make_rows(
        RISK_PROFILES,
        "customer_id risk_rating kyc_status node_stays",
        ("k", "Low", "Complete", STAYS),
        ("m", None, None, None),
        bank_region="N",
    )
    tables = {
        "bank_transactions": transactions,
        "aml_alerts": alerts,
        "risk_profiles": profiles,
    }
    return write_tables(tmp_path_factory.mktemp("banking"), tables)


@parametrize_examples(
    Example(
        "aml_customer_review_queue",
        [
            ("k", "Low", "Complete", 4, 1, True, False, False),
            ("m", None, None, 1, 0, False, False, True),
            ("x", "High", None, 1, 0, False, True, False),
        ],
    ),
    Example(
        "account_storage_demand",
        [
            ("N", "2026-01-01", 2, 1, 18000),
            ("N", "2026-01-07", 2, 1, 18999.99),
            ("N", "2026-02-01", 2, 1, 18999.99),
            (None, "2026-01-01", 0, 0, 0),
            (None, "2026-01-07", 0, 0, 0),
            (None, "2026-02-01", 1, 1, 20),
        ],
    ),
    Example(
        "aml_near_duplicates",
        [
            ("t1", "k", "2026-01-01", 9000, 2, "t1", False),
            ("t2", "k", "2026-01-01", 9000, 2, "t1", True),
        ],
    ),
    Example(
        "aml_orphan_alerts",
        [
            ("a3", None, None, "2026-03-02", "Open", "no id"),
            ("a4", "T1", "Structuring", "2026-03-02", "Escalated", "unknown id"),
        ],
    ),
    Example("aml_headline_counts", [(7, 4, 3, 3, 0)]),
    Example(
        "aml_alert_scorecard",
        [
            (True, None, "2026-01", 2, 1, 0, 1, 1),
            (True, None, "2026-03", 2, 1, 1, 0, 0),
            (True, None, "Total", 4, 2, 1, 1, 1),
            (False, None, "2026-01", 0, 0, 0, 0, 0),
            (False, None, "2026-03", 1, 1, 0, 0, 0),
            (False, None, "Total", 1, 1, 0, 0, 0),
        ],
        "alert_type IS NULL",
    ),
    Example(
        "aml_monthly_report",
        [
            ("2026-01-01", 5, 2, 2, 0, 1, 0, 1, 8, 1, 40, None, None),
            ("2026-02-01", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, -100, -100),
            ("2026-03-01", 1, 2, 1, 0, 1, 1, 0, 0, 0, 200, 0, 0),
        ],
    ),
    Example(
        "account_monthly_activity",
        [
            ("2026-01-01", 3, 1, 1, 27999.99, 50, 9000, 1, 3, 9333.33, 1),
            ("2026-02-01", 1, 0, 0, 20, 0, 0, 1, 1, 20, 0),
            ("2026-03-01", 1, 0, 0, 5, 0, 0, 0, None, None, 0),
        ],
    ),
    Example(
        "account_overall_activity", [(5, 1, 1, 28024.99, 50, 9000, 2, 2, 4676.665, 1)]
    ),
    Example("node_reallocation_stats", [("N", 2, 3, 10, 10, 13, 14.5)]),
    Example("stream_structuring_alerts", [("k", "2026-01-07", 4)]),
)
def test_job_returns_expected_rows(spark, data_dir, example):
    example.check(spark, data_dir)


def test_review_queue_outputs_counts_per_action(spark, data_dir):
    aml_customer_review_queue(spark, data_dir)
    counts = values(
        spark.table("aml_review_action_counts"), "action", "customers", "transactions"
    )
    assert counts == [
        ("enrich_profile", 1, 1),
        ("file_report", 1, 4),
        ("refresh_kyc", 1, 1),
    ]
