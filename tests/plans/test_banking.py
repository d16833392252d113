"""Test feed validation, compliance monitoring and account balances. All records are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyworks.plans.accounts import balances
from tallyworks.plans.compliance import detectors
from tallyworks.plans.compliance import jobs as compliance_jobs
from tallyworks.plans.quality import jobs as quality_jobs
from tallyworks.plans.quality.validation import FLAG_COLUMNS
from tallyworks.sources.schemas import BANK_TRANSACTIONS
from tests.helpers import (
    make_dataframe,
    read_csv_output,
    record_plans,
    values,
    write_tables,
)

NEW_YEAR = date(2026, 1, 1)


def make_feed_rows(*overrides: dict) -> list[dict]:
    """Build one row per override dict, defaulting to valid values and a unique transaction ID."""
    defaults = {
        "customer_id": "k",
        "booked_on": NEW_YEAR,
        "value_date": "2026-01-01",
        "channel": "Cash",
    }
    return [
        {
            **defaults,
            "line_no": line_no,
            "transaction_id": f"t{line_no}",
            "amount": Decimal(9500),
            **override,
        }
        for line_no, override in enumerate(overrides)
    ]


def test_seeded_defects_produce_expected_scores_and_audit_log(spark, tmp_path):
    defects = [
        (341, {"transaction_id": "sent again"}),
        (450, {"amount": None}),
        (200, {"customer_id": " "}),
        (500, {"value_date": "January 1, 2026"}),
        (50, {"amount": Decimal(-1)}),
        (400, {"channel": "u.p.i."}),
        (80, {"customer_id": "stranger"}),
        (7979, {"memo": 'two\nlines, "quoted"'}),
    ]
    feed = make_feed_rows(
        *(override for count, override in defects for _ in range(count))
    )
    data_dir = write_tables(
        tmp_path / "data",
        {"bank_transactions": feed, "risk_profiles": [{"customer_id": "k"}]},
    )
    output_dir = tmp_path / "out"

    scorecard_df = quality_jobs.dq_scorecard(spark, data_dir, str(output_dir))
    assert {row.stage: round(row.score_pct, 1) for row in scorecard_df.collect()} == {
        "before": 79.8,
        "after": 91.9,
    }
    changes = {
        record["issue"]: record
        for record in read_csv_output(output_dir / "quality_issue_changes.csv")
    }
    assert (changes["bad_date"]["before_pct"], changes["bad_date"]["count_change"]) == (
        "5.0",
        "-500",
    )

    quality_jobs.dq_clean_transactions(spark, data_dir, str(output_dir))
    quality_jobs.dq_audit_log(spark, data_dir, str(output_dir))
    audit_log = [
        (record["rule_id"], int(record["records_affected"]))
        for record in read_csv_output(output_dir / "audit_log.csv")
    ]
    assert audit_log == [
        (f"VR-0{rule_no}", affected)
        for rule_no, affected in enumerate([340, 500, 400, 0, 0, 0, 0], start=1)
    ]
    cleaned_rows = read_csv_output(output_dir / "clean_transactions.csv")
    assert len(cleaned_rows) == 9660
    assert list(cleaned_rows[0]) == [*BANK_TRANSACTIONS.columns, *FLAG_COLUMNS]
    assert (
        sum(record["memo"] == 'two\nlines, "quoted"' for record in cleaned_rows) == 7979
    )


def test_structuring_requires_four_payments_below_threshold_within_seven_days(spark):
    def make_payments(customer_id: str, *days: int, **last_row_overrides) -> list[dict]:
        rows = [
            {"customer_id": customer_id, "booked_on": NEW_YEAR + timedelta(days=day)}
            for day in days
        ]
        return [*rows[:-1], {**rows[-1], **last_row_overrides}]

    feed = make_feed_rows(
        *make_payments("splits", 0, 0, 3, 6),
        *make_payments("too slow", 0, 2, 4, 7),
        *make_payments("at the limit", 0, 1, 2, 3, amount=Decimal(10000)),
        *make_payments("sent twice", 0, 1, 2, 3, transaction_id="t12"),
        {
            "customer_id": "corrected",
            "transaction_id": "first a card payment",
            "channel": "Card",
        },
        *make_payments("corrected", 0, 1, 2, 3, transaction_id="first a card payment"),
    )
    flagged_df = detectors.structuring(make_dataframe(spark, BANK_TRANSACTIONS, feed))
    assert values(flagged_df, *flagged_df.columns) == [
        ("splits", date(2026, 1, 7), 4, Decimal(38000), NEW_YEAR)
    ]


def test_balance_carries_forward_through_inactive_month(spark):
    flows = [(1, "deposit", 312), (3, "purchase", 952), (4, "deposit", 324)]
    feed = make_feed_rows(
        *(
            {
                "booked_on": date(2020, month, 9),
                "txn_type": txn_type,
                "amount": Decimal(n),
            }
            for month, txn_type, n in flows
        )
    )
    balances_df = balances.monthly_balances(
        balances.monthly_flows(make_dataframe(spark, BANK_TRANSACTIONS, feed))
    )
    assert values(balances_df, "month_end", "closing_balance") == [
        (date(2020, 1, 31), 312),
        (date(2020, 2, 29), 312),
        (date(2020, 3, 31), -640),
        (date(2020, 4, 30), -316),
    ]


def test_balance_change_threshold_excludes_exactly_five_percent(spark):
    second_month_changes = ["5", "5.01", "-5", "-5.01"]
    rows = [
        (change, month, Decimal(amount))
        for change in second_month_changes
        for month, amount in ((1, 100), (2, change))
    ]
    flows_df = spark.createDataFrame(
        rows, "customer_id string, month int, monthly_change decimal(22,2)"
    )
    assert values(balances.balance_transitions(flows_df), "grew_pct", "shrank_pct") == [
        (25.0, 25.0)
    ]


@pytest.fixture
def monitored_bank(spark, tmp_path) -> str:
    alerts = [
        ("Structuring", "Open", 1),
        ("Structuring", "Closed", 8),
        ("Structuring", "Escalated", 9),
    ]
    tables = {
        "bank_transactions": make_feed_rows(
            {}, {"transaction_id": "t0"}, {"customer_id": "stranger"}
        ),
        "risk_profiles": [
            {"customer_id": "k", "risk_rating": "High", "kyc_status": "Expired"}
        ],
        "aml_alerts": [
            {
                "alert_id": f"a{day}",
                "alert_type": alert_type,
                "alert_status": status,
                "alert_date": date(2026, 1, day),
            }
            for alert_type, status, day in alerts
        ],
    }
    return write_tables(tmp_path, tables)


def test_consolidated_view_outputs_flag_and_headline_counts(spark, monitored_bank):
    compliance_jobs.aml_consolidated_view(spark, monitored_bank)
    assert dict(spark.table("aml_flag_counts").collect()) == {
        "WARN: KYC Expired": 1,
        "CRITICAL: No Risk Profile": 1,
    }
    assert tuple(spark.table("aml_headline_counts").first()) == (2, 3, 2, 3, 1)


def test_peak_week_is_relative_to_first_day(spark, monitored_bank):
    compliance_jobs.aml_weekly_report(spark, monitored_bank)
    assert tuple(spark.table("aml_peak_structuring_week").first()) == (
        2,
        date(2026, 1, 8),
        2,
    )
    compliance_jobs.aml_weekly_report(spark, monitored_bank, first_day=date(2026, 1, 9))
    assert tuple(spark.table("aml_peak_structuring_week").first()) == (
        -1,
        date(2025, 12, 26),
        1,
    )


def test_only_duplicate_candidates_are_grouped_and_joined(spark, tmp_path, monkeypatch):
    rows = make_feed_rows(
        {}, {}, *({"amount": Decimal(amount)} for amount in range(50))
    )
    plans = record_plans(spark, monkeypatch)
    duplicates_df = compliance_jobs.aml_near_duplicates(
        spark, write_tables(tmp_path, {"bank_transactions": rows})
    )
    assert [plan.count("Exchange") for plan in plans] == [2]
    assert values(
        spark.read.parquet(*duplicates_df.inputFiles()), "transaction_id"
    ) == ["t0", "t1"]


@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_duplicate_postings_exclude_resent_and_incomplete_records(
    spark, request, with_hot_keys
):
    if with_hot_keys:
        request.getfixturevalue("as_if_huge")
    resent = [{"transaction_id": "resent", "amount": Decimal(1)}] * 3
    corrected = [
        {"transaction_id": "corrected", "amount": None},
        {"transaction_id": "corrected"},
    ]
    incomplete = [
        *({"customer_id": blank} for blank in (None, "", " ")),
        {"amount": None},
        {"booked_on": None},
    ]
    rows = make_feed_rows(
        {},
        {},
        {"transaction_id": None},
        {"customer_id": "k "},
        *resent,
        *corrected,
        *incomplete * 2,
    )
    duplicates_df = detectors.find_duplicate_postings(
        make_dataframe(spark, BANK_TRANSACTIONS, rows)
    )
    assert values(
        duplicates_df,
        "transaction_id",
        "group_size",
        "kept_transaction_id",
        "is_surplus",
    ) == [
        (None, 3, "t0", None),
        ("t0", 3, "t0", False),
        ("t1", 3, "t0", True),
    ]
