"""Worked examples for the subscription jobs.

Covers a monthly plan starting on the 31st, a duplicate row, churn on the cutoff date,
and two plan changes on the same day.
"""

from datetime import date
from decimal import Decimal

import pytest

from tallyworks.plans.subscriptions.billing import Tariff
from tallyworks.plans.subscriptions.jobs import subscription_billing
from tallyworks.sources.schemas import SUBSCRIPTIONS
from tests.helpers import values, write_tables
from tests.worked_examples.examples import Example, parametrize_examples, make_rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    subscriptions = make_rows(
        SUBSCRIPTIONS,
        "customer_id plan_code start_date",
        *[
            (1, 0, "2020-01-24"),
            (1, 1, "2020-01-31"),
            (1, 1, "2020-01-31"),
            (1, 3, "2020-03-31"),
        ],
        *[(2, 0, "2020-12-24"), (2, 4, "2020-12-31")],
        *[(3, 2, "2021-04-01"), (3, 1, "2021-04-01")],
    )
    return write_tables(
        tmp_path_factory.mktemp("subscriptions"), {"subscriptions": subscriptions}
    )


@parametrize_examples(
    Example("subscription_snapshot", [(3, 1, 50), (4, 1, 50)]),
    Example("subscription_kpis", [(3, 1, 1, 100 / 3, 100 / 3, 1, 0, 67)]),
    Example("subscription_trial_starts", [("2020-01-01", 1), ("2020-12-01", 1)]),
    Example(
        "subscription_transitions",
        [
            (2020, 0, 1, 1, 1, 50, 7),
            (2020, 0, 4, 1, 1, 50, 7),
            (2020, 1, 3, 1, 1, 100, 60),
            (2021, 1, 2, 1, 1, 100, 0),
        ],
    ),
    Example(
        "subscription_journeys",
        [
            (3, 1, 1, "basic monthly", "2021-04-01", None, None),
            (3, 2, 2, "pro monthly", "2021-04-01", 1, 0),
        ],
        "customer_id = 3",
    ),
    Example(
        "subscription_billing",
        [
            (1, "2020-01-31", 1, 9.9, 1),
            (1, "2020-02-29", 1, 9.9, 2),
            (1, "2020-03-31", 3, 199, 3),
            (1, "2021-03-31", 3, 199, 4),
            (3, "2021-04-01", 2, 19.9, 1),
        ],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, example):
    example.check(spark, data_dir)


def test_billing_rerun_with_new_settings_overwrites_ledger_and_revenue(spark, data_dir):
    subscription_billing(spark, data_dir)
    ledger_df = subscription_billing(
        spark,
        data_dir,
        last_day=date(2020, 5, 31),
        tariffs=[Tariff(3, Decimal("1.50"))],
    )
    assert values(ledger_df, "payment_date") == [
        date(2020, 3, 31),
        date(2020, 4, 30),
        date(2020, 5, 31),
    ]
    revenue = values(
        spark.table("subscription_monthly_revenue"), "month_start", "revenue"
    )
    assert revenue == [(date(2020, month, 1), Decimal("1.50")) for month in (3, 4, 5)]
