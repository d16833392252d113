"""Tests that jobs apply column pruning and predicate pushdown to their file scans."""

import re

import pytest

from tallyworks.catalog import get_all_jobs
from tallyworks.plans.loyalty.customers import build_customer_profiles
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import DELIVERY_ORDERS
from tests.helpers import get_physical_plan

JOBS = get_all_jobs()


def get_scan_details(spark, data_dir: str, job_name: str, scan_field: str) -> str:
    return " ".join(
        re.findall(
            rf"{scan_field}: (.*)", get_physical_plan(JOBS[job_name](spark, data_dir))
        )
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("fraud_rolling_rate", {"txn_time", "is_fraud"}),
        (
            "aml_structuring",
            {
                "line_no",
                "transaction_id",
                "customer_id",
                "booked_on",
                "amount",
                "channel",
            },
        ),
        (
            "web_campaign_uplift",
            {"visit_id", "sequence_number", "user_id", "event_time", "event_type"},
        ),
        ("pay_grid_city_role", {"city", "job_role", "base_salary", "bonus"}),
        ("delivery_margin", {"order_time", "distance", "dishes", "price", "extras"}),
        (
            "loyalty_member_ranking",
            {
                "order_id",
                "customer_id",
                "order_time",
                "dishes",
                "dish",
                "price",
                "start_date",
            },
        ),
        ("review_reply_tagging", {"review_id", "product", "classifier_reply"}),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, name, columns):
    assert (
        set(
            re.findall(
                r"(\w+):", get_scan_details(spark, awkward_dir, name, "ReadSchema")
            )
        )
        == columns
    )


def test_customer_profiles_scan_orders_once(spark, awkward_dir):
    assert (
        get_physical_plan(
            build_customer_profiles(read_table(spark, awkward_dir, DELIVERY_ORDERS))
        ).count("ReadSchema")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("sales_impact_ranking", "GreaterThanOrEqual(order_time,2020-03-23"),
        ("sales_before_after", "LessThan(order_time,2020-09-07"),
        ("subscription_snapshot", "LessThanOrEqual(start_date,2020-12-31)"),
        ("ticket_weekly_sla", "EqualTo(desk,support)"),
        ("approx_page_audience", "EqualTo(event_type,1)"),
    ],
)
def test_filters_are_pushed_down(spark, awkward_dir, name, pushed):
    assert pushed in get_scan_details(spark, awkward_dir, name, "PushedFilters")
