"""Worked examples for the order jobs.

Covers orders one minute before and exactly at the business change cutoff, a cancelled order with a null value,
and an order in ISO week 53.
"""

import pytest

from tallyworks.sources.schemas import DELIVERY_ORDERS, SUBSCRIPTIONS
from tests.helpers import write_tables
from tests.worked_examples.examples import Example, parametrize_examples, make_rows

SOUP = {"dish": "Soup", "price": 10, "recipe": "water, Salt"}
ROLL = {"dish": "Ember Roll", "price": 12, "recipe": "bread", "extras": "Egg, egg"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    sales = make_rows(
        DELIVERY_ORDERS,
        "order_id customer_id order_time week_date platform sales_region segment order_value discount_amount",
        (1, 1, "2020-06-14 23:59", "8/6/20", "P", "N", "C1", "100", "10"),
        (2, 1, "2020-06-15 00:00", "15/6/20", "P", "N", "F3", "50.01", None),
        (3, None, "2020-06-16 07:00", "15/06/20", "P", "N", "F3", None, None),
        (4, 2, "2021-01-03 12:00", "28/12/20", "Q", "S", " NULL ", "30", None),
        customer_type="New",
    )
    deliveries = make_rows(
        DELIVERY_ORDERS,
        "runner_id pickup_time distance duration cancellation dishes",
        (7, "2020-06-15 00:09:00", "10km", "30 mins", "NaN", [ROLL, SOUP]),
        (
            7,
            "2020-06-15 00:01:00",
            "5 km",
            "10",
            None,
            [{**SOUP, "exclusions": "Salt", "extras": "Egg"}],
        ),
        (7, "null", "null", "", "Closed", [SOUP]),
        (None, None, None, None, None, None),
    )
    tables = {
        "delivery_orders": [
            sale | delivery for sale, delivery in zip(sales, deliveries)
        ],
        "subscriptions": make_rows(
            SUBSCRIPTIONS, "customer_id plan_code start_date", (1, 0, "2020-06-15")
        ),
    }
    return write_tables(tmp_path_factory.mktemp("orders"), tables)


@parametrize_examples(
    Example(
        "weekly_sales_cleanse",
        [
            (
                "2020-06-08",
                "N",
                "P",
                "C1",
                "New",
                24,
                6,
                2020,
                "Young Adults",
                "Couples",
                1,
                100,
                100,
            ),
            (
                "2020-06-15",
                "N",
                "P",
                "F3",
                "New",
                25,
                6,
                2020,
                "Retirees",
                "Families",
                2,
                50.01,
                25.01,
            ),
            (
                "2020-12-28",
                "S",
                "Q",
                "unknown",
                "New",
                53,
                12,
                2020,
                "unknown",
                "unknown",
                1,
                30,
                30,
            ),
        ],
    ),
    Example(
        "weekly_sales_missing_weeks",
        [("N", 2020, 52), ("S", 2020, 24), ("S", 2020, 25), ("S", 2020, 52)],
        "week_number IN (24, 25, 52, 53)",
    ),
    Example("weekly_sales_start_days", [("Monday", 3, 4)]),
    Example(
        "sales_mix_shares",
        [
            ("2020", "platform", "P", 3, 150.01, 100, 150.01 / 3, 62.5025),
            ("2020", "age_band", "Young Adults", 1, 100, 10000 / 150.01, 100, 100),
            ("2020", "age_band", "Retirees", 2, 50.01, 5001 / 150.01, 25.005, 25.005),
        ],
        "period = '2020' AND dimension IN ('platform', 'age_band')",
    ),
    Example(
        "sales_before_after",
        [
            ("2020-06-15", 4, 100, 50.01, -49.99, -49.99),
            ("2019-06-17", 4, 0, 0, 0, None),
            ("2018-06-18", 4, 0, 0, 0, None),
        ],
        "weeks = 4",
    ),
    Example(
        "sales_impact_ranking",
        [
            ("age_band", "Young Adults", 100, 0, -100, -100, 1),
            ("platform", "P", 100, 50.01, -49.99, -49.99, 3),
            ("age_band", "Retirees", 0, 50.01, 50.01, None, None),
        ],
        "dimension IN ('platform', 'age_band')",
    ),
    Example(
        "sales_segment_contribution",
        [
            ("P", "Retirees", "Families", 2, 50.01, 5001 / 150.01),
            ("Q", "unknown", "unknown", 1, 30, 100),
        ],
        "demographic != 'Couples'",
    ),
    Example("delivery_runner_metrics", [(7, 3, 2, 200 / 3, 10, 7.5, 20, 25, 20, 30)]),
    Example("delivery_runner_starts", [(-28, "2020-06-12", 1)]),
    Example(
        "delivery_customer_changes",
        [
            (1, 2, 3, 3, 2, 1, 1, 2, 7.5),
            (None, 1, 1, 0, 0, 0, 0, 0, None),
            (2, 1, 0, 0, 0, 0, 0, 0, None),
        ],
    ),
    Example("delivery_prep_time", [(2, 1, 10, 5)]),
    Example("delivery_margin", [("2020-06-01", 2, 32, 3, 4.5, 27.5, 30.5)]),
    Example("delivery_overview", [(4, 4, 2, 1, 2, 10, 30, 20)]),
    Example("delivery_dish_counts", [("Ember Roll", 1, 1), ("Soup", 3, 2)]),
    Example(
        "delivery_customer_dishes",
        [(1, "Ember Roll", 1, 1), (1, "Soup", 2, 2), (None, "Soup", 1, 0)],
    ),
    Example(
        "kitchen_recipes", [("Ember Roll", "bread", 1), ("Soup", "salt, water", 3)]
    ),
    Example(
        "platform_mix",
        [("P", "hour", "07", 1, 100 / 3), ("Q", "hour", "07", 0, 0)],
        "label = '07'",
    ),
    Example("platform_dish_mix", [("P", "Ember Roll", 1, 25), ("P", "Soup", 3, 75)]),
    Example(
        "loyalty_member_ranking",
        [
            (1, 1, 1, "2020-06-14", "Ember Roll", 12, "N", None),
            (1, 2, 1, "2020-06-14", "Soup", 10, "N", None),
            (2, 1, 1, "2020-06-15", "Soup", 10, "Y", 1),
        ],
    ),
    Example(
        "retail_transaction_summary",
        [
            ("member", 1, 25, 1, 50.01, None, 50.01, 50.01, 50.01),
            ("non-member", 3, 75, 1, 65, 10, 47.5, 65, 82.5),
            ("all", 4, 100, 1, 180.01 / 3, 10, 40.005, 50.01, 75.005),
        ],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, example):
    example.check(spark, data_dir)
