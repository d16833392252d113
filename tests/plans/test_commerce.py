"""Test the parameters and secondary outputs of the order, subscription and retail jobs."""

from datetime import date, datetime

import pytest

from tallyworks.plans.delivery.jobs import (
    delivery_orders_cleanse,
    kitchen_order_lines,
    platform_comparison,
)
from tallyworks.plans.loyalty.jobs import (
    loyalty_customer_profile,
    loyalty_membership_split,
)
from tallyworks.plans.retail.jobs import (
    discount_revenue_correlation,
    retail_monthly_report,
)
from tallyworks.plans.retail.product_tree import flatten_product_hierarchy
from tallyworks.plans.sales.impact import subtract_iso_years
from tallyworks.plans.subscriptions.jobs import subscription_kpis
from tests.helpers import values, write_tables


@pytest.fixture(scope="module")
def restaurant(spark, tmp_path_factory) -> str:
    """Write tables for one customer who signs up on 2021-01-10 and orders at day offsets -1, 0, 6 and 7."""
    bowl = {
        "dish": "Dusk Bowl",
        "price": 10,
        "recipe": "leek,Feta,basil,kale",
        "exclusions": "kale",
        "extras": "feta",
    }
    roll = {"dish": "Ember Roll", "price": 7, "exclusions": " null", "extras": ""}
    orders = [
        {
            "order_id": day,
            "customer_id": 1,
            "order_time": datetime(2021, 1, day, 12),
            "dishes": dishes,
        }
        for day, dishes in (
            (9, [roll, bowl]),
            (10, [bowl]),
            (16, [bowl]),
            (17, [bowl, roll]),
        )
    ]
    plan_starts = [(0, date(2021, 1, 10)), (3, date(2021, 2, 1)), (4, date(2022, 1, 1))]
    subscriptions = [
        {"customer_id": 1, "plan_code": plan, "start_date": day}
        for plan, day in plan_starts
    ]
    return write_tables(
        tmp_path_factory.mktemp("restaurant"),
        {"delivery_orders": orders, "subscriptions": subscriptions},
    )


def test_points_double_in_first_week_and_for_promoted_dish(spark, restaurant):
    member = loyalty_membership_split(spark, restaurant).first()
    assert member[2:] == (2, 17, "Dusk Bowl", "Dusk Bowl", 200 + 200 + 100 + 140)


def test_customer_profile_outputs_most_bought_dish(spark, restaurant):
    assert (
        loyalty_customer_profile(spark, restaurant).first().first_dishes
        == "Dusk Bowl, Ember Roll"
    )
    assert tuple(spark.table("loyalty_most_bought_dish").first()) == ("Dusk Bowl", 4)


def test_kitchen_order_lines_list_modifications_and_quantities(spark, restaurant):
    assert values(
        kitchen_order_lines(spark, restaurant).filter("order_id = 9"),
        "order_item",
        "ingredient_list",
    ) == [
        ("Dusk Bowl - Exclude kale - Extra feta", "Dusk Bowl: basil, 2xfeta, leek"),
        ("Ember Roll", "Ember Roll: "),
    ]


def test_cleanse_converts_placeholder_strings_to_null(spark, restaurant):
    for _ in range(2):
        delivery_orders_cleanse(spark, restaurant)
    portions_df = spark.sql(
        "SELECT * FROM clean_portions JOIN clean_deliveries USING (order_id) WHERE order_id = 9"
    )
    assert values(portions_df, "portion_no", "exclusions", "extras") == [
        (1, None, None),
        (2, "kale", "feta"),
    ]


def test_subscription_report_year_is_configurable(spark, restaurant):
    assert subscription_kpis(spark, restaurant, year=2021).first().annual_2021 == 1
    assert values(spark.table("subscription_later_starts"), "plan_name", "starts") == [
        ("churn", 1)
    ]
    assert values(
        spark.table("subscription_trial_starts"), "month_start", "trials"
    ) == [(date(2021, 1, 1), 1)]


def test_platform_comparison_accepts_different_column_orders(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "order_id,order_time,order_value\n1,2021-01-01 18:00:00,10\n"
    )
    (tmp_path / "two.csv").write_text(
        "order_value,discount_amount,order_time\n30,5,2021-01-01 22:00:00\n"
    )
    comparison_df = platform_comparison(
        spark, str(tmp_path), feeds={"Quick": "one.csv", "Dash": "two.csv"}
    )
    assert values(comparison_df, "platform", "avg_net_value", "peak_share_pct") == [
        ("Dash", 25, 0),
        ("Quick", 10, 100),
    ]
    assert spark.table("combined_orders").count() == 2


def test_subtract_iso_years_aligns_by_iso_week():
    assert subtract_iso_years(date(2020, 6, 15), 2) == date(2018, 6, 18)
    assert subtract_iso_years(date(2021, 1, 1), 1) == date(2019, 12, 27)


def test_monthly_rerun_overwrites_only_target_month_in_all_tables(spark, tmp_path):
    def write_retail_tables(name: str, price: float) -> str:
        amounts = {"l_quantity": 1.0, "l_extendedprice": price, "l_discount": 0.5}
        line_items = [(1, 1), (2, 1), (2, 1), (2, 2), (3, 1)]
        tables = {
            "lineitem": [
                {"l_orderkey": order, "l_partkey": part, **amounts}
                for order, part in line_items
            ],
            "orders": [
                {"o_orderkey": key, "o_orderdate": datetime(2021, min(key, 2), 5)}
                for key in (1, 2, 3)
            ],
            "part": [
                {"p_partkey": key, "p_type": "Shirts", "p_brand": f"Brand {key}"}
                for key in (1, 2)
            ],
        }
        return write_tables(tmp_path / name, tables)

    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    retail_monthly_report(
        spark, write_retail_tables("first", 10.0), str(tmp_path / "out")
    )
    rerun_df = retail_monthly_report(
        spark,
        write_retail_tables("corrected", 100.0),
        str(tmp_path / "out"),
        month=date(2021, 2, 20),
    )

    assert values(rerun_df, "month_start", "penetration_pct") == [
        (february, 50.0),
        (february, 100.0),
    ]
    assert values(spark.table("retail_product_report"), "revenue") == [
        10.0,
        100.0,
        300.0,
    ]
    assert values(
        spark.table("retail_group_totals").filter("grain = 'category'"), "revenue"
    ) == [10.0, 400.0]
    best_sellers = values(
        spark.table("retail_best_sellers"), "month_start", "place", "product_id"
    )
    assert best_sellers == [(january, 1, 1), (february, 1, 1), (february, 2, 2)]
    metric_cols = [
        "transactions",
        "avg_distinct_products",
        "p25_revenue",
        "avg_discount",
    ]
    assert values(spark.table("retail_transaction_figures"), *metric_cols) == [
        (1, 1.0, 10.0, 5.0),
        (2, 1.5, 150.0, 100.0),
    ]


def test_product_hierarchy_is_flattened_into_level_columns(spark):
    nodes = [(1, None, "Women"), (3, 1, "Jeans"), (7, 3, "Navy"), (8, 99, "Lost")]
    hierarchy_df = spark.createDataFrame(
        nodes, "id int, parent_id int, level_text string"
    )
    prices_df = spark.createDataFrame(
        [(7, "p1", 13), (8, "p2", 5)], "id int, product_id string, price int"
    )
    flattened_df = flatten_product_hierarchy(hierarchy_df, prices_df)
    assert values(flattened_df, *flattened_df.columns) == [
        ("p1", 13, 7, "Navy", 3, "Jeans", 1, "Women"),
        ("p2", 5, 8, "Lost", 99, None, None, None),
    ]


def test_discount_correlation_includes_line_items_with_null_quantity(spark, tmp_path):
    line_items = [
        {"l_partkey": key, "l_extendedprice": 100.0, "l_discount": key / 4}
        for key in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, {"lineitem": line_items, "part": [{"p_partkey": 1}, {"p_partkey": 2}]}
    )
    assert tuple(discount_revenue_correlation(spark, data_dir).first()) == (
        None,
        2,
        37.5,
        125.0,
        pytest.approx(-1),
    )
