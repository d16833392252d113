"""Tests that the retail report shuffles only the target month's line items and samples only line items."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyworks.catalog import get_equivalent_sql
from tallyworks.operators import sizing
from tallyworks.operators.lookup import prefilter_facts
from tallyworks.plans.retail.jobs import retail_monthly_report
from tests.helpers import assert_matches_sql, record_plans, values, write_tables

pytestmark = pytest.mark.usefixtures("as_if_huge")


def test_line_items_are_filtered_to_target_month_before_shuffle(
    spark, data_root, tmp_path, monkeypatch
):
    plans = record_plans(spark, monkeypatch)
    data_dir = str(data_root / "sf0.001")
    report_df = retail_monthly_report(
        spark, data_dir, str(tmp_path), month=date(1996, 3, 9)
    )
    month_sql = f"SELECT * FROM ({get_equivalent_sql(retail_monthly_report)}) WHERE month_start = DATE '1996-03-01'"
    assert not report_df.isEmpty()
    assert_matches_sql(report_df, month_sql, data_dir)

    sample_plan, main_plan = (
        plan for plan in plans if "FileScan parquet [l_orderkey" in plan
    )
    nodes_above_scan = re.findall(
        r"Exchange|Aggregate|LeftSemi",
        main_plan.partition("FileScan parquet [l_orderkey")[0],
    )
    assert "Sample" in sample_plan and nodes_above_scan[-1] == "LeftSemi"


def test_prefilter_keeps_facts_with_matching_join_keys(spark):
    fact_df = spark.range(100_000)
    dim_df = spark.range(500, 90_000, 1000).select(col("id").cast("int"))
    assert values(prefilter_facts(fact_df, dim_df, "id"), "id") == list(
        range(500, 90_000, 1000)
    )
    assert prefilter_facts(fact_df, dim_df.limit(0), "id").isEmpty()


def test_segment_skew_detection_does_not_rescan_product_totals(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sampled_columns = []
    original_sample = sizing._sample

    def record_sample(df):
        sampled_columns.append(df.columns)
        return original_sample(df)

    monkeypatch.setattr(sizing, "_sample", record_sample)
    plans = record_plans(spark, monkeypatch)
    retail_monthly_report(spark, awkward_dir, str(tmp_path))
    assert sampled_columns == [["order_id", "product_id"]]
    assert any(re.search(r"Join \[shelf#\d+, _salt", plan) for plan in plans)


def test_skewed_null_segment_has_correct_shares_with_null_and_duplicate_keys(
    spark, tmp_path
):
    amounts = {"l_quantity": 1.0, "l_extendedprice": 10.0, "l_discount": 0.0}
    line_keys = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 5),
        (2, 5),
        (2, 5),
        (1, None),
        (1, 99),
        (None, 1),
        (3, 1),
    ]
    dated_orders = [
        {"o_orderkey": key, "o_orderdate": datetime(2021, 1, 5)} for key in (1, 2, 2)
    ]
    tables = {
        "lineitem": [
            {"l_orderkey": order, "l_partkey": part, **amounts}
            for order, part in line_keys
        ],
        "orders": [*dated_orders, {"o_orderkey": 3}],
        "part": [
            *({"p_partkey": key} for key in (1, 2, 3, 4)),
            {"p_partkey": 5, "p_brand": ""},
        ],
    }
    report_df = retail_monthly_report(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path / "out")
    )
    assert values(
        report_df,
        "product_id",
        "product_share_pct",
        "segment_share_pct",
        "penetration_pct",
    ) == [
        (1, 40, 50, 50),
        (2, 20, 50, 50),
        (3, 20, 50, 50),
        (4, 20, 50, 50),
        (5, 100, 50, 100),
    ]
