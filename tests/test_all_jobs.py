"""Tests that every job with equivalent SQL matches it on each test dataset and has a scalable physical plan."""

from functools import partial

import pytest

from tallyworks.catalog import get_all_jobs, get_equivalent_sql
from tallyworks.sources.workspace import run_concurrently
from tests.helpers import assert_matches_sql, get_physical_plan, record_plans

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
JOBS_WITH_FIXED_ROWS = ["pay_equity_audit"]
JOBS_WITH_SKEW_HANDLING = [
    "aml_consolidated_view",
    "aml_near_duplicates",
    "aml_orphan_alerts",
    "dq_scorecard",
    "fraud_retry_patterns",
    "fraud_rule_screening",
    "hierarchy_flatten",
    "incentive_team_scorecard",
    "incentive_team_vs_peers",
    "influencer_roi_ranking",
    "loyalty_member_ranking",
    "loyalty_membership_split",
    "pay_industry_percentiles",
    "retail_basket_triples",
    "retail_monthly_report",
    "retail_transaction_summary",
    "wallet_winback_nudges",
    "web_traffic_metrics",
]


def assert_scalable_plan(plan: str) -> None:
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(autouse=True)
def stored_results_have_scalable_plans(spark, monkeypatch):
    plans = record_plans(spark, monkeypatch)
    yield
    assert_scalable_plan("".join(plans))


def check_against_sql(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert_scalable_plan(get_physical_plan(result_df))
    assert_matches_sql(result_df, get_equivalent_sql(JOBS[name]), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, data_root, awkward_dir, empty_dir, name
):
    data_dirs = (str(data_root / "sf0.01"), awkward_dir, empty_dir)
    run_concurrently(
        spark,
        *(partial(check_against_sql, spark, name, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", JOBS_WITH_SKEW_HANDLING)
def test_skew_handling_preserves_results(spark, awkward_dir, name):
    check_against_sql(spark, name, awkward_dir)
