"""Tests for pay, incentive and service desk jobs: settings and side outputs."""

from datetime import date
from decimal import Decimal

import pytest

from tallyworks.plans.incentives.jobs import incentive_payout_run
from tallyworks.plans.incentives.payouts import (
    PROGRAM_WEIGHTS,
    IncentivePlan,
    Slab,
    score_advisors,
)
from tallyworks.plans.pay.jobs import pay_gap_by_role
from tallyworks.plans.support import jobs as support_jobs
from tallyworks.plans.support.moderation import detect_surge_triggers
from tallyworks.sources.schemas import ADVISOR_PERFORMANCE
from tests.helpers import make_dataframe, read_csv_output, values, write_tables


def make_advisor_month(advisor_id: int, *results: tuple[int, int]) -> dict:
    """Build an advisor's monthly performance row from one (achieved, target) pair per program."""
    row = {"advisor_id": advisor_id, "month_year": "Jan-26"}
    for program, (achieved, target) in zip(PROGRAM_WEIGHTS, results, strict=True):
        row |= {f"{program}_achieved": achieved, f"{program}_target": target}
    return row


def test_scores_are_capped_and_rounded_before_slab_assignment(spark):
    rows = [
        make_advisor_month(1, (40, 50), (13, 20), (24, 30), (21, 25), (12, 15)),
        make_advisor_month(2, *[(1799, 2000)] * 5),
        make_advisor_month(3, (500, 10), (5, 0), (0, 10), (0, 10), (0, 10)),
    ]
    scored_df = score_advisors(make_dataframe(spark, ADVISOR_PERFORMANCE, rows))
    assert values(scored_df, "advisor_id", "score", "slab", "incentive_amount") == [
        (1, 78.6, "Silver", 5000),
        (2, 90.0, "Platinum", 12000),
        (3, 39.0, "No Incentive", 0),
    ]


def test_payout_run_applies_custom_plan_and_writes_star_schema(spark, tmp_path):
    tables = {
        "advisor_performance": [
            make_advisor_month(advisor, *[(30, 10)] * 5) for advisor in (1, 2, 99)
        ],
        "employees": [
            {"employee_id": employee, "manager_id": manager}
            for employee, manager in ((1, 10), (2, 10), (10, 20))
        ],
    }
    plan = IncentivePlan(
        {"rider": 1.0}, cap=2.0, slabs=[Slab("Nothing", 0, 0), Slab("Star", 150, 7)]
    )
    payouts_df = incentive_payout_run(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path), plan
    )
    assert set(values(payouts_df, "score", "slab", "incentive_amount")) == {
        (200.0, "Star", 7)
    }

    def read_output(name: str) -> list[list[str]]:
        return sorted(
            list(record.values())
            for record in read_csv_output(tmp_path / f"incentive_{name}.csv")
        )

    assert {
        record["rider_pct"]
        for record in read_csv_output(tmp_path / "incentive_facts.csv")
    } == {"200.0"}
    assert read_output("advisors") == [
        ["1", "10", "20"],
        ["2", "10", "20"],
        ["99", "", ""],
    ]
    assert read_output("team_leads") == [["10", "20", "2"]]
    assert read_output("area_managers") == [["20", "1", "2"]]
    assert read_output("months") == [["Jan-26", "2026-01-01", "1", "1", "2026"]]


def test_pay_gap_is_also_written_in_long_format(spark, tmp_path):
    staff = [("Analyst", "Male", 10), ("Analyst", "Female", 8), ("Clerk", "Female", 5)]
    rows = [
        {"job_role": role, "gender": gender, "base_salary": Decimal(pay)}
        for role, gender, pay in staff
    ]
    pay_gap_by_role(spark, write_tables(tmp_path, {"employees": rows}))
    assert values(
        spark.table("pay_gap_by_role_long"),
        "job_role",
        "row_label",
        "avg_pay",
        "gap_pct",
    ) == [
        ("Analyst", "Female", 8.0, None),
        ("Analyst", "Gap", None, 20.0),
        ("Analyst", "Male", 10.0, None),
        ("Clerk", "Female", 5.0, None),
        ("Clerk", "Gap", None, None),
    ]


@pytest.fixture(scope="module")
def desks(spark, tmp_path_factory) -> str:
    """Write tickets for each desk: agent 1 meets three SLAs on a Saturday and agent 2 breaches one on the Sunday."""
    on_time = {
        "agent_id": 1,
        "opened_on": date(2026, 1, 3),
        "resolution_hours": Decimal(1),
        "category": "Spam",
    }
    breached = {
        "agent_id": 2,
        "opened_on": date(2026, 1, 4),
        "resolution_hours": Decimal(25),
        "priority": "P1",
    }
    breached |= {
        "qa_result": "False Negative",
        "ticket_status": "Escalated",
        "csat_score": 2,
    }
    tickets = [
        {**ticket, "desk": desk, "sla_target_hours": 4}
        for desk in ("support", "moderation")
        for ticket in (on_time, on_time, on_time, breached)
    ]
    return write_tables(tmp_path_factory.mktemp("desks"), {"support_tickets": tickets})


def test_agent_health_writes_kpis_and_filters_by_agent_id(spark, desks):
    assert values(support_jobs.ticket_agent_health(spark, desks), "health") == [
        "Critical",
        "Healthy",
    ]
    assert tuple(spark.table("ticket_headlines").first()) == (4, 3, 1, 75.0, 7.0, 2.0)
    assert values(
        support_jobs.ticket_agent_health(spark, desks, agent_id=2), "health"
    ) == ["Critical"]
    assert spark.table("ticket_agent_health").count() == 2


def test_ticket_grid_writes_category_and_priority_summaries(spark, desks):
    assert values(
        support_jobs.ticket_category_priority_grid(spark, desks), "tickets"
    ) == [0, 0, 1, 3]
    assert values(spark.table("ticket_category_summary"), "category", "sla_pct") == [
        (None, 0.0),
        ("Spam", 100.0),
    ]
    assert values(spark.table("ticket_priority_summary"), "priority", "avg_csat") == [
        (None, 0.0),
        ("P1", 2.0),
    ]


def test_daily_moderation_report_writes_log_weekly_rollup_and_kpis(
    spark, desks, tmp_path
):
    support_jobs.moderation_daily_report(spark, desks, str(tmp_path))
    log = read_csv_output(tmp_path / "moderation_log.csv")
    assert sorted((row["volume"], row["status_flag"]) for row in log) == [
        ("1", "Critical"),
        ("3", "Healthy"),
    ]
    assert values(spark.table("moderation_weekly_report"), "week_no", "volume") == [
        (1, 3),
        (2, 1),
    ]
    assert spark.table("moderation_headlines").first().asDict() == {
        "volume": 4,
        "avg_sla_pct": 50.0,
        "weighted_sla_pct": 75.0,
        "error_rate_pct": 25.0,
        "escalation_rate_pct": 25.0,
        "avg_hours": 7.0,
        "moderators": 2,
    }


def test_triggers_require_exceeding_threshold_and_consecutive_days(spark):
    days = [
        (1, 100, "Warning"),
        (2, 110, "Warning"),
        (4, 116, "Warning"),
        (5, 1, "Critical"),
        (6, 1, "Warning"),
    ]
    rows = [(date(2026, 1, day), volume, status) for day, volume, status in days]
    triggers_df = detect_surge_triggers(
        spark.createDataFrame(
            rows, "report_date date, volume bigint, status_flag string"
        )
    )
    assert values(triggers_df.filter("surge"), "volume") == [116]
    assert values(triggers_df.filter("second_warning"), "volume") == [110]
