"""Worked examples for the pay, workforce and incentive jobs.

Covers tied means and medians, a null salary, a termination date before the hire date,
and advisors on payout slab boundaries.
"""

import math

import pytest

from tallyworks.plans.incentives.jobs import incentive_team_scorecard
from tallyworks.plans.incentives.payouts import PROGRAM_WEIGHTS
from tallyworks.sources.schemas import EMPLOYEES
from tests.helpers import values, write_tables
from tests.worked_examples.examples import Example, parametrize_examples, make_rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    employees = make_rows(
        EMPLOYEES,
        "employee_id manager_id gender job_role city company_type experience_years education base_salary bonus "
        "hire_date term_date",
        (1, 10, "Male", "dev", "N", "A", 0, "BSc", "8", "2", "2020-01-01", None),
        (
            2,
            10,
            "Male",
            "dev",
            "N",
            "A",
            2,
            "BSc",
            "20",
            None,
            "2020-12-31",
            "2022-01-01",
        ),
        (3, 20, "Female", "dev", "N", "B", 2, "MSc", "15", None, "2022-06-01", None),
        (
            4,
            None,
            "Female",
            "dev",
            "S",
            "C",
            3,
            "PhD",
            "3",
            None,
            "2022-06-01",
            "2022-05-01",
        ),
        (5, None, "Other", "ops", "S", "C", -1, None, "9", None, "2022-06-30", None),
        (6, None, "Female", "dev", "S", "C", 1, "BSc", None, "5", "2022-06-30", None),
        industry="I",
        department="X",
    )
    # Each advisor has the same target attainment in every program. Advisor 99 has no matching employee record.
    attainments = [
        (1, "Jan-26", 200),
        (2, "Jan-26", 60),
        (3, "Jan-26", 80),
        (99, "Jan-26", 50),
        (1, "Feb-26", 70),
    ]
    performance_rows = [
        {"advisor_id": advisor_id, "month_year": month}
        | {f"{program}_target": 100 for program in PROGRAM_WEIGHTS}
        | {f"{program}_achieved": attainment_pct for program in PROGRAM_WEIGHTS}
        for advisor_id, month, attainment_pct in [*attainments, attainments[0]]
    ]
    return write_tables(
        tmp_path_factory.mktemp("people"),
        {"employees": employees, "advisor_performance": performance_rows},
    )


@parametrize_examples(
    Example("pay_gap_by_role", [("dev", 2, 2, 15, 9, 15, 9, 40)]),
    Example(
        "pay_grid_city_role",
        [("N", "dev", 3, 15, 15, 5), ("S", "dev", 1, 3, 3, None)],
        "job_role = 'dev'",
    ),
    Example(
        "pay_grid_role_industry",
        [("dev", "I", 4, 12.5, 12, math.sqrt(158 / 3)), ("ops", "I", 1, 9, 9, None)],
    ),
    Example(
        "pay_city_spread",
        [("N", 3, 10, 12.5, 15, 17.5, 20), ("S", 2, 3, 4.5, 6, 7.5, 9)],
    ),
    Example(
        "pay_experience_curve",
        [
            ("0", "dev", 1, 8, 2, 10, 10),
            ("1-2", "dev", 2, 17.5, 0, 17.5, 17.5),
            ("3-5", "dev", 1, 3, 0, 3, 3),
            ("unknown", "ops", 1, 9, 0, 9, 9),
        ],
    ),
    Example(
        "pay_company_rank",
        [
            ("dev", "A", 2, 15, 1, 1500 / 33),
            ("dev", "B", 1, 15, 1, 1500 / 33),
            ("dev", "C", 1, 3, 3, 300 / 33),
        ],
        "job_role = 'dev'",
    ),
    Example(
        "pay_premiums",
        [
            ("education", "BSc", 2, 15, 15, 400 / 11, 400, 1),
            ("education", "MSc", 1, 15, 15, 400 / 11, 400, 1),
            ("education", "PhD", 1, 3, 3, -800 / 11, 0, 2),
        ],
    ),
    Example(
        "pay_industry_percentiles",
        [
            ("I", "A", 2, 15, 12.5, 17.5, 19, 1),
            ("I", "B", 1, 15, 15, 15, 15, 1),
            ("I", "C", 2, 6, 4.5, 7.5, 8.4, 3),
        ],
    ),
    Example(
        "pay_fresher_top_roles",
        [("dev", "I", "A", 2, 15, 15, 20, 1)],
        settings={"min_headcount": 2},
    ),
    Example(
        "pay_top_roles_by_gender",
        [
            ("dev", "Male", 1, 2, 15, 12.5, 15, 17.5),
            ("dev", "Female", 1, 2, 9, 6, 9, 12),
        ],
    ),
    Example(
        "pay_education_spread",
        [
            ("BSc", 1, 2, 10, 12.5, 15, 17.5, 20),
            ("MSc", 2, 1, 15, 15, 15, 15, 15),
            (None, 3, 1, 9, 9, 9, 9, 9),
            ("PhD", 4, 1, 3, 3, 3, 3, 3),
        ],
    ),
    Example(
        "attrition_by_segment",
        [("gender", "Male", 2, 1, 1, 50, 25, 50, (2372 + 366) / 2)],
        "label = 'Male'",
    ),
    Example(
        "headcount_by_year",
        [("X", 2020, 2, 0, 2, 0), ("X", 2021, 0, 0, 2, 0), ("X", 2022, 3, 1, 4, 20)],
    ),
    Example(
        "incentive_team_scorecard",
        [
            (10, "Jan-26", 2, 95, 14000, 65, 4000, 30),
            (20, "Jan-26", 1, 80, 8000, 80, 14000 / 3, 0),
            (10, "Feb-26", 1, 70, 5000, None, None, None),
        ],
    ),
    Example(
        "incentive_payout_trend",
        [
            ("2026-01-01", 1, 1, 0, 1, 1, 25, 22000, None),
            ("2026-02-01", 0, 0, 1, 0, 0, 0, 5000, -17000),
        ],
    ),
    Example(
        "incentive_team_vs_peers",
        [
            (10, "Jan-26", "ci", 2, 95, 65, 30, 80),
            (10, "Feb-26", "ci", 1, 70, None, None, 70),
        ],
        "team_lead_id = 10 AND program = 'ci'",
    ),
    Example(
        "incentive_program_trend",
        [("Jan-26", "ci", 4, 80), ("Feb-26", "ci", 1, 70)],
        "program = 'ci'",
    ),
    Example("incentive_area_summary", [(None, 4, 78, 27000, 20, 25)]),
    Example(
        "incentive_hierarchy_measures",
        [
            ("company", None, "2026-01-01", 4, 97.5, 97.5, 97.5, 97.5, 97.5, None),
            ("company", None, "2026-02-01", 1, 70, 70, 70, 70, 70, -2750 / 97.5),
        ],
        "grain = 'company'",
    ),
)
def test_job_returns_expected_rows(spark, data_dir, example):
    example.check(spark, data_dir)


def test_team_scorecard_outputs_totals_and_selected_team_advisors(spark, data_dir):
    incentive_team_scorecard(spark, data_dir, team_lead_id=10)
    totals_df = spark.table("incentive_team_totals")
    advisors_df = spark.table("incentive_team_advisors")
    assert values(totals_df, *totals_df.columns) == [
        (10, 260 / 3, 19000),
        (20, 80, 8000),
    ]
    assert values(advisors_df, *advisors_df.columns) == [
        (10, 1, 100, 8500, 65, 4000, 35),
        (10, 2, 60, 2000, 65, 4000, -5),
    ]
