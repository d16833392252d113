"""Tests for the command-line interface."""

from datetime import date

import pytest

from tallyworks.catalog import get_all_jobs
from tallyworks.cli import main, parse_settings
from tallyworks.plans.incentives.payouts import IncentivePlan, Slab
from tallyworks.plans.web.visits import Campaign

JOBS = get_all_jobs()


def test_list_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_describe_shows_job_settings(capsys):
    main(["describe", "ab_full_run"])
    assert "alpha (default: 0.05)" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "assignment", "expected"),
    [
        ("ab_significance_results", "experiment_id=007", "007"),
        ("ab_significance_results", "alpha=0.01", 0.01),
        ("retail_monthly_report", "month=2021-02-01", date(2021, 2, 1)),
        ("sales_before_after", "weeks=[2, 8]", (2, 8)),
        ("sales_before_after", "weeks=26", (26,)),
        ("platform_comparison", 'feeds={"Quick": "quick.csv"}', {"Quick": "quick.csv"}),
        (
            "web_visit_summary",
            'campaigns=[{"name": "May", "start": "2020-05-01", "end": "2020-05-31"}]',
            (Campaign("May", date(2020, 5, 1), date(2020, 5, 31)),),
        ),
        (
            "incentive_payout_run",
            'plan={"cap": 2, "slabs": [{"name": "Flat", "from_score": 0, "payout": 5}]}',
            IncentivePlan(cap=2.0, slabs=(Slab("Flat", 0, 5),)),
        ),
    ],
)
def test_settings_are_parsed_to_declared_types(name, assignment, expected):
    assert list(parse_settings(JOBS[name], [assignment]).values()) == [expected]


@pytest.mark.parametrize("assignment", ["colour=red", "days=many", "days=[1"])
def test_invalid_setting_is_rejected_before_job_runs(capsys, assignment):
    with pytest.raises(SystemExit):
        main(["run", "fraud_rolling_rate", "--data", "unused", "--set", assignment])
    assert "bad setting" in capsys.readouterr().err


@pytest.mark.parametrize("name", ["fraud_amount_bands", "attrition_by_segment"])
def test_run_prints_and_writes_result(spark, awkward_dir, tmp_path, capsys, name):
    main(["run", name, "--data", awkward_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / name))
    assert not output_df.isEmpty() and output_df.columns[0] in capsys.readouterr().out
