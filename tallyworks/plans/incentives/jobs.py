"""Incentive jobs that read the monthly advisor performance and employee tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.incentives import payouts, teams
from tallyworks.plans.incentives.payouts import IncentivePlan
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import ADVISOR_PERFORMANCE, EMPLOYEES
from tallyworks.sources.workspace import stage


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADVISOR_PERFORMANCE)


def _load_advisor_scores(
    spark: SparkSession, data_dir: str, plan: IncentivePlan
) -> DataFrame:
    scores = payouts.score_advisors(_results(spark, data_dir), plan)
    return teams.with_leaders(scores, read_table(spark, data_dir, EMPLOYEES))


def incentive_payout_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: IncentivePlan = IncentivePlan(),
) -> DataFrame:
    """Return each advisor's monthly score, slab and payout, and export the star schema as CSV for BI tools."""
    output_folder = OutputFolder.for_data(spark, data_dir, output_dir)
    scores = output_folder.write_table(
        "incentive_facts", _load_advisor_scores(spark, data_dir, plan)
    )
    tables = {
        "facts": scores,
        "months": payouts.build_month_dimension(scores),
        **teams.build_dimension_tables(scores),
    }
    output_folder.publish(
        csv={f"incentive_{name}": table for name, table in tables.items()}
    )
    return scores.select(
        "advisor_id",
        "month_year",
        "score",
        "slab",
        "incentive_amount",
        "team_lead_id",
        "area_manager_id",
    )


def incentive_hierarchy_measures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: IncentivePlan = IncentivePlan(),
) -> DataFrame:
    """Write team, area and company dashboard metrics; return them without the migration and referral columns."""
    metrics = teams.compute_hierarchy_metrics(
        _results(spark, data_dir), read_table(spark, data_dir, EMPLOYEES), plan
    )
    output_folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return output_folder.write_table("incentive_hierarchy_measures", metrics).drop(
        "migration_pct", "referral_pct"
    )


def incentive_team_vs_peers(
    spark: SparkSession, data_dir: str, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Compare each team's achievement with that of all other advisors, by month and program."""
    return teams.compare_teams_to_peers(
        _results(spark, data_dir), read_table(spark, data_dir, EMPLOYEES), plan
    )


def incentive_payout_trend(
    spark: SparkSession, data_dir: str, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Return the total payout and the advisor count per slab for each month."""
    return payouts.compute_payout_trend(_results(spark, data_dir), plan)


def incentive_program_trend(
    spark: SparkSession, data_dir: str, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Return mean achievement per sales program and month."""
    return teams.compute_program_trend(_results(spark, data_dir), plan)


def incentive_area_summary(
    spark: SparkSession, data_dir: str, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Summarize advisor scores and payouts per area manager across all months."""
    return teams.summarize_areas(_load_advisor_scores(spark, data_dir, plan), plan)


def incentive_team_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: IncentivePlan = IncentivePlan(),
    team_lead_id: int | None = None,
) -> DataFrame:
    """Write and return each team's monthly payout and capped score, compared with all other advisors.

    Also writes a summary per team across all months and, if `team_lead_id` is given, that team's advisor breakdown.
    """
    scores = _load_advisor_scores(spark, data_dir, plan)
    team_totals = stage(teams.compute_team_totals(scores))
    tables = {
        "incentive_team_scorecard": teams.build_team_scorecard(team_totals),
        "incentive_team_totals": teams.summarize_teams(team_totals),
    }
    if team_lead_id is not None:
        tables["incentive_team_advisors"] = teams.compare_team_advisors_to_peers(
            scores, team_totals, team_lead_id
        )
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "incentive_team_scorecard"
    ]
