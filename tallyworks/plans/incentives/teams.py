"""Advisor achievement rolled up to team, area and company level."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct

from tallyworks.functions.columns import alias_columns, sums
from tallyworks.functions.dates import month_number
from tallyworks.functions.numeric import percent, percent_change, ratio
from tallyworks.operators.lookup import join_dimension
from tallyworks.plans.incentives.payouts import (
    IncentivePlan,
    achievement,
    with_month_start,
)
from tallyworks.sources.workspace import stage

TEAM_TOTAL_COLUMNS = ("advisors", "points", "total_paid")


def with_leaders(facts: DataFrame, employees: DataFrame) -> DataFrame:
    """Add each advisor's `team_lead_id` and `area_manager_id`; null where the manager is missing or unknown."""
    team_leads = employees.select(
        col("employee_id").alias("advisor_id"), col("manager_id").alias("team_lead_id")
    )
    area_managers = team_leads.toDF("team_lead_id", "area_manager_id")
    hierarchy = join_dimension(
        team_leads, area_managers, ["team_lead_id"], spread_by="advisor_id"
    )
    return facts.join(hierarchy, "advisor_id", "left")


def build_dimension_tables(scores: DataFrame) -> dict[str, DataFrame]:
    """Build the star schema's advisor, team lead and area manager dimensions from the score fact table."""
    advisors = scores.select("advisor_id", "team_lead_id", "area_manager_id").distinct()
    team_leads = (
        advisors.filter(col("team_lead_id").isNotNull())
        .groupBy("team_lead_id", "area_manager_id")
        .agg(count("*").alias("advisors"))
    )
    area_managers = (
        team_leads.filter(col("area_manager_id").isNotNull())
        .groupBy("area_manager_id")
        .agg(count("*").alias("teams"), *sums("advisors"))
    )
    return {
        "advisors": advisors,
        "team_leads": team_leads,
        "area_managers": area_managers,
    }


def compute_hierarchy_metrics(
    performance: DataFrame, employees: DataFrame, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Compute uncapped monthly scores and their month-over-month change at team, area and company level.

    `score` uses the group's summed target and achieved values, so larger targets carry more weight.
    `avg_advisor_score` weights all advisors equally.
    """
    program_columns = [
        f"{program}_{suffix}"
        for program in plan.weights
        for suffix in ("target", "achieved")
    ]
    team_totals = (
        with_leaders(performance.distinct(), employees)
        .groupBy(
            "month_year",
            col("team_lead_id").alias("team"),
            col("area_manager_id").alias("area"),
        )
        .agg(
            count("*").alias("advisors"),
            F.sum(plan.score(achievement)).alias("advisor_scores"),
            *sums(*program_columns),
        )
        .withColumn("company", lit(None))
    )
    sum_columns = ["advisors", "advisor_scores", *program_columns]
    hierarchy_totals = (
        with_month_start(team_totals)
        .unpivot(
            ["month_start", *sum_columns],
            ["team", "area", "company"],
            "grain",
            "leader_id",
        )
        .groupBy("grain", "leader_id", "month_start")
        .agg(*sums(*sum_columns))
        .withColumn("score", plan.score(achievement))
    )
    prev_month_window = (
        Window.partitionBy("grain", "leader_id")
        .orderBy(month_number("month_start"))
        .rangeBetween(-1, -1)
    )
    return hierarchy_totals.select(
        "grain",
        "leader_id",
        "month_start",
        "advisors",
        "score",
        *(
            (100 * achievement(program)).alias(f"{program}_pct")
            for program in plan.weights
        ),
        ratio("advisor_scores", "advisors").alias("avg_advisor_score"),
        percent_change("score", F.max("score").over(prev_month_window)).alias(
            "score_change_pct"
        ),
    )


def _compute_program_totals(
    performance: DataFrame, group_keys: list[str], plan: IncentivePlan
) -> DataFrame:
    """Count `advisors` and sum their capped achievement percentages as `points`, per group and `program`."""
    aggregates = (
        F.sum(100 * plan.capped_achievement(program)).alias(program)
        for program in plan.weights
    )
    totals = performance.groupBy(*group_keys).agg(
        count("*").alias("advisors"), *aggregates
    )
    return totals.unpivot(
        [*group_keys, "advisors"], list(plan.weights), "program", "points"
    )


def compute_program_trend(
    performance: DataFrame, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Compute the advisors' mean capped achievement percentage per program and month."""
    monthly_totals = _compute_program_totals(
        performance.distinct(), ["month_year"], plan
    )
    return monthly_totals.select(
        "month_year",
        "program",
        "advisors",
        ratio("points", "advisors").alias("program_pct"),
    )


def compare_teams_to_peers(
    performance: DataFrame, employees: DataFrame, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Compare each team's mean capped achievement with that of all other advisors, by month and program.

    Peer totals are the monthly totals minus the team's own, which avoids a pairwise self-join of teams.
    """
    program_totals = stage(
        _compute_program_totals(
            with_leaders(performance.distinct(), employees),
            ["team_lead_id", "month_year"],
            plan,
        )
    )
    teams = program_totals.filter(col("team_lead_id").isNotNull())
    company_totals = program_totals.groupBy("month_year", "program").agg(
        F.sum("advisors").alias("all_advisors"), F.sum("points").alias("all_points")
    )

    team_pct = ratio("points", "advisors")
    peer_pct = ratio(
        col("all_points") - col("points"), col("all_advisors") - col("advisors")
    )
    return join_dimension(
        teams,
        stage(company_totals),
        ["month_year", "program"],
        spread_by="team_lead_id",
    ).select(
        "team_lead_id",
        "month_year",
        "program",
        "advisors",
        team_pct.alias("team_pct"),
        peer_pct.alias("peer_pct"),
        (team_pct - peer_pct).alias("gap_pp"),
        ratio("all_points", "all_advisors").alias("program_pct"),
    )


def summarize_areas(
    scores: DataFrame, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Compute the mean score, total payout and top-slab rates per area manager across all months."""
    top_slab = plan.slabs[-1].name
    advisor_totals = scores.groupBy("area_manager_id", "advisor_id").agg(
        count("*").alias("months"),
        count_if(col("slab") == top_slab).alias("top_months"),
        *sums("score", "incentive_amount"),
    )
    return advisor_totals.groupBy("area_manager_id").agg(
        count("*").alias("advisors"),
        ratio(F.sum("score"), F.sum("months")).alias("avg_score"),
        F.sum("incentive_amount").alias("total_paid"),
        percent(F.sum("top_months"), F.sum("months")).alias("top_slab_month_pct"),
        percent(count_if(col("top_months") > 0), count("*")).alias(
            "top_slab_advisor_pct"
        ),
    )


def compute_team_totals(scores: DataFrame) -> DataFrame:
    """Count advisors and sum their scores and payouts per team and month, including the null `team_lead_id` group."""
    return scores.groupBy("team_lead_id", "month_year").agg(
        count("*").alias("advisors"),
        F.sum(col("score").cast("decimal(18,1)")).alias("points"),
        F.sum("incentive_amount").alias("total_paid"),
    )


def _peer_comparison_columns(
    score: Column, peer_totals: Mapping[str, Column]
) -> list[Column]:
    peer_score = ratio(peer_totals["points"], peer_totals["advisors"])
    peer_avg_paid = ratio(peer_totals["total_paid"], peer_totals["advisors"])
    return alias_columns(
        {
            "peer_score": peer_score,
            "peer_avg_paid": peer_avg_paid,
            "score_gap": score - peer_score,
        }
    )


def build_team_scorecard(team_totals: DataFrame) -> DataFrame:
    """Compare each team's monthly score and payout with all other advisors, using `compute_team_totals` output."""
    company_totals = stage(
        team_totals.groupBy("month_year").agg(
            struct(*sums(*TEAM_TOTAL_COLUMNS)).alias("everyone")
        )
    )
    teams = team_totals.filter(col("team_lead_id").isNotNull())
    avg_score = ratio("points", "advisors")
    peer_totals = {
        name: col("everyone")[name] - col(name) for name in TEAM_TOTAL_COLUMNS
    }
    return join_dimension(
        teams, company_totals, ["month_year"], spread_by="team_lead_id"
    ).select(
        "team_lead_id",
        "month_year",
        "advisors",
        avg_score.alias("avg_score"),
        "total_paid",
        *_peer_comparison_columns(avg_score, peer_totals),
    )


def summarize_teams(team_totals: DataFrame) -> DataFrame:
    """Compute each team's mean score and total payout across all months, using `compute_team_totals` output."""
    by_team = team_totals.filter(col("team_lead_id").isNotNull()).groupBy(
        "team_lead_id"
    )
    return by_team.agg(
        ratio(F.sum("points"), F.sum("advisors")).alias("avg_score"),
        *sums("total_paid"),
    )


def compare_team_advisors_to_peers(
    scores: DataFrame, team_totals: DataFrame, team_lead_id: int
) -> DataFrame:
    """Compare the mean monthly score and payout of each advisor in a team with all advisors outside it."""
    in_team = col("team_lead_id").eqNullSafe(team_lead_id)
    by_advisor = scores.filter(in_team).groupBy("team_lead_id", "advisor_id")
    averages = by_advisor.agg(
        avg("score").alias("avg_score"), avg("incentive_amount").alias("avg_paid")
    )
    peer_totals = (
        team_totals.filter(~in_team).agg(struct(*sums(*TEAM_TOTAL_COLUMNS))).scalar()
    )
    return averages.select(
        "*",
        *_peer_comparison_columns(
            col("avg_score"), {name: peer_totals[name] for name in TEAM_TOTAL_COLUMNS}
        ),
    )
