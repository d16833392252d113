"""Reporting jobs for support and moderation tickets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.support import moderation, tickets
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import EMPLOYEES, SUPPORT_TICKETS
from tallyworks.sources.workspace import checkpoint, stage


def _load_moderation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.build_moderation_log(read_table(spark, data_dir, SUPPORT_TICKETS))


def ticket_agent_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agent_id: int | None = None,
) -> DataFrame:
    """Write and return metrics and health status per support agent. Also write the overall support KPIs.

    If `agent_id` is given, return only that agent's row and write nothing.
    """
    cases = read_table(spark, data_dir, SUPPORT_TICKETS)
    employees = read_table(spark, data_dir, EMPLOYEES)
    totals = tickets.compute_ticket_totals(cases, ["agent_id"])
    if agent_id is not None:
        return tickets.compute_agent_health(
            totals.filter(col("agent_id") == agent_id), employees
        )
    totals = checkpoint(totals)
    tables = {
        "ticket_agent_health": tickets.compute_agent_health(totals, employees),
        "ticket_headlines": tickets.summary(totals),
    }
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "ticket_agent_health"
    ]


def ticket_category_priority_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full category-by-priority matrix. Also write a summary for each dimension."""
    totals = checkpoint(
        tickets.compute_ticket_totals(
            read_table(spark, data_dir, SUPPORT_TICKETS), ["category", "priority"]
        )
    )
    tables = {
        "ticket_category_priority_grid": tickets.build_category_priority_matrix(totals),
        "ticket_category_summary": tickets.summary(totals, ["category"]).fillna(0),
        "ticket_priority_summary": tickets.summary(totals, ["priority"]).fillna(0),
    }
    return OutputFolder.for_data(spark, data_dir, output_dir).publish(tables)[
        "ticket_category_priority_grid"
    ]


def ticket_weekly_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly support ticket volume and SLA compliance."""
    return tickets.compute_weekly_sla(read_table(spark, data_dir, SUPPORT_TICKETS))


def moderation_daily_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the daily moderation report. Also write the moderation log, weekly report and KPIs."""
    moderation_log = stage(_load_moderation_log(spark, data_dir))
    daily_report = moderation.build_daily_report(moderation_log)
    tables = {
        "moderation_daily_report": daily_report,
        "moderation_weekly_report": moderation.build_weekly_report(daily_report),
        "moderation_headlines": moderation.compute_kpis(moderation_log),
    }
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    return folder.publish(tables, csv={"moderation_log": moderation_log})[
        "moderation_daily_report"
    ]


def moderation_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moderation volume, quality metrics and SLA compliance per Sunday-to-Saturday week."""
    return moderation.build_weekly_report(
        moderation.build_daily_report(_load_moderation_log(spark, data_dir))
    )


def moderation_scorecards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the moderator and content category scorecards and return their union."""
    moderation_log = stage(_load_moderation_log(spark, data_dir))
    tables = {
        "moderator_scorecard": moderation.moderator_scorecard(moderation_log),
        "moderation_category_scorecard": moderation.build_scorecard(
            moderation_log, ["category"]
        ),
    }
    moderators, categories = (
        OutputFolder.for_data(spark, data_dir, output_dir).publish(tables).values()
    )
    scorecards = union_by_name(
        moderators.withColumn("grain", lit("moderator")),
        categories.withColumn("grain", lit("category")),
    )
    return scorecards.select(
        "grain", "agent_id", *categories.columns, "performance_tier"
    )


def moderation_surge_triggers(
    spark: SparkSession, data_dir: str, surge_pct: int = 110
) -> DataFrame:
    """Flag days with a moderation volume surge or a second consecutive SLA warning."""
    return moderation.detect_surge_triggers(
        moderation.build_daily_report(_load_moderation_log(spark, data_dir)), surge_pct
    )


def moderation_regime_comparison(
    spark: SparkSession,
    data_dir: str,
    incident_start: date = date(2026, 2, 4),
    incident_end: date = date(2026, 2, 8),
) -> DataFrame:
    """Compare moderation metrics across incident days, Mondays, weekends and other weekdays."""
    return moderation.compare_day_types(
        _load_moderation_log(spark, data_dir), incident_start, incident_end
    )
