"""Support desk reports. Open tickets count as neither meeting nor breaching their SLA."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from tallyworks.functions.columns import ColumnOrName, first_match, alias_columns
from tallyworks.functions.dates import monday_of
from tallyworks.functions.numeric import money_ratio, or_zero, percent, ratio
from tallyworks.operators.reshape import fill_grid, global_window

_TOTAL_COLUMNS = (
    "tickets",
    "sla_met",
    "sla_breached",
    "hours",
    "timed",
    "csat_points",
    "rated",
)


def compute_ticket_totals(
    cases: DataFrame, group_keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate support tickets by `group_keys` into additive counts and sums that `summary` can roll up."""
    resolution_hours = col("resolution_hours")
    target_hours = col("sla_target_hours")
    return (
        cases.filter(col("desk") == "support")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("tickets"),
            count_if(resolution_hours <= target_hours).alias("sla_met"),
            count_if(resolution_hours > target_hours).alias("sla_breached"),
            F.sum(resolution_hours).alias("hours"),
            count(resolution_hours).alias("timed"),
            F.sum("csat_score").alias("csat_points"),
            count("csat_score").alias("rated"),
        )
    )


def summary(totals: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Roll up ticket totals into volume, SLA compliance, resolution time and CSAT, by `group_keys` or overall."""
    group_totals = totals.groupBy(*group_keys).agg(
        *alias_columns({name: or_zero(F.sum(name)) for name in _TOTAL_COLUMNS})
    )
    return group_totals.select(
        *group_keys,
        "tickets",
        "sla_met",
        "sla_breached",
        percent("sla_met", "tickets").alias("sla_pct"),
        money_ratio("hours", "timed").alias("avg_hours"),
        ratio("csat_points", "rated").alias("avg_csat"),
    )


def compute_agent_health(agent_totals: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each agent's summary with department, tier and health status. Unassigned tickets share one row."""
    sla_pct = col("sla_pct")
    avg_hours = col("avg_hours")
    health_status = first_match(
        [
            ((sla_pct < 75) & (avg_hours > 20), "Critical"),
            ((sla_pct < 85) | (avg_hours > 15), "Warning"),
        ],
        "Healthy",
    )
    agent_lookup = employees.select(
        col("employee_id").alias("agent_id"), "department", "tier"
    )
    agent_metrics = summary(agent_totals, ["agent_id"]).join(
        agent_lookup, "agent_id", "left"
    )
    return agent_metrics.fillna("Unknown", ["department", "tier"]).withColumn(
        "health", health_status
    )


def build_category_priority_matrix(totals: DataFrame) -> DataFrame:
    """Summarize every combination of category and priority, filling missing metrics with zero."""
    return summary(
        fill_grid(totals, ["category"], across="priority"), ["category", "priority"]
    ).fillna(0)


def compute_weekly_sla(cases: DataFrame) -> DataFrame:
    """Return volume, SLA compliance and average resolution time for each week that has tickets."""
    weekly_metrics = summary(
        compute_ticket_totals(cases, [monday_of("opened_on").alias("week_start")]),
        ["week_start"],
    )
    week_index = row_number().over(global_window().orderBy("week_start"))
    return weekly_metrics.select(
        "week_start", week_index.alias("week_index"), "tickets", "sla_pct", "avg_hours"
    )
