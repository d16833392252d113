"""Content moderation reports, built from a log with one row per day, moderator and category.

SLA compliance is measured in two ways. `avg_sla_pct` weights each log row equally and determines the
status flags; `weighted_sla_pct` weights each review equally.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    unix_date,
    year,
)

from tallyworks.functions.columns import (
    bucketize,
    count_labels,
    first_match,
    holds,
    alias_columns,
    sums,
)
from tallyworks.functions.dates import sunday_week_of_year, weekday_number
from tallyworks.functions.numeric import money_ratio, or_zero, percent, ratio
from tallyworks.operators.reshape import global_window

# Minimum SLA compliance percentage for each status and tier.
STATUS_THRESHOLDS = {90: "Warning", 95: "Healthy"}
TIER_THRESHOLDS = {88: "Needs Review", 93: "Standard", 97: "Top Performer"}

ERROR_KINDS = {"false_positives": "False Positive", "false_negatives": "False Negative"}


def _grade_compliance(
    compliance_col: str, lowest_label: str, thresholds: dict[int, str]
) -> Column:
    """Bucket compliance, rounding to six decimals so floating-point error cannot push a mean below a threshold."""
    return bucketize(F.round(compliance_col, 6), lowest_label, thresholds)


def build_moderation_log(cases: DataFrame) -> DataFrame:
    """Aggregate moderation reviews by day, moderator and category, and add an SLA status flag to each row."""
    moderation_log = (
        cases.filter(col("desk") == "moderation")
        .groupBy(col("opened_on").alias("report_date"), "agent_id", "category")
        .agg(
            count("*").alias("volume"),
            count_if(col("resolution_hours") > col("sla_target_hours")).alias(
                "breaches"
            ),
            count_if(col("ticket_status") == "Escalated").alias("escalations"),
            *alias_columns(count_labels("qa_result", ERROR_KINDS)),
            F.sum("resolution_hours").alias("review_hours"),
            count("resolution_hours").alias("timed_reviews"),
        )
        .withColumn("sla_pct", percent(col("volume") - col("breaches"), "volume"))
    )
    return moderation_log.withColumn(
        "status_flag", _grade_compliance("sla_pct", "Critical", STATUS_THRESHOLDS)
    )


def _get_aggregates(*metric_names: str) -> list[Column]:
    """Return aliased aggregate expressions for the requested moderation log metrics."""
    volume = F.sum("volume")
    breaches = F.sum("breaches")
    errors = F.sum("false_positives") + F.sum("false_negatives")
    agg_exprs = {
        **{
            name: or_zero(F.sum(name))
            for name in ("volume", "breaches", "escalations", *ERROR_KINDS)
        },
        "errors": errors,
        "avg_hours": money_ratio(F.sum("review_hours"), F.sum("timed_reviews")),
        "error_rate_pct": percent(errors, volume),
        "escalation_rate_pct": percent(F.sum("escalations"), volume),
        "breach_pct": percent(breaches, volume),
        "avg_sla_pct": avg("sla_pct"),
        "weighted_sla_pct": percent(volume - breaches, volume),
    }
    return [agg_exprs[name].alias(name) for name in metric_names]


def build_daily_report(moderation_log: DataFrame) -> DataFrame:
    """Return daily volume, quality metrics, SLA compliance and status, with Sunday-to-Saturday weekly aggregates."""
    daily_metrics = moderation_log.groupBy(
        "report_date", sunday_week_of_year("report_date").alias("week_no")
    ).agg(
        *_get_aggregates(
            "volume",
            "breaches",
            "escalations",
            "errors",
            "avg_sla_pct",
            "weighted_sla_pct",
        )
    )
    week_window = Window.partitionBy(year("report_date"), "week_no")
    return daily_metrics.withColumns(
        {
            "status_flag": _grade_compliance(
                "avg_sla_pct", "Critical", STATUS_THRESHOLDS
            ),
            "week_volume": F.sum("volume").over(week_window),
            "week_avg_sla_pct": avg("avg_sla_pct").over(week_window),
        }
    )


def build_weekly_report(daily_report: DataFrame) -> DataFrame:
    """Roll up `build_daily_report` output by week. SLA compliance is the unweighted mean of the daily values."""
    return daily_report.groupBy(
        year("report_date").alias("calendar_year"), "week_no"
    ).agg(
        count("*").alias("days"),
        *sums("volume", "breaches", "escalations", "errors"),
        avg("avg_sla_pct").alias("avg_sla_pct"),
    )


def compute_kpis(moderation_log: DataFrame) -> DataFrame:
    """Return one row with volume, SLA compliance, error and escalation rates, review time and moderator count."""
    metric_names = (
        "volume",
        "avg_sla_pct",
        "weighted_sla_pct",
        "error_rate_pct",
        "escalation_rate_pct",
        "avg_hours",
    )
    return moderation_log.agg(
        *_get_aggregates(*metric_names), count_distinct("agent_id").alias("moderators")
    )


def build_scorecard(moderation_log: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate volume, review time, errors, escalations and SLA compliance by `group_keys`."""
    metric_names = (
        "volume",
        "avg_hours",
        *ERROR_KINDS,
        "error_rate_pct",
        "escalations",
        "avg_sla_pct",
        "weighted_sla_pct",
    )
    return moderation_log.groupBy(*group_keys).agg(*_get_aggregates(*metric_names))


def moderator_scorecard(moderation_log: DataFrame) -> DataFrame:
    """Return the `build_scorecard` metrics and a performance tier for each moderator."""
    return build_scorecard(moderation_log, ["agent_id"]).withColumn(
        "performance_tier", _grade_compliance("avg_sla_pct", "At Risk", TIER_THRESHOLDS)
    )


def detect_surge_triggers(
    daily_report: DataFrame, surge_pct: int = 110, baseline_days: int = 7
) -> DataFrame:
    """Flag days with volume above `surge_pct` percent of the trailing average, or a second consecutive warning."""
    date_window = global_window().orderBy(unix_date("report_date"))
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    previous_day_window = date_window.rangeBetween(-1, -1)
    trailing_volume = F.sum("volume").over(baseline_window)
    trailing_days = count("volume").over(baseline_window)
    is_warning = col("status_flag") == "Warning"
    return daily_report.select(
        "report_date",
        "volume",
        ratio(trailing_volume, trailing_days).alias("baseline"),
        # Use integer arithmetic so volume exactly at the threshold is not flagged as a surge.
        holds(col("volume") * trailing_days * 100 > trailing_volume * surge_pct).alias(
            "surge"
        ),
        "status_flag",
        holds(is_warning & bool_or(is_warning).over(previous_day_window)).alias(
            "second_warning"
        ),
    )


def compare_day_types(
    moderation_log: DataFrame, incident_start: date, incident_end: date
) -> DataFrame:
    """Compare volume and SLA compliance across incident days, Mondays, weekends and other weekdays."""
    report_date = col("report_date")
    weekday = weekday_number("report_date")
    day_type = first_match(
        [
            (report_date.between(incident_start, incident_end), "incident"),
            (weekday == 1, "monday"),
            (weekday >= 6, "weekend"),
        ],
        "weekday",
    )
    return moderation_log.groupBy(day_type.alias("regime")).agg(
        count_distinct(report_date).alias("days"),
        *_get_aggregates("volume"),
        ratio(F.sum("volume"), count_distinct(report_date)).alias("avg_daily_volume"),
        *_get_aggregates("breach_pct", "avg_sla_pct"),
    )
