"""Validation reporting: the before/after quality scorecard and the per-rule audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.numeric import or_zero, percent
from tallyworks.plans.quality.validation import DEDUP_KEY, UNREADABLE, VALID

ISSUES = (
    "duplicates",
    "missing_amount",
    "missing_customer",
    "negative_amount",
    "bad_channel",
    "orphans",
    "bad_date",
)


def _get_audit_rules() -> list[tuple[str, Column, Column, str]]:
    """Return (rule ID, before count, after count, description) for each rule, in the order applied."""

    def count_invalid(status_col: str) -> tuple[Column, Column]:
        return count_if(col(status_col) != VALID), count_if(
            col(status_col) == UNREADABLE
        )

    def count_flagged(flag_col: str) -> tuple[Column, Column]:
        flagged_count = count_if(col(flag_col) == 1)
        return flagged_count, flagged_count

    return [
        (
            "VR-01",
            or_zero(F.sum("copies")),
            count("*"),
            "Repeats removed; the earliest line of each is kept",
        ),
        (
            "VR-02",
            *count_invalid("date_state"),
            "Value dates rewritten as yyyy-MM-dd; unreadable ones are left as typed",
        ),
        (
            "VR-03",
            *count_invalid("channel_state"),
            "Channels given their proper spelling; unknown ones are left as typed",
        ),
        (
            "VR-04",
            *count_flagged("missing_amount_flag"),
            "Records without an amount flagged",
        ),
        (
            "VR-05",
            *count_flagged("missing_customer_flag"),
            "Records without a customer flagged",
        ),
        (
            "VR-06",
            *count_flagged("negative_amount_flag"),
            "Records with a negative amount flagged",
        ),
        (
            "VR-07",
            *count_flagged("orphan_flag"),
            "Records whose customer is not in the customer master flagged",
        ),
    ]


def audit_log(validated: DataFrame) -> DataFrame:
    """Return before and after counts for each rule, in order. Rules after the first count deduplicated rows."""
    entries = (
        struct(
            lit(rule_id).alias("rule_id"),
            before.alias("before_count"),
            after.alias("after_count"),
            (before - after).alias("records_affected"),
            lit(note).alias("note"),
        )
        for rule_id, before, after, note in _get_audit_rules()
    )
    return validated.agg(array(*entries).alias("entries")).select(inline("entries"))


def build_quality_scorecard(validated: DataFrame) -> DataFrame:
    """Compute issue counts and a quality score for the 'before' and 'after' stages from the validated rows.

    Duplicates of a record share all its issues, so weighting by `copies` reproduces the raw feed's counts.
    """
    before = _stage_counts(
        "before",
        weight=col("copies"),
        distinct_records=count("*"),
        bad_channel=col("channel_state") != VALID,
        bad_date=col("date_state") != VALID,
    )
    after = _stage_counts(
        "after",
        weight=lit(1),
        distinct_records=count_distinct(struct(*DEDUP_KEY)),
        bad_channel=col("channel_state") == UNREADABLE,
        bad_date=col("date_state") == UNREADABLE,
    )
    return (
        validated.agg(array(before, after).alias("stages"))
        .select(inline("stages"))
        .withColumn("total_issues", sum(col(issue) for issue in ISSUES))
        .withColumn(
            "score_pct",
            greatest(100 - or_zero(percent("total_issues", "total_rows")), lit(0.0)),
        )
    )


def _stage_counts(
    stage: str,
    weight: Column,
    distinct_records: Column,
    bad_channel: Column,
    bad_date: Column,
) -> Column:
    def weighted_count_if(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, weight)))

    total_rows = or_zero(F.sum(weight))
    counts = {
        "stage": lit(stage),
        "total_rows": total_rows,
        "duplicates": total_rows - distinct_records,
        "missing_amount": weighted_count_if(col("missing_amount_flag") == 1),
        "missing_customer": weighted_count_if(col("missing_customer_flag") == 1),
        "negative_amount": weighted_count_if(col("negative_amount_flag") == 1),
        "bad_channel": weighted_count_if(bad_channel),
        "orphans": weighted_count_if(col("orphan_flag") == 1),
        "bad_date": weighted_count_if(bad_date),
    }
    return struct(*alias_columns(counts))


def compute_issue_changes(scorecard: DataFrame) -> DataFrame:
    """Return each issue's count and percentage of rows before and after cleaning, and the change in both."""
    entries = (
        struct(
            lit(issue).alias("issue"),
            col("before")[issue].alias("before_count"),
            percent(col("before")[issue], "before.total_rows").alias("before_pct"),
            col("after")[issue].alias("after_count"),
            percent(col("after")[issue], "after.total_rows").alias("after_pct"),
        )
        for issue in (*ISSUES, "total_issues")
    )
    changes = {
        "count_change": col("after_count") - col("before_count"),
        "change_pp": col("after_pct") - col("before_pct"),
    }
    stages = {
        stage: F.max(when(col("stage") == stage, struct(*scorecard.columns)))
        for stage in ("before", "after")
    }
    return (
        scorecard.agg(*alias_columns(stages))
        .select(inline(array(*entries)))
        .withColumns(changes)
    )
