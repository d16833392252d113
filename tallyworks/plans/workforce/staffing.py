"""Headcount, attrition and reporting hierarchy transformations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    lit,
    when,
    year,
)

from tallyworks.functions.numeric import percent, ratio
from tallyworks.operators.hierarchy import flatten
from tallyworks.operators.reshape import fill_periods, totals_by_dimension

SEGMENT_COLUMNS = (
    "department",
    "job_role",
    "education",
    "city",
    "gender",
    "overtime",
    "performance_rating",
)


def compute_attrition(
    employees: DataFrame, as_of: date, segments: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute headcount, attrition and tenure overall and by segment. Active employees' tenure runs to `as_of`."""
    days_employed = datediff(coalesce("term_date", lit(as_of)), "hire_date")
    tenure = when(days_employed >= 0, days_employed)
    aggregations = {
        "headcount": count("*"),
        "active": count_if(col("term_date").isNull()),
        "terminated": count("term_date"),
        "tenure_days": F.sum(tenure),
        "tenures": count(tenure),
    }
    dimensions = {**{segment: segment for segment in segments}, "all": lit("all")}
    dimension_window = Window.partitionBy("dimension")
    return totals_by_dimension(employees, dimensions, aggregations).select(
        "dimension",
        "label",
        "headcount",
        "active",
        "terminated",
        percent("terminated", "headcount").alias("attrition_pct"),
        percent("active", F.sum("active").over(dimension_window)).alias(
            "active_share_pct"
        ),
        percent("terminated", F.sum("terminated").over(dimension_window)).alias(
            "leaver_share_pct"
        ),
        ratio("tenure_days", "tenures").alias("avg_tenure_days"),
    )


def headcount_by_year(employees: DataFrame) -> DataFrame:
    """Compute annual hires, exits and year-end headcount by department, excluding records terminated before hire."""
    valid_employees = employees.filter(
        col("term_date").isNull() | (col("term_date") >= col("hire_date"))
    )
    annual_changes = (
        valid_employees.unpivot("department", ["hire_date", "term_date"], "move", "day")
        .filter(col("day").isNotNull())
        .groupBy("department", year("day").alias("calendar_year"))
        .agg(
            count_if(col("move") == "hire_date").alias("hires"),
            count_if(col("move") == "term_date").alias("exits"),
        )
    )
    cumulative_window = Window.partitionBy("department").orderBy("calendar_year")
    return (
        fill_periods(annual_changes, "calendar_year", keys=["department"])
        .withColumn(
            "year_end_headcount",
            F.sum(col("hires") - col("exits")).over(cumulative_window),
        )
        .withColumn(
            "attrition_pct", percent("exits", col("year_end_headcount") + col("exits"))
        )
    )


def resolve_reporting_lines(employees: DataFrame) -> DataFrame:
    """Flatten the manager hierarchy into each employee's chain status, root ID, depth and ID path."""
    return flatten(employees, "employee_id", "manager_id").select(
        "employee_id",
        "chain_end",
        get("path", 0).alias("root_id"),
        (array_size("path") - 1).alias("depth"),
        array_join(col("path").cast("array<string>"), "/").alias("id_path"),
    )
