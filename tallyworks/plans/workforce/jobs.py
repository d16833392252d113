"""Workforce jobs over the employee table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.workforce import staffing
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import EMPLOYEES


def attrition_by_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2026, 6, 30),
) -> DataFrame:
    """Write and return the dashboard table of headcount, attrition and tenure by segment."""
    report = staffing.compute_attrition(read_table(spark, data_dir, EMPLOYEES), as_of)
    return OutputFolder.for_data(spark, data_dir, output_dir).write_table(
        "attrition_by_segment", report
    )


def headcount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual hires, exits, year-end headcount and attrition for each department."""
    return staffing.headcount_by_year(read_table(spark, data_dir, EMPLOYEES))


def hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's full reporting line, flagging broken manager references and cycles."""
    return staffing.resolve_reporting_lines(read_table(spark, data_dir, EMPLOYEES))
