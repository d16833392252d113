"""Gender pay gap by role. Inputs are the output of `benchmarks.with_pay`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, inline, lit, struct, when

from tallyworks.functions.numeric import or_zero, percent
from tallyworks.operators.reshape import union_by_name, top
from tallyworks.plans.pay.benchmarks import (
    MEDIAN,
    QUARTILES,
    compute_mean_pay,
    compute_pay_distribution,
)

# Gender values to compare, keyed by output column prefix.
GENDERS = {"male": "Male", "female": "Female"}


def _filter_compared_genders(employees: DataFrame) -> DataFrame:
    return employees.filter(col("gender").isin(*GENDERS.values()))


def _pivot_by_gender(gender_stats: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Pivot to one row per role with male and female columns. `measures` maps output suffixes to source columns."""
    return gender_stats.groupBy("job_role").agg(
        *(
            F.max(when(col("gender") == gender, col(measure))).alias(
                f"{prefix}_{suffix}"
            )
            for suffix, measure in measures.items()
            for prefix, gender in GENDERS.items()
        )
    )


def compute_gap_by_role(employees: DataFrame) -> DataFrame:
    """Compute headcount, mean and median pay by gender for each role, and the gap as a percentage of mean male pay."""
    gender_stats = compute_pay_distribution(
        _filter_compared_genders(employees), ["job_role", "gender"], MEDIAN
    )
    role_stats = _pivot_by_gender(
        gender_stats,
        {"count": "headcount", "avg_pay": "avg_pay", "median_pay": "median_pay"},
    )
    gap_pct = percent(col("male_avg_pay") - col("female_avg_pay"), "male_avg_pay")
    return role_stats.withColumns(
        {
            "male_count": or_zero("male_count"),
            "female_count": or_zero("female_count"),
            "gap_pct": gap_pct,
        }
    )


def unpivot_gaps(gaps: DataFrame) -> DataFrame:
    """Unpivot `compute_gap_by_role` output to long format: per role, one row per gender present and a 'Gap' row."""
    gender_rows = (
        gaps.filter(col(f"{prefix}_count") > 0).select(
            "job_role",
            lit(gender).alias("row_label"),
            col(f"{prefix}_count").alias("headcount"),
            col(f"{prefix}_avg_pay").alias("avg_pay"),
        )
        for prefix, gender in GENDERS.items()
    )
    return union_by_name(
        *gender_rows, gaps.select("job_role", lit("Gap").alias("row_label"), "gap_pct")
    )


def compare_genders_in_top_roles(employees: DataFrame, count: int = 5) -> DataFrame:
    """Compute pay quartiles for men and women in the `count` highest-paid roles."""
    eligible = _filter_compared_genders(employees).filter(col("job_role").isNotNull())
    top_roles = top(
        compute_mean_pay(eligible, ["job_role"]), count, [desc("avg_pay"), "job_role"]
    )
    # The broadcast side has at most `count` rows.
    top_role_employees = eligible.join(
        broadcast(top_roles.select("job_role", "place")), "job_role"
    )
    keys = ["job_role", "gender", "place"]
    return compute_pay_distribution(top_role_employees, keys, QUARTILES).select(
        *keys, "headcount", "avg_pay", *QUARTILES
    )


def project_pay_gap(
    employees: DataFrame, years: int = 10, raise_pct: float = 10.0
) -> DataFrame:
    """Project each role's yearly and cumulative gap, assuming the same annual percentage raise for men and women."""
    starting_pay = _pivot_by_gender(
        compute_mean_pay(_filter_compared_genders(employees), ["job_role", "gender"]),
        {"start": "avg_pay"},
    )
    growth_factors = [(1 + raise_pct / 100) ** year for year in range(years)]
    schedule = array(
        *(
            struct(
                lit(year_no).alias("year_no"),
                lit(factor).alias("factor"),
                lit(sum(growth_factors[:year_no])).alias("factors_so_far"),
            )
            for year_no, factor in enumerate(growth_factors, start=1)
        )
    )
    gap = col("male_start") - col("female_start")
    return (
        starting_pay.filter(gap.isNotNull())
        .select("*", inline(schedule))
        .select(
            "job_role",
            "year_no",
            (col("male_start") * col("factor")).alias("male_pay"),
            (col("female_start") * col("factor")).alias("female_pay"),
            (gap * col("factor")).alias("yearly_gap"),
            (gap * col("factors_so_far")).alias("cumulative_gap"),
        )
    )
