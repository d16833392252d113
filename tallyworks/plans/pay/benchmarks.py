"""Salary benchmarks by location, role, experience, company type and education. All percentiles are exact."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    lit,
    row_number,
)

from tallyworks.functions.columns import bucketize
from tallyworks.functions.numeric import (
    decimal_mean,
    money_ratio,
    or_zero,
    percent,
    percent_change,
)
from tallyworks.operators.distribution import describe
from tallyworks.operators.reshape import top, global_window

MEDIAN = {"median_pay": 0.5}
QUARTILES = {"p25_pay": 0.25, "median_pay": 0.5, "p75_pay": 0.75}

# Experience band labels, keyed by inclusive lower bound in years.
EXPERIENCE_BANDS = {0: "0", 1: "1-2", 3: "3-5", 6: "6-10", 11: "11-15", 16: "16+"}


def with_pay(employees: DataFrame) -> DataFrame:
    """Keep current and former employees with a non-null salary and add `pay` (salary plus bonus)."""
    with_salary = employees.filter(col("base_salary").isNotNull())
    return with_salary.withColumn("pay", col("base_salary") + or_zero("bonus"))


def compute_mean_pay(employees: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `headcount` and `avg_pay` per group. Expects the output of `with_pay`, as do the functions below."""
    return employees.groupBy(*keys).agg(
        F.count("*").alias("headcount"), decimal_mean("pay").alias("avg_pay")
    )


def compute_pay_distribution(
    employees: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `headcount` and the mean, standard deviation, min, max and given percentiles of pay per group."""
    renames = {
        "count": "headcount",
        "mean": "avg_pay",
        "stddev": "stddev_pay",
        "min": "min_pay",
        "max": "max_pay",
    }
    return describe(employees, keys, "pay", percentiles, totals).withColumnsRenamed(
        renames
    )


def compute_pay_stats(employees: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median, mean and standard deviation of pay, grouped by `keys`."""
    return compute_pay_distribution(employees, keys, MEDIAN).select(
        *keys, "headcount", "median_pay", "avg_pay", "stddev_pay"
    )


def compute_box_plot_stats(employees: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five-number summary of pay for each group."""
    return compute_pay_distribution(employees, keys, QUARTILES).select(
        *keys, "headcount", "min_pay", *QUARTILES, "max_pay"
    )


def compute_ranked_box_plot_stats(employees: DataFrame, key: str) -> DataFrame:
    """Return `compute_box_plot_stats` with a `place` rank by descending median. Ties break on `key`, nulls last."""
    stats = compute_box_plot_stats(employees, [key])
    # A median of two-decimal amounts is a whole number of half cents, so equal medians tie exactly.
    rank = row_number().over(
        global_window().orderBy(-F.round(col("median_pay") * 200), asc_nulls_last(key))
    )
    return stats.select(key, rank.alias("place"), *stats.columns[1:])


def compute_pay_by_experience(employees: DataFrame) -> DataFrame:
    """Compute salary, bonus and pay statistics per experience band and role."""
    experience_band = coalesce(
        bucketize("experience_years", None, EXPERIENCE_BANDS), lit("unknown")
    )
    keys = ["experience_band", "job_role"]
    totals = {"base": F.sum("base_salary"), "bonus": F.sum("bonus")}
    return compute_pay_distribution(
        employees.withColumn("experience_band", experience_band), keys, MEDIAN, totals
    ).select(
        *keys,
        "headcount",
        money_ratio("base", "headcount").alias("avg_base"),
        money_ratio(or_zero("bonus"), "headcount").alias("avg_bonus"),
        "avg_pay",
        "median_pay",
    )


def rank_company_types(employees: DataFrame) -> DataFrame:
    """Rank company types by mean pay within each role, with each type's share of the sum of those means."""
    role_window = Window.partitionBy("job_role")
    return compute_mean_pay(employees, ["job_role", "company_type"]).withColumns(
        {
            "rank_in_role": F.rank().over(role_window.orderBy(desc("avg_pay"))),
            "share_pct": percent("avg_pay", F.sum("avg_pay").over(role_window)),
        }
    )


def compute_pay_premiums(
    employees: DataFrame, dimensions: Sequence[str] = ("education", "remote_work")
) -> DataFrame:
    """Compute each label's percentage pay premium over the average and the lowest label mean in its dimension."""
    unpivoted = employees.unpivot("pay", list(dimensions), "dimension", "label").filter(
        col("label").isNotNull()
    )
    dimension_window = Window.partitionBy("dimension")
    return compute_pay_distribution(unpivoted, ["dimension", "label"], MEDIAN).select(
        "dimension",
        "label",
        "headcount",
        "avg_pay",
        "median_pay",
        percent_change("avg_pay", avg("avg_pay").over(dimension_window)).alias(
            "vs_mean_pct"
        ),
        percent_change("avg_pay", F.min("avg_pay").over(dimension_window)).alias(
            "vs_lowest_pct"
        ),
        dense_rank().over(dimension_window.orderBy(desc("avg_pay"))).alias("pay_rank"),
    )


def compute_industry_percentiles(employees: DataFrame) -> DataFrame:
    """Compute pay percentiles per industry and company type, ranked by mean pay."""
    keys = ["industry", "company_type"]
    percentiles = {"p25_pay": 0.25, "p75_pay": 0.75, "p90_pay": 0.9}
    rank = F.rank().over(global_window().orderBy(desc("avg_pay")))
    return compute_pay_distribution(employees, keys, percentiles).select(
        *keys, "headcount", "avg_pay", *percentiles, rank.alias("pay_rank")
    )


def get_top_entry_level_roles(
    employees: DataFrame, max_years: int = 2, min_headcount: int = 10, count: int = 20
) -> DataFrame:
    """Return the highest-paid combinations of role, industry and company type for entry-level employees."""
    keys = ["job_role", "industry", "company_type"]
    entry_level = employees.filter(col("experience_years").between(0, max_years))
    eligible_groups = compute_pay_distribution(entry_level, keys, MEDIAN).filter(
        col("headcount") >= min_headcount
    )
    top_groups = top(
        eligible_groups, count, [desc("avg_pay"), *map(asc_nulls_last, keys)]
    )
    rank = dense_rank().over(global_window().orderBy(desc("avg_pay")))
    return top_groups.select(
        *keys, "headcount", "avg_pay", "median_pay", "max_pay", rank.alias("pay_rank")
    )
