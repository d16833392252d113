"""Pay jobs over the employee table. Pay is salary plus bonus; former employees are included."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.pay import benchmarks, equity, gender_gap
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import EMPLOYEES


def _load_employee_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.with_pay(read_table(spark, data_dir, EMPLOYEES))


def pay_gap_by_role(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the gender pay gap for each role. Also write a long-format version."""
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    gaps = folder.write_table(
        "pay_gap_by_role",
        gender_gap.compute_gap_by_role(_load_employee_pay(spark, data_dir)),
    )
    folder.write_table("pay_gap_by_role_long", gender_gap.unpivot_gaps(gaps))
    return gaps


def pay_gap_projection(
    spark: SparkSession, data_dir: str, years: int = 10, raise_pct: float = 10.0
) -> DataFrame:
    """Project the yearly and cumulative pay gap, assuming everyone gets the same percentage raise."""
    return gender_gap.project_pay_gap(
        _load_employee_pay(spark, data_dir), years, raise_pct
    )


def pay_top_roles_by_gender(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the pay distribution for men and women in the highest-paid roles."""
    return gender_gap.compare_genders_in_top_roles(
        _load_employee_pay(spark, data_dir), count
    )


def pay_grid_city_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary benchmarks by city and role."""
    return benchmarks.compute_pay_stats(
        _load_employee_pay(spark, data_dir), ["city", "job_role"]
    )


def pay_grid_role_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary benchmarks by role and industry."""
    return benchmarks.compute_pay_stats(
        _load_employee_pay(spark, data_dir), ["job_role", "industry"]
    )


def pay_city_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, quartiles and maximum of pay per city."""
    return benchmarks.compute_box_plot_stats(
        _load_employee_pay(spark, data_dir), ["city"]
    )


def pay_experience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay statistics by experience band and role."""
    return benchmarks.compute_pay_by_experience(_load_employee_pay(spark, data_dir))


def pay_company_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank company types by mean pay within each role."""
    return benchmarks.rank_company_types(_load_employee_pay(spark, data_dir))


def pay_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay premium for each education level and remote work arrangement."""
    return benchmarks.compute_pay_premiums(_load_employee_pay(spark, data_dir))


def pay_industry_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay percentiles and rank by industry and company type."""
    return benchmarks.compute_industry_percentiles(_load_employee_pay(spark, data_dir))


def pay_fresher_top_roles(
    spark: SparkSession, data_dir: str, min_headcount: int = 10, count: int = 20
) -> DataFrame:
    """Return the highest-paid role, industry and company type combinations for at most two years of experience."""
    return benchmarks.get_top_entry_level_roles(
        _load_employee_pay(spark, data_dir), min_headcount=min_headcount, count=count
    )


def pay_education_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, quartiles and maximum of pay per education level, ranked by descending median."""
    return benchmarks.compute_ranked_box_plot_stats(
        _load_employee_pay(spark, data_dir), "education"
    )


def pay_equity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gender pay gap before and after controlling for role, experience, education, city and company type."""
    return equity.audit_pay_equity(_load_employee_pay(spark, data_dir))
