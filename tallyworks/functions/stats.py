"""Hypothesis tests as column expressions over counts, means and variances.

Spark SQL has no distribution functions, but every Spark installation ships Commons Math. Calling it
by reflection keeps the tests in the JVM; they run once per experiment, never per event.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    log1p,
    reflect,
    sqrt,
    stddev_pop,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column

MIN_P_VALUE = 1e-300
MIN_CELL_COUNT = 5
MIN_SAMPLE_SIZE = 30

# Above this, df / (df + t^2) is too close to 1 for double precision, and the normal approximation is effectively exact.
_LARGE_DEGREES_OF_FREEDOM = 1e6
_ROUNDING_TOLERANCE = 1e-12


class Sample(NamedTuple):
    """Summary statistics for one group in Welch's t-test."""

    size: Column
    mean: Column
    variance: Column


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(java_class, lit(method), *args).cast("double")


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    p_value = _call_special_function("Erf", "erfc", F.abs(z) / 2**0.5)
    return when(as_column(z).isNotNull(), greatest(p_value, lit(MIN_P_VALUE)))


def chi_square_p_value(statistic: ColumnOrName) -> Column:
    """Return the p-value of a chi-square statistic with one degree of freedom."""
    return normal_p_value(sqrt(statistic))


def student_t_p_value(
    statistic: ColumnOrName, degrees_of_freedom: ColumnOrName
) -> Column:
    """Return the two-sided p-value of a t-statistic."""
    t = as_column(statistic)
    df = as_column(degrees_of_freedom)
    p_value = _call_special_function(
        "Beta", "regularizedBeta", df / (df + t * t), df / 2, lit(0.5)
    )
    z_score = sqrt((df - 0.5) * log1p(t * t / df))
    return when(df > _LARGE_DEGREES_OF_FREEDOM, normal_p_value(z_score)).when(
        t.isNotNull() & df.isNotNull(), greatest(p_value, lit(MIN_P_VALUE))
    )


def chi_square_2x2(
    successes_a: Column, size_a: Column, successes_b: Column, size_b: Column
) -> Column:
    """Return Pearson's chi-square statistic for two proportions, without continuity correction.

    The result is null if any observed cell count is below `MIN_CELL_COUNT`.
    """
    a, b, c, d = (
        cell.cast("double")
        for cell in (
            successes_a,
            size_a - successes_a,
            successes_b,
            size_b - successes_b,
        )
    )
    statistic = (
        (a + b + c + d)
        * F.pow(a * d - b * c, 2)
        / ((a + b) * (c + d) * (a + c) * (b + d))
    )
    return when(least(a, b, c, d) >= MIN_CELL_COUNT, statistic)


def welch_t(a: Sample, b: Sample) -> tuple[Column, Column]:
    """Return Welch's t-statistic for `a.mean - b.mean` and its degrees of freedom.

    Both are null if either sample is smaller than `MIN_SAMPLE_SIZE` or both variances are zero.
    """
    is_testable = (least(a.size, b.size) >= MIN_SAMPLE_SIZE) & (
        a.variance + b.variance > 0
    )
    squared_se_a = a.variance / a.size
    squared_se_b = b.variance / b.size
    weight_a = squared_se_a / (squared_se_a + squared_se_b)
    statistic = (a.mean - b.mean) / sqrt(squared_se_a + squared_se_b)
    degrees_of_freedom = 1 / (
        F.pow(weight_a, 2) / (a.size - 1) + F.pow(1 - weight_a, 2) / (b.size - 1)
    )
    return when(is_testable, statistic), when(is_testable, degrees_of_freedom)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant.

    Values that differ only by floating-point error are treated as constant. Spark's `corr` would correlate
    that noise, and raises an error on an exactly constant column.
    """

    def has_variance(value: ColumnOrName) -> Column:
        return F.max(value) - F.min(value) > _ROUNDING_TOLERANCE * F.max(F.abs(value))

    return when(
        has_variance(x) & has_variance(y),
        covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)),
    )
