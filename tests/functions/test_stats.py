"""Test statistics and p-values against known values and numerical integration."""

import math

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.functions import stats
from tests import statistics_by_hand


@pytest.mark.parametrize(
    ("hits_a", "hits_b", "size", "statistic", "p_value"),
    [
        (3494, 3397, 225_000, 1.3866, 0.238974),
        (5509, 5234, 150_000, 7.3009, 0.006892),
        (11_829, 11_952, 200_000, 0.6764, 0.410831),
    ],
)
def test_chi_square_matches_known_values(
    spark, hits_a, hits_b, size, statistic, p_value
):
    chi_square = stats.chi_square_2x2(lit(hits_a), lit(size), lit(hits_b), lit(size))
    row = (
        spark.range(1).select(chi_square, stats.chi_square_p_value(chi_square)).first()
    )
    assert (round(row[0], 4), round(row[1], 6)) == (statistic, p_value)


def test_chi_square_requires_five_per_cell_and_does_not_overflow(spark):
    tables = [
        (4, 100, 50, 100),
        (96, 100, 50, 100),
        (0, 0, 50, 100),
        (10**12, 4 * 10**12, 2 * 10**12, 4 * 10**12),
    ]
    df = spark.createDataFrame(tables, "a bigint, n bigint, b bigint, m bigint")
    p_values = df.select(
        stats.chi_square_p_value(stats.chi_square_2x2(*map(col, "anbm")))
    ).collect()
    assert [row[0] for row in p_values] == [None, None, None, stats.MIN_P_VALUE]


def test_student_t_p_value_matches_numerical_integration(spark):
    cases = [
        (t, dof)
        for t in (0.0, -0.3, 1.96, 5.0, 25.0)
        for dof in (29.0, 57.3, 1e4, 9.9e5, 1.1e6, 1e7)
    ]
    rows = (
        spark.createDataFrame(cases, "t double, df double")
        .select("*", stats.student_t_p_value("t", "df"))
        .collect()
    )
    for t, dof, p_value in rows:
        assert p_value == pytest.approx(
            statistics_by_hand.student_p(t, dof), rel=1e-7, abs=0
        )


def test_student_t_p_value_converges_to_normal_distribution(spark):
    p_value = (
        spark.range(1).select(stats.student_t_p_value(lit(3.0), lit(1e13))).first()[0]
    )
    assert p_value == pytest.approx(math.erfc(3 / math.sqrt(2)), rel=1e-9)


def test_welch_t_requires_thirty_rows_and_nonzero_variance(spark):
    df = spark.createDataFrame(
        [(30, 2.0), (29, 2.0), (30, 0.0), (0, None)], "size bigint, variance double"
    )
    varying_sample = stats.Sample(col("size"), lit(3.0), col("variance"))
    constant_sample = stats.Sample(lit(50), lit(1.0), lit(0.0))
    valid_row, *invalid_rows = df.select(
        *stats.welch_t(varying_sample, constant_sample)
    ).collect()
    assert tuple(valid_row) == pytest.approx((2 / math.sqrt(2 / 30), 29))
    assert [tuple(row) for row in invalid_rows] == [(None, None)] * 3


def test_correlation_is_null_for_constant_and_near_constant_inputs(spark):
    points = [
        ("line", 1.0, 9.0),
        ("line", 2.0, 5.0),
        ("one", 1.0, 1.0),
        ("noise", 0.3, 1.0),
        ("noise", 0.1 + 0.2, 2.0),
    ]
    df = spark.createDataFrame(points, "kind string, x double, y double")
    result = dict(df.groupBy("kind").agg(stats.correlation("x", "y")).collect())
    assert result == {"line": pytest.approx(-1), "one": None, "noise": None}
