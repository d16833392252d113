"""Estimate the treatment odds ratio for conversion, adjusted for channel.

A logistic regression with one intercept per channel and a common treatment coefficient depends only on
each channel's 2x2 contingency table. The fitted tables preserve the marginal totals and share one odds
ratio. Given that ratio, each table is fitted by solving a quadratic, so maximum likelihood estimation
reduces to a one-dimensional search, which Spark evaluates as a single expression for all experiments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count_if,
    exp,
    least,
    lit,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tallyworks.functions.numeric import or_zero
from tallyworks.functions.stats import normal_p_value

MIN_ROWS_PER_OUTCOME = 10

# The limit bounds the log odds ratio of any table of 64-bit counts; 64 bisection steps reach double precision.
_SEARCH_LIMIT = 100.0
_BISECTION_ITERATIONS = 64


def _get_contingency_cells(table: Column) -> list[Column]:
    """Return the converted and non-converted counts for treatment (a, b) and control (c, d)."""
    return [table[cell].cast("double") for cell in "abcd"]


def _solve_cell_shift(table: Column, odds_ratio: Column) -> Column:
    """Solve (a + x)(d + x) = odds_ratio (b - x)(c - x) for x, avoiding catastrophic cancellation."""
    a, b, c, d = _get_contingency_cells(table)
    discriminant = (
        F.pow(a - d, 2)
        + F.pow(odds_ratio * (b - c), 2)
        + 2 * odds_ratio * ((a + d) * (b + c) + 2 * (a * d + b * c))
    )
    return (
        2
        * (odds_ratio * b * c - a * d)
        / (a + d + odds_ratio * (b + c) + sqrt(discriminant))
    )


def _estimate_log_odds_ratio(tables: Column) -> Column:
    """Use bisection to find the log odds ratio at which total fitted and observed treatment conversions match."""

    def update_estimate(estimate: Column, step: Column) -> Column:
        total_shift = aggregate(
            tables,
            lit(0.0),
            lambda acc, table: acc + _solve_cell_shift(table, exp(estimate)),
        )
        return estimate - signum(total_shift) * _SEARCH_LIMIT / F.pow(lit(2), step)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), update_estimate
    )


def _compute_fisher_information(tables: Column, odds_ratio: Column) -> Column:
    """Compute the Fisher information for the treatment coefficient, accounting for the estimated intercepts."""

    def add_channel_information(acc: Column, table: Column) -> Column:
        a, b, c, d = _get_contingency_cells(table)
        x = table["shift"]
        return acc + 1 / (1 / (a + x) + 1 / (b - x) + 1 / (c - x) + 1 / (d + x))

    fitted_tables = transform(
        tables,
        lambda table: table.withField("shift", _solve_cell_shift(table, odds_ratio)),
    )
    return aggregate(fitted_tables, lit(0.0), add_channel_information)


def estimate_treatment_effects(events: DataFrame) -> DataFrame:
    """Estimate the treatment coefficient, odds ratio, standard error and Wald p-value for each experiment.

    Channels where all rows have the same outcome are excluded. Estimates are null if either outcome
    has too few rows or the maximum likelihood estimate is not finite.
    """
    is_treatment = col("variant") == "treatment"
    is_control = col("variant") == "control"
    is_converted = col("converted") == 1
    channel_counts = events.groupBy("experiment_id", "channel").agg(
        count_if(is_treatment & is_converted).alias("a"),
        count_if(is_treatment & ~is_converted).alias("b"),
        count_if(is_control & is_converted).alias("c"),
        count_if(is_control & ~is_converted).alias("d"),
    )

    a, b, c, d = (col(cell) for cell in "abcd")
    has_both_outcomes = least(a + c, b + d) > 0
    has_both_arms = least(a + b, c + d) > 0
    experiments = channel_counts.groupBy("experiment_id").agg(
        or_zero(F.sum(when(has_both_outcomes, a + c))).alias("conversions"),
        or_zero(F.sum(when(has_both_outcomes, b + d))).alias("others"),
        # A finite estimate needs some channel to rule out an odds ratio of zero, and some to rule out infinity.
        (bool_or(least(a, d) > 0) & bool_or(least(b, c) > 0)).alias("finite"),
        sort_array(
            collect_list(when(has_both_outcomes & has_both_arms, struct(a, b, c, d)))
        ).alias("tables"),
    )

    is_estimable = col("finite") & (
        least("conversions", "others") >= MIN_ROWS_PER_OUTCOME
    )
    return (
        experiments.withColumn(
            "treatment_coef",
            when(is_estimable, _estimate_log_odds_ratio(col("tables"))),
        )
        .withColumn("odds_ratio", exp("treatment_coef"))
        .withColumn(
            "std_error",
            when(
                is_estimable,
                F.pow(
                    _compute_fisher_information(col("tables"), col("odds_ratio")), -0.5
                ),
            ),
        )
        .select(
            "experiment_id",
            (col("conversions") + col("others")).alias("n_rows"),
            "treatment_coef",
            "odds_ratio",
            "std_error",
            normal_p_value(col("treatment_coef") / col("std_error")).alias("wald_p"),
        )
    )
