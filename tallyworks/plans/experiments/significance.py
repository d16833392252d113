"""Significance tests for all experiments, computed from a single aggregation of the exposures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    log10,
    struct,
    var_pop,
    when,
)

from tallyworks.functions.columns import (
    ColumnOrName,
    as_column,
    decode,
    first_match,
    holds,
    alias_columns,
)
from tallyworks.functions.numeric import or_zero, percent, percent_change, ratio
from tallyworks.functions.stats import (
    Sample,
    chi_square_2x2,
    chi_square_p_value,
    student_t_p_value,
    welch_t,
)

ALPHA = 0.05
NEGLIGIBLE_LIFT_PP = 0.05
MIN_MONTHLY_ROWS = 500
MONTHLY_KEYS = ("exposure_month", "experiment_id")

# Verdict labels and their recommended actions.
WIN = "Significant lift"
LOSS = "Significant negative effect"
REVENUE_ONLY = "Significant revenue lift only"
NO_DIFFERENCE = "No significant difference"
INCONCLUSIVE = "Inconclusive (underpowered)"
ACTIONS = {
    WIN: "Scale campaign",
    LOSS: "Stop campaign immediately",
    REVENUE_ONLY: "Monitor and extend",
    NO_DIFFERENCE: "Stop (no effect)",
    INCONCLUSIVE: "Extend experiment",
}

P_VALUES = ("p_conv", "p_ctr", "p_revenue")


def compute_arm_moments(
    events: DataFrame, keys: Sequence[str] = MONTHLY_KEYS
) -> DataFrame:
    """Compute the tests' sufficient statistics per group and variant. Rows can be rolled up to a coarser grain."""
    return events.groupBy(*keys, "variant").agg(
        count("*").alias("size"),
        count_if(col("converted") == 1).alias("conversions"),
        count_if(col("clicked") == 1).alias("clicks"),
        avg("revenue").alias("mean"),
        var_pop("revenue").alias("spread"),
        F.min("revenue").alias("lowest"),
        F.max("revenue").alias("highest"),
    )


def _aggregate_arm_stats(variant: str) -> Column:
    """Aggregate one variant's counts, mean and variance from `compute_arm_moments` rows with `arm_mean` added."""

    def if_variant(value: ColumnOrName) -> Column:
        return when(col("variant") == variant, as_column(value))

    counts = {
        name: or_zero(F.sum(if_variant(name)))
        for name in ("size", "conversions", "clicks")
    }
    sum_of_squares = F.sum(
        if_variant(col("size") * (col("spread") + (col("mean") - col("arm_mean")) ** 2))
    )
    # Force zero variance for constant values, since merging partial variances can introduce rounding error.
    variance = when(
        F.min(if_variant("lowest")) == F.max(if_variant("highest")), 0.0
    ).otherwise(ratio(sum_of_squares, counts["size"] - 1))
    return struct(
        *alias_columns(
            {**counts, "mean": F.max(if_variant("arm_mean")), "variance": variance}
        )
    ).alias(variant)


def compare_arms(
    events: DataFrame, keys: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Compute arm moments from the exposures and test them with `compare_moments`."""
    return compare_moments(compute_arm_moments(events, keys), keys, alpha)


def compare_moments(
    moments: DataFrame, keys: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Compare treatment with control per group, returning rates, lifts, test results, verdict and action.

    `moments` is the output of `compute_arm_moments`. Conversions and clicks use a chi-square test;
    revenue uses Welch's t-test. A test with insufficient data returns null and is treated as not
    significant. Other variants contribute only to `n_rows`.
    """
    if not 0 < alpha < 1:
        raise ValueError(
            f"the significance level must lie between 0 and 1, not {alpha}"
        )
    control = col("control")
    treatment = col("treatment")

    def compute_lift_pp(metric: str) -> Column:
        # Divide only once, so equal rates give exactly zero and threshold comparisons stay exact.
        n_control = control["size"].cast("double")
        n_treatment = treatment["size"].cast("double")
        return percent(
            treatment[metric] * n_control - control[metric] * n_treatment,
            n_control * n_treatment,
        )

    def compute_chi_square(metric: str) -> Column:
        return chi_square_2x2(
            treatment[metric], treatment["size"], control[metric], control["size"]
        )

    revenue_samples = (
        Sample(arm["size"], arm["mean"], arm["variance"])
        for arm in (treatment, control)
    )
    t_revenue, df_revenue = welch_t(*revenue_samples)
    measures = {
        "n_control": control["size"],
        "n_treatment": treatment["size"],
        "control_conv_pct": percent(control["conversions"], control["size"]),
        "treatment_conv_pct": percent(treatment["conversions"], treatment["size"]),
        "conv_lift_pp": compute_lift_pp("conversions"),
        "control_ctr_pct": percent(control["clicks"], control["size"]),
        "treatment_ctr_pct": percent(treatment["clicks"], treatment["size"]),
        "ctr_lift_pp": compute_lift_pp("clicks"),
        "control_avg_revenue": control["mean"],
        "treatment_avg_revenue": treatment["mean"],
        "rev_lift": treatment["mean"] - control["mean"],
        "chi2_conv": compute_chi_square("conversions"),
        "chi2_ctr": compute_chi_square("clicks"),
        "t_revenue": t_revenue,
        "df_revenue": df_revenue,
    }
    arm_window = Window.partitionBy(*keys, "variant")
    arm_mean = F.sum(col("size") * col("mean")).over(arm_window) / F.sum("size").over(
        arm_window
    )
    grouped = moments.repartition(*keys).withColumn("arm_mean", arm_mean).groupBy(*keys)
    arm_stats = grouped.agg(
        F.sum("size").alias("n_rows"),
        _aggregate_arm_stats("control"),
        _aggregate_arm_stats("treatment"),
    )
    test_results = arm_stats.select(
        *keys, "n_rows", *alias_columns(measures)
    ).withColumns(
        {
            "conv_relative_lift_pct": percent_change(
                "treatment_conv_pct", "control_conv_pct"
            ),
            "p_conv": chi_square_p_value("chi2_conv"),
            "p_ctr": chi_square_p_value("chi2_ctr"),
            "p_revenue": student_t_p_value("t_revenue", "df_revenue"),
        }
    )
    return _with_verdict(test_results, alpha)


def _with_verdict(test_results: DataFrame, alpha: float) -> DataFrame:
    lift = col("conv_lift_pp")
    min_p_value = least(*P_VALUES)
    verdict = first_match(
        [
            ((col("p_conv") < alpha) & (lift > 0), WIN),
            (col("p_conv") < alpha, LOSS),
            ((col("p_revenue") < alpha) & (col("rev_lift") > 0), REVENUE_ONLY),
            (F.abs(lift) < NEGLIGIBLE_LIFT_PP, NO_DIFFERENCE),
        ],
        INCONCLUSIVE,
    )
    return test_results.withColumns(
        {
            "min_p_value": min_p_value,
            "confidence_pct": or_zero((1 - min_p_value) * 100),
            "significant": holds(min_p_value < alpha),
            "verdict": verdict,
        }
    ).withColumn("recommended_action", decode("verdict", ACTIONS))


def build_evidence_matrix(results: DataFrame) -> DataFrame:
    """Return -log10 of each p-value per experiment, for plotting as a heatmap."""
    return results.select(
        "experiment_id",
        *alias_columns({f"neg_log10_{p}": F.abs(log10(p)) for p in P_VALUES}),
    )


def build_monthly_readout(
    moments: DataFrame, alpha: float = ALPHA, min_rows: int = MIN_MONTHLY_ROWS
) -> DataFrame:
    """Compute monthly wins, losses and win rate from `compute_arm_moments` rows, testing each month separately."""
    has_enough_rows = col("n_rows") >= min_rows
    is_significant = has_enough_rows & col("significant")
    has_positive_lift = holds(col("conv_lift_pp") > 0)
    outcome_conditions = {
        "n_experiments": has_enough_rows,
        "n_significant": is_significant,
        "n_positive_lift": is_significant & has_positive_lift,
        "n_negative_effect": is_significant & ~has_positive_lift,
        "n_no_effect": has_enough_rows & ~is_significant,
    }
    return (
        compare_moments(moments, MONTHLY_KEYS, alpha)
        .groupBy("exposure_month")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            )
        )
        .withColumn(
            "win_rate_pct", or_zero(percent("n_positive_lift", "n_experiments"))
        )
    )


def build_executive_summary(results: DataFrame) -> DataFrame:
    """Return a single row with experiment, win and stop counts, the win rate and the winners' average lift."""
    is_win = col("verdict") == WIN
    return results.agg(
        count("*").alias("n_experiments"),
        count_if(is_win).alias("n_wins"),
        count_if(col("verdict") == LOSS).alias("n_stops"),
        or_zero(percent(count_if(is_win), count("*"))).alias("win_rate_pct"),
        or_zero(avg(when(is_win, col("conv_lift_pp")))).alias("avg_winner_lift_pp"),
    )
