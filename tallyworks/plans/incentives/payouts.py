"""Compute monthly advisor scores and incentive payouts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, month, quarter, when, year

from tallyworks.functions.columns import bucketize, count_labels, alias_columns
from tallyworks.functions.dates import month_number, parse_month_label
from tallyworks.functions.numeric import or_zero, percent
from tallyworks.operators.reshape import global_window


@dataclass(frozen=True)
class Slab:
    """An incentive tier with its minimum score and payout amount."""

    name: str
    from_score: float
    payout: int


# Default plan: score weights per sales program, and slabs in ascending order of minimum score.
PROGRAM_WEIGHTS = {
    "retention": 0.30,
    "migration": 0.15,
    "rider": 0.20,
    "ci": 0.20,
    "referral": 0.15,
}
SLABS = (
    Slab("No Incentive", 0, 0),
    Slab("Bronze", 60, 2000),
    Slab("Silver", 70, 5000),
    Slab("Gold", 80, 8000),
    Slab("Platinum", 90, 12000),
)


def achievement(program: str) -> Column:
    """Return a program's achieved-to-target ratio, or zero if either value is null or the target is not positive."""
    target = col(f"{program}_target")
    return or_zero(when(target > 0, col(f"{program}_achieved") / target))


@dataclass(frozen=True)
class IncentivePlan:
    """Incentive plan configuration. `cap` limits how much one program can offset shortfalls in the others."""

    weights: Mapping[str, float] = field(default_factory=PROGRAM_WEIGHTS.copy)
    cap: float = 1.3
    slabs: Sequence[Slab] = SLABS

    def capped_achievement(self, program: str) -> Column:
        """Return the program's achievement ratio, limited to `cap` for payout calculations."""
        return least(achievement(program), lit(self.cap))

    def score(self, achievement_fn: Callable[[str], Column]) -> Column:
        """Return the weighted achievement across all programs as a percentage."""
        return 100 * sum(
            weight * achievement_fn(program) for program, weight in self.weights.items()
        )


def score_advisors(
    results_df: DataFrame, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Deduplicate monthly advisor results and add capped program percentages, score, slab and payout."""
    pct_columns = {
        f"{program}_pct": 100 * plan.capped_achievement(program)
        for program in plan.weights
    }
    # Round to six decimal places first so floating-point error cannot push a score across a slab threshold.
    score = F.round(F.round(plan.score(plan.capped_achievement), 6), 1)
    base_slab, *higher_slabs = plan.slabs
    payout_columns = {
        "slab": bucketize(
            "score",
            base_slab.name,
            {slab.from_score: slab.name for slab in higher_slabs},
        ),
        "incentive_amount": bucketize(
            "score",
            base_slab.payout,
            {slab.from_score: slab.payout for slab in higher_slabs},
        ),
    }
    return (
        results_df.distinct()
        .withColumns({**pct_columns, "score": score})
        .withColumns(payout_columns)
    )


def with_month_start(df: DataFrame) -> DataFrame:
    """Add `month_start` parsed from `month_year`, dropping rows whose label cannot be parsed."""
    return df.withColumn("month_start", parse_month_label("month_year")).filter(
        col("month_start").isNotNull()
    )


def compute_payout_trend(
    results_df: DataFrame, plan: IncentivePlan = IncentivePlan()
) -> DataFrame:
    """Return monthly advisor counts per slab, the top slab's share, total payout and its month-over-month change."""
    slab_columns = {
        slab.name.lower().replace(" ", "_"): slab.name for slab in plan.slabs
    }
    top_slab = list(slab_columns)[-1]
    monthly_df = (
        score_advisors(results_df, plan)
        .groupBy("month_year")
        .agg(
            *alias_columns(count_labels("slab", slab_columns)),
            count("*").alias("advisors"),
            F.sum("incentive_amount").alias("total_paid"),
        )
    )
    previous_month_window = (
        global_window().orderBy(month_number("month_start")).rangeBetween(-1, -1)
    )
    return with_month_start(monthly_df).select(
        "month_start",
        *slab_columns,
        percent(top_slab, "advisors").alias(f"{top_slab}_pct"),
        "total_paid",
        (col("total_paid") - F.max("total_paid").over(previous_month_window)).alias(
            "paid_change"
        ),
    )


def build_month_dimension(scored_df: DataFrame) -> DataFrame:
    """Return calendar fields for each distinct month label, with nulls where the label cannot be parsed."""
    months_df = (
        scored_df.select("month_year")
        .distinct()
        .withColumn("month_start", parse_month_label("month_year"))
    )
    extractors = {"month_number": month, "quarter": quarter, "calendar_year": year}
    return months_df.withColumns(
        {name: extract("month_start") for name, extract in extractors.items()}
    )
