"""Fraud scorecard: logistic regression on weight-of-evidence (WoE) encoded features.

Payments are pre-aggregated by feature combination, so the history is scanned once. The WoE weights stay
in a lookup table with one row per feature value, regardless of cardinality. Only one coefficient per
feature, which accounts for correlation between features, is fitted and collected to the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, month

from tallyworks.functions.columns import alias_columns, sums
from tallyworks.functions.numeric import or_zero
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.sizing import SharedSample
from tallyworks.plans.fraud.features import amount_band, time_of_day
from tallyworks.sources.workspace import stage

# Additive smoothing: a pseudo-count added to observed and expected frauds to shrink rare values' WoE toward zero.
PRIOR_FRAUDS = 5.0
RIDGE_PENALTY = 0.002
# Rounding removes floating-point noise caused by the nondeterministic order of distributed sums.
WEIGHT_DECIMALS = 5


def _build_feature_columns() -> dict[str, Column]:
    features = {
        "time_of_day": time_of_day(),
        "month": month("txn_time"),
        "amount_band": amount_band(),
        "same_city": col("sender_city") == col("receiver_city"),
        "app": col("upi_app"),
        "payment_type": col("transaction_type"),
        "device": col("device_type"),
        "new_receiver": col("is_new_receiver"),
    }
    return {f"_{name}": feature.cast("string") for name, feature in features.items()}


def _encode_weight_of_evidence(
    df: DataFrame, weights: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each feature value with its WoE. Null and unseen values are encoded as zero."""
    sample = SharedSample(df.select(*_build_feature_columns()))
    for name in _build_feature_columns():
        feature_weights = weights.filter(col("feature") == name).select(
            col("value").alias(name), "_weight"
        )
        joined = join_dimension(
            df, feature_weights, [name], spread_by, sample_from=sample
        )
        df = joined.withColumn(name, or_zero("_weight")).drop("_weight")
    return df


@dataclass(frozen=True)
class Scorecard:
    """A fitted model of fraud log odds: the intercept `base` plus each feature's coefficient times its WoE."""

    base: float
    coefficients: Mapping[str, float]
    weights: DataFrame

    def score(self, payments: DataFrame) -> DataFrame:
        """Add `risk_score`, the predicted probability that a payment is fraudulent."""
        encoded = _encode_weight_of_evidence(
            payments.withColumns(_build_feature_columns()),
            self.weights,
            spread_by="transaction_id",
        )
        terms = (
            coefficient * col(name) for name, coefficient in self.coefficients.items()
        )
        return encoded.select(
            *payments.columns,
            (1 / (1 + exp(-sum(terms, lit(self.base))))).alias("risk_score"),
        )


def fit_scorecard(payments: DataFrame) -> Scorecard:
    """Fit a scorecard on payments labelled 0 or 1. If either class is missing, the model predicts the base rate."""
    features = list(_build_feature_columns())
    by_features = payments.filter(col("is_fraud").isin(0, 1)).groupBy(
        *alias_columns(_build_feature_columns())
    )
    group_counts = stage(
        by_features.agg(count("*").alias("payments"), F.sum("is_fraud").alias("frauds"))
    )
    payment_count, fraud_count = group_counts.agg(
        or_zero(F.sum("payments")), or_zero(F.sum("frauds"))
    ).first()
    base_odds = (fraud_count + 1) / (payment_count - fraud_count + 1)

    by_value = group_counts.unpivot(
        ["payments", "frauds"], features, "feature", "value"
    ).groupBy("feature", "value")
    expected_frauds = (col("payments") - col("frauds")) * base_odds
    woe = log((col("frauds") + PRIOR_FRAUDS) / (expected_frauds + PRIOR_FRAUDS))
    weights = stage(
        by_value.agg(*sums("payments", "frauds")).select(
            "feature", "value", woe.alias("_weight")
        )
    )
    if fraud_count in (0, payment_count):
        return Scorecard(math.log(base_odds), {}, weights)

    encoded = stage(
        _encode_weight_of_evidence(
            group_counts.withColumn("cell", F.hash(*features)),
            weights,
            spread_by="cell",
        )
    )
    training_data = VectorAssembler(inputCols=features, outputCol="features").transform(
        encoded
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="payments", regParam=RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(
        training_data.withColumn("label", col("frauds") / col("payments"))
    )
    coefficients = {
        name: round(float(value), WEIGHT_DECIMALS)
        for name, value in zip(features, model.coefficients)
    }
    return Scorecard(round(model.intercept, WEIGHT_DECIMALS), coefficients, weights)
