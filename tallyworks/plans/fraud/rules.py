"""Fraud detection rules, rule backtesting, and sender retry patterns after failed payments."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tallyworks.functions.columns import first_match, holds
from tallyworks.functions.dates import seconds
from tallyworks.functions.numeric import percent
from tallyworks.operators.sequences import with_next_event, with_recent_trigger
from tallyworks.plans.fraud.features import LIMIT_AMOUNTS, is_fraud

RETRY_SECONDS = 300


def get_standard_rules() -> dict[str, Column]:
    """Return the default row-level rules. `quick_retry` is always applied in addition to these."""
    amount, hour = col("amount"), F.hour("txn_time")
    is_new_receiver = col("is_new_receiver") == 1
    return {
        "late_large": (amount > 2000) & ((hour == 23) | (hour <= 4)),
        "new_large": is_new_receiver & (amount > 1000),
        "limit_dodge": is_new_receiver & amount.isin(*LIMIT_AMOUNTS),
        "risky_device": is_new_receiver
        & (col("device_type") == "Feature Phone")
        & (hour <= 4),
    }


def with_quick_retry(
    payments: DataFrame,
    within_seconds: int = RETRY_SECONDS,
    among: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `quick_retry`, true for a success within `within_seconds` after a failure with the same sender and receiver.

    Each entry in `among` adds a boolean column indicating whether any of those failures meets its condition.
    """
    status = col("transaction_status")
    flagged = with_recent_trigger(
        payments,
        keys=["sender_id", "receiver_id"],
        time="txn_time",
        tie_break="transaction_id",
        trigger=status == "Failed",
        within_seconds=within_seconds,
        name="quick_retry",
        among=among,
    )
    return flagged.withColumn(
        "quick_retry", col("quick_retry") & holds(status == "Success")
    )


def _apply_rules(
    payments: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, list[str]]:
    """Add a boolean column per rule and a `rules_hit` count. Return the DataFrame and the rule names."""
    rule_names = [*rules, "quick_retry"]
    flagged = with_quick_retry(
        payments.withColumns({name: holds(rule) for name, rule in rules.items()})
    )
    rules_hit = reduce(operator.add, (col(name).cast("int") for name in rule_names))
    return flagged.withColumn("rules_hit", rules_hit), rule_names


def flag_payments_for_review(
    payments: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the payments that match at least one rule, with a boolean column per rule."""
    flagged, rule_names = _apply_rules(payments, rules or get_standard_rules())
    hits = flagged.filter(col("rules_hit") > 0)
    return hits.select(
        "transaction_id", "sender_id", "txn_time", "amount", *rule_names, "rules_hit"
    )


def backtest_rules(
    payments: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute hits, precision and recall against the fraud labels, per rule and for all rules combined."""
    flagged, rule_names = _apply_rules(payments, rules or get_standard_rules())
    rule_flags = {
        **{name: col(name) for name in rule_names},
        "any_rule": col("rules_hit") > 0,
    }
    rule_aggregates = (
        struct(
            lit(name).alias("rule_name"),
            count_if(is_hit).alias("hits"),
            count_if(is_hit & is_fraud()).alias("fraud_hits"),
        )
        for name, is_hit in rule_flags.items()
    )
    rule_counts = flagged.agg(
        array(*rule_aggregates).alias("rules"), count_if(is_fraud()).alias("frauds")
    )
    return rule_counts.select(inline("rules"), "frauds").select(
        "rule_name",
        "hits",
        "fraud_hits",
        percent("fraud_hits", "hits").alias("precision_pct"),
        percent("fraud_hits", "frauds").alias("recall_pct"),
    )


def summarize_retry_patterns(
    payments: DataFrame, within_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Classify each payment using the sender's next payment, and report how often each pattern leads to fraud."""
    outcomes = payments.select(
        "sender_id",
        "txn_time",
        "transaction_id",
        (col("transaction_status") == "Failed").alias("failed"),
        (col("transaction_status") == "Success").alias("succeeded"),
        is_fraud().alias("fraud"),
    )
    paired = with_next_event(
        outcomes,
        "sender_id",
        "txn_time",
        "transaction_id",
        ["txn_time", "succeeded", "fraud"],
    )
    in_retry_window = col("next.txn_time") - col("txn_time") < seconds(within_seconds)
    pattern = first_match(
        [
            (
                col("failed") & col("next.succeeded") & in_retry_window,
                "failed_then_success",
            ),
            (col("failed") & col("next.fraud"), "failed_then_fraud"),
            (col("succeeded") & col("fraud"), "direct_fraud"),
        ],
        "normal",
    )
    return paired.groupBy(pattern.alias("pattern")).agg(
        count("*").alias("occurrences"),
        count_if(col("fraud") | col("next.fraud")).alias("fraud_in_pattern"),
        percent(count_if("next.fraud"), count("*")).alias("leads_to_fraud_pct"),
    )
