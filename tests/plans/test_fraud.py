"""Tests for fraud rules, approximate amount percentiles and the risk model."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyworks.plans.fraud import jobs, rules
from tallyworks.plans.fraud.risk_model import fit_scorecard
from tallyworks.sources.schemas import UPI_TRANSACTIONS
from tests.helpers import make_dataframe, values, write_tables

START = datetime(2024, 5, 1, 11, 58)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_fraud = labels == 1
    return (scores.rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


def test_flags_only_retries_to_same_receiver_within_five_minutes(spark):
    attempts = [
        ("m failure", "Failed", "r", 0),
        ("a same time, lower id", "Success", "r", 0),
        ("z same time, higher id", "Success", "r", 0),
        ("just in time", "Success", "r", 299.9),
        ("too late", "Success", "r", 300),
        ("other receiver", "Success", "q", 10),
        ("nameless failure", "Failed", None, 0),
        ("nameless success", "Success", None, 10),
    ]
    rows = [
        {
            "transaction_id": txn_id,
            "transaction_status": status,
            "receiver_id": receiver,
            "txn_time": START + timedelta(0, lag),
        }
        for txn_id, status, receiver, lag in attempts
    ]
    flagged_df = rules.flag_payments_for_review(
        make_dataframe(spark, UPI_TRANSACTIONS, rows, sender_id="s", amount=Decimal(5))
    )
    assert values(flagged_df, "transaction_id") == [
        "just in time",
        "z same time, higher id",
    ]


def test_backtest_supports_custom_rules(spark):
    rows = [
        {"amount": Decimal(amount), "is_fraud": label}
        for amount, label in [(100, 1), (200, 0), (7, 1), (9, 1)]
    ]
    payments_df = make_dataframe(
        spark, UPI_TRANSACTIONS, rows, txn_time=START, transaction_status="Success"
    )
    backtest_df = rules.backtest_rules(
        payments_df, {"round_amount": col("amount") % 100 == 0}
    )
    assert tuple(backtest_df.first()) == (
        "round_amount",
        2,
        1,
        50.0,
        pytest.approx(100 / 3),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_percentiles_are_within_rank_error(
    spark, data_root, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / "sf0.1")
    amounts = defaultdict(list)
    columns = ["transaction_type", "is_fraud", "amount"]
    for row in pq.read_table(
        f"{data_dir}/upi_transactions.parquet", columns=columns
    ).to_pylist():
        amounts[row["transaction_type"], row["is_fraud"] == 1].append(row["amount"])

    estimates = jobs.approx_amount_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        exact = sorted(amounts[row.transaction_type, row.fraud])
        assert (row.transactions, row.min_amount, row.max_amount) == (
            len(exact),
            exact[0],
            exact[-1],
        )
        for percentile in (25, 50, 75, 90):
            estimate = row[f"p{percentile}_amount"]
            tolerance = 0.001 * len(exact) + 1
            min_rank = bisect_left(exact, estimate) + 1
            max_rank = bisect_right(exact, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(exact)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_risk_model_outperforms_single_feature_baseline_on_holdout(
    spark, data_root, size
):
    payments = (
        pq.read_table(data_root / size / "upi_transactions.parquet")
        .to_pandas()
        .set_index("transaction_id")
    )
    holdout = payments[payments.txn_time >= "2024-07-01"]
    scores = (
        jobs.fraud_risk_model(spark, str(data_root / size))
        .toPandas()
        .set_index("transaction_id")
        .risk_score
    )
    assert sorted(scores.index) == sorted(holdout.index) and scores.between(0, 1).all()

    labelled = holdout.assign(score=scores).dropna(subset="is_fraud")
    baseline_auc = roc_auc(labelled.is_new_receiver.fillna(0), labelled.is_fraud)
    assert roc_auc(labelled.score, labelled.is_fraud) >= baseline_auc + 0.05
    assert labelled.score.mean() == pytest.approx(labelled.is_fraud.mean(), rel=0.3)


def test_holdout_labels_and_fraud_types_do_not_leak_into_model(
    spark, awkward_dir, awkward_rows, tmp_path
):
    relabelled = [
        {
            **row,
            "fraud_type": None,
            "is_fraud": (
                1 if row["txn_time"] >= datetime(2024, 7, 1) else row["is_fraud"]
            ),
        }
        for row in reversed(awkward_rows["upi_transactions"])
    ]
    original_scores, relabelled_scores = (
        values(jobs.fraud_risk_model(spark, data_dir), "transaction_id", "risk_score")
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, {"upi_transactions": relabelled}),
        )
    )
    assert original_scores == relabelled_scores and all(
        0 < score < 1 for _, score in original_scores
    )


@pytest.mark.parametrize(
    "labels",
    [[0, 0, 0], [1], [0, 0, 0, 1]],
    ids=["no fraud", "only fraud", "all alike"],
)
def test_degenerate_training_data_yields_valid_base_rate(spark, labels):
    train_df = make_dataframe(
        spark,
        UPI_TRANSACTIONS,
        [{"is_fraud": n} for n in labels],
        txn_time=START,
        amount=Decimal(5),
    )
    (risk,) = set(values(fit_scorecard(train_df).score(train_df), "risk_score"))
    assert 0 < risk < 1 and (risk > 0.5) == (labels == [1])


@pytest.mark.usefixtures("as_if_huge")
def test_rare_category_of_high_cardinality_feature_gets_own_weight(spark):
    rows = [
        {"upi_app": f"app {app}", "is_fraud": int(n == 0)}
        for app in range(700)
        for n in range(10)
    ]
    rows += [{"upi_app": "rare", "is_fraud": 1}] * 6
    train_df = make_dataframe(
        spark, UPI_TRANSACTIONS, rows, txn_time=START, amount=Decimal(5)
    )
    test_df = make_dataframe(
        spark,
        UPI_TRANSACTIONS,
        [{"upi_app": app} for app in ("app 699", "rare", "unseen")],
    )
    common, rare, unseen = (
        risk
        for _, risk in values(
            fit_scorecard(train_df).score(test_df), "upi_app", "risk_score"
        )
    )
    assert rare > 2 * common and unseen == pytest.approx(common, rel=0.05)
