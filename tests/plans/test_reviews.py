"""Tests for review sampling, the sentiment model and the LLM jobs.

All review texts and model responses are synthetic.
"""

import json
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lower

from tallyworks.plans.briefings.jobs import weekly_narrative_reports
from tallyworks.plans.briefings.narratives import generate_briefings
from tallyworks.plans.reviews import classification, jobs
from tallyworks.plans.reviews.classification import MAX_BATCH_CHARACTERS
from tallyworks.plans.reviews.report import sample_quotes
from tallyworks.plans.reviews.sentiment_model import predict_out_of_fold
from tallyworks.plans.reviews.tagging import SENTIMENTS, parse_replies
from tallyworks.sources.language_model import OFFLINE_MODEL_NAME, ModelError
from tallyworks.sources.readers import read_table
from tallyworks.sources.schemas import PRODUCT_REVIEWS
from tests.helpers import assert_same_rows, make_dataframe, values, write_tables


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [{"review_id": i, "review_text": "😊" * 100} for i in range(400)]
    reviews_df, reversed_df = (
        make_dataframe(spark, PRODUCT_REVIEWS, ordering)
        for ordering in (rows, rows[::-1])
    )
    quotes = values(sample_quotes(reviews_df, 8, seed=1), "review_id", "excerpt")
    assert len(set(quotes)) == 8 and {excerpt for _, excerpt in quotes} == {"😊" * 70}
    assert (
        values(
            sample_quotes(reversed_df.repartition(5), 8, seed=1), "review_id", "excerpt"
        )
        == quotes
    )

    samples = [
        values(sample_quotes(reviews_df, 100, seed), "review_id") for seed in range(8)
    ]
    quartile_counts = Counter(
        review_id // 100 for sample in samples for review_id in sample
    )
    assert len(set(map(tuple, samples))) == 8 and all(
        160 < count < 240 for count in quartile_counts.values()
    )


def test_sentiment_model_is_accurate_on_held_out_reviews(spark, data_root):
    predictions = jobs.review_sentiment_model(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    labelled = predictions[predictions.sentiment_label.isin(SENTIMENTS)]
    is_correct = labelled.predicted == labelled.sentiment_label
    assert (
        is_correct.mean() >= 0.8
        and is_correct.groupby(labelled.sentiment_label).mean().min() >= 0.7
    )
    assert (
        labelled.confidence[is_correct].mean() > labelled.confidence[~is_correct].mean()
    )


@pytest.mark.parametrize("new_label", ["negative", None])
def test_prediction_is_case_insensitive_and_has_no_label_leakage(
    spark, awkward_rows, new_label
):
    other_reviews = awkward_rows["product_reviews"]
    original = {
        "review_id": -1,
        "sentiment_label": "positive",
        "review_text": "Lovely, with a word nobody else uses: groß",
    }
    modified = {
        **original,
        "sentiment_label": new_label,
        "review_text": original["review_text"].upper(),
    }
    before, after = (
        predict_out_of_fold(
            make_dataframe(spark, PRODUCT_REVIEWS, [row, *other_reviews])
        )
        .orderBy("review_id")
        .collect()
        for row in (original, modified)
    )
    assert_same_rows([before[0][2:]], [after[0][2:]])
    assert len(before) == len(other_reviews) + 1
    assert all(
        row.predicted in SENTIMENTS and 0 <= row.confidence <= 1 for row in before
    )


def make_recording_classifier(log_path: Path, refuse: int | None = None):
    """Return a fake model that logs each batch's review IDs and fails on the batch containing ID `refuse`."""

    def classifier(prompt: str) -> str:
        reviews = [
            json.loads(line) for line in prompt.split("\n") if line.startswith("{")
        ]
        with log_path.open("a") as log_file:
            log_file.write(json.dumps([review["id"] for review in reviews]) + "\n")
        if any(review["id"] == refuse for review in reviews):
            raise ModelError("busy")
        return "\n".join(
            f"{review['id']}|{review['text'].split()[-1]}|delivery"
            for review in reviews
        )

    return classifier


def test_reviews_are_batched_untruncated_and_rerun_retries_only_failed_batches(
    spark, tmp_path
):
    rows = [
        {"review_id": i, "review_text": "long\n" * 5000 + "negative"} for i in range(7)
    ]
    data_dir = write_tables(tmp_path / "data", {"product_reviews": rows})

    def classify(log_name: str, refuse: int | None = None):
        log_path = tmp_path / log_name
        model = make_recording_classifier(log_path, refuse)
        replies_df = jobs.review_llm_classification(
            spark, data_dir, model=model, batch_size=3, parallel_requests=2
        )
        return replies_df, sorted(map(json.loads, log_path.read_text().splitlines()))

    replies_df, requests = classify("first", refuse=4)
    assert requests == [[0, 1, 2], [3, 4, 5], [6]]
    assert values(replies_df, "first_review_id", "error") == [
        (0, None),
        (3, "busy"),
        (6, None),
    ]

    replies_df, requests = classify("second")
    assert requests == [[3, 4, 5]]
    assert values(parse_replies(replies_df), "review_id", "sentiment") == [
        (i, "negative") for i in range(7)
    ]


def test_batches_split_at_character_limit_and_unavailable_model_fails_job(
    spark, tmp_path
):
    def failing_model(prompt: str) -> str:
        raise ModelError("unauthorised")

    rows = [
        {"review_id": i, "review_text": "x" * (MAX_BATCH_CHARACTERS // 2)}
        for i in range(5)
    ]
    data_dir = write_tables(tmp_path, {"product_reviews": rows})
    with pytest.raises(ModelError, match="unauthorised"):
        jobs.review_llm_classification(
            spark, data_dir, model=failing_model, parallel_requests=1
        )
    unanswered_df = spark.table("review_unanswered_batches")
    assert values(unanswered_df, "first_review_id", "review_id") == [
        (0, 1),
        (2, 3),
        (4, 4),
    ]


def test_stored_replies_are_preserved_after_offline_run_and_model_failure(
    spark, tmp_path
):
    def failing_model(prompt: str) -> str:
        raise ModelError("unauthorised")

    rows = [{"review_id": i, "review_text": "negative"} for i in range(4)]
    data_dir = write_tables(tmp_path / "data", {"product_reviews": rows})
    replies_path = str(tmp_path / "review_replies")
    classify = partial(
        jobs.review_llm_classification, spark, data_dir, str(tmp_path), batch_size=2
    )
    classify(model=make_recording_classifier(tmp_path / "requests", refuse=3))
    classify()
    with pytest.raises(ModelError, match="unauthorised"):
        classify(model=failing_model)

    with pytest.raises(ValueError, match="1 batches .* are unanswered"):
        jobs.review_sentiment_report(spark, data_dir, replies_path=replies_path)
    tagged_df = jobs.review_reply_tagging(
        spark, data_dir, replies_path, max_unanswered=1
    )
    assert values(tagged_df, "sentiment") == [
        "negative",
        "negative",
        "neutral",
        "neutral",
    ]


def test_run_aborts_on_service_outage_and_resumes_pending_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(classification, "TURNS_PER_WAVE", 10)
    rows = [{"review_id": i, "review_text": "negative"} for i in range(40)]
    data_dir = write_tables(tmp_path / "data", {"product_reviews": rows})
    first_log = tmp_path / "first"
    classify = partial(
        jobs.review_llm_classification,
        spark,
        data_dir,
        batch_size=1,
        parallel_requests=1,
    )
    healthy_model = make_recording_classifier(first_log)

    def classifier(prompt: str) -> str:
        reply = healthy_model(prompt)
        if len(first_log.read_text().splitlines()) > 5:
            raise ModelError("gone")
        return reply

    with pytest.raises(ModelError, match="gone"):
        classify(model=classifier)
    replies_df = classify(model=make_recording_classifier(tmp_path / "second"))
    first_requests, second_requests = (
        log.read_text().splitlines() for log in (first_log, tmp_path / "second")
    )
    assert len(first_requests) < 40 and sorted(
        first_requests[:5] + second_requests
    ) == sorted(f"[{i}]" for i in range(40))
    assert values(replies_df, "error") == [None] * 40


def test_briefings_list_lowest_roi_first_and_state_reporting_period(spark):
    rows = [
        ("influencers", "worst", label, roi)
        for label, roi in [("a", 9.0), ("b", -5.0), ("c", -40.0)]
    ]
    briefing = generate_briefings(
        spark.createDataFrame(rows, ["topic", "section", "label", "value"]), None
    ).first()
    assert (
        briefing.facts.endswith("c (-40); b (-5); a (9)")
        and "whole history" in briefing.narrative
    )


def test_classification_falls_back_to_keyword_tags_without_model(
    spark, awkward_dir, tmp_path
):
    replies_df = jobs.review_llm_classification(spark, awkward_dir, str(tmp_path))
    keyword_df = jobs.review_keyword_themes(spark, awkward_dir).select(
        "review_id", lower("sentiment"), "theme"
    )
    assert set(values(replies_df, "model")) == {OFFLINE_MODEL_NAME}
    assert (
        sum(values(replies_df, "reviews"))
        == read_table(spark, awkward_dir, PRODUCT_REVIEWS).count()
    )
    tagged_df = jobs.review_reply_tagging(
        spark, awkward_dir, replies_path=str(tmp_path / "review_offline_replies")
    )
    assert_same_rows(
        tagged_df.select("review_id", "sentiment", "theme").collect(),
        keyword_df.collect(),
    )


def test_briefings_include_metrics_and_are_stored_by_week(spark, data_root, tmp_path):
    def writer(prompt: str) -> str:
        if "reviews briefing" in prompt:
            raise ModelError("busy")
        return f"Written from: {prompt}"

    dirs = str(data_root / "sf0.001"), str(tmp_path)
    offline = (
        weekly_narrative_reports(spark, *dirs, run_date=date(2026, 1, 7))
        .orderBy("topic")
        .collect()
    )
    revenue = (
        spark.table("sales_business_report")
        .where("section = 'total_revenue'")
        .first()
        .value
    )
    assert [(row.topic, row.author) for row in offline] == [
        (t, OFFLINE_MODEL_NAME) for t in ("influencers", "reviews", "sales")
    ]
    assert f"Net revenue: {revenue:,.1f}".removesuffix(".0") in offline[2].narrative
    assert all("## Recommendations\n\n- " in row.narrative for row in offline)

    online = (
        weekly_narrative_reports(spark, *dirs, writer, date(2026, 1, 12))
        .orderBy("topic")
        .collect()
    )
    assert [(row.author, row.error) for row in online] == [
        ("writer", None),
        (OFFLINE_MODEL_NAME, "busy"),
        ("writer", None),
    ]
    assert (
        online[2].facts in online[2].narrative
        and online[1].narrative == offline[1].narrative
    )
    assert (tmp_path / "briefings" / "2026-01-05-sales.md").read_text() == offline[
        2
    ].narrative
    assert (
        values(spark.table("weekly_briefings"), "week")
        == [date(2026, 1, 5)] * 3 + [date(2026, 1, 12)] * 3
    )
