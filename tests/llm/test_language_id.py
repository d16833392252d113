import pytest
from pyspark.sql.functions import col, when

from tallyworks.llm.jobs import document_languages
from tallyworks.llm.language_id import identify_language, train_language_profiles
from tallyworks.llm.tables import DOCUMENTS, in_fold
from tallyworks.sources.readers import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        {"text": generate_text(seed, 200, language), "lang": language}
        for language in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [
        {"text": generate_text(1, 500, "bb")},
        {"lang": "no text"},
        {"lang": "no letters", "text": "12 34"},
    ]
    return train_language_profiles(
        with_conflicting_columns(documents(spark, [*rows, *invalid_rows]))
    )


def identify_languages(spark, profiles, texts: list) -> list:
    rows = (
        documents(spark, texts)
        .select("doc_id", identify_language(profiles, "text").alias("found"))
        .collect()
    )
    return [row.found for row in sorted(rows)]


def test_training_ignores_rows_without_label_or_letters(profiles):
    assert profiles.languages == ("aa", "bb", "cc")


def test_language_proportions_are_estimated_from_full_text(spark, profiles):
    mixtures = [
        {"bb": 100},
        {"aa": 300, "cc": 700},
        {"aa": 200, "bb": 500, "cc": 300},
        {"aa": 20_000, "bb": 60_000},
    ]
    texts = [
        " ".join(
            generate_text(50, num_words, language)
            for language, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    for mixture, result in zip(mixtures, identify_languages(spark, profiles, texts)):
        proportions = {
            language: num_words / sum(mixture.values())
            for language, num_words in mixture.items()
        }
        assert dict(result.mixture) == pytest.approx(proportions, abs=0.02)
        assert [component.lang for component in result.mixture] == sorted(
            proportions, key=proportions.get, reverse=True
        )
        assert (result.lang, result.score) == (
            result.mixture[0].lang,
            pytest.approx(max(proportions.values()), abs=0.02),
        )


def test_single_foreign_word_does_not_add_language_to_mixture(spark, profiles):
    with_word, with_passage = identify_languages(
        spark,
        profiles,
        [
            f"{generate_text(50, 200)} {generate_text(1, num_words, 'cc')}"
            for num_words in (1, 20)
        ],
    )
    assert [len(with_word.mixture), len(with_passage.mixture)] == [1, 2]


def test_texts_without_letters_are_undetermined_and_unknown_script_scores_zero(
    spark, profiles
):
    texts = [*EDGE_CASE_TEXTS, "́", "漢字かな"]
    results = identify_languages(spark, profiles, texts)
    for text, result in zip(texts, results):
        assert (result == ("und", 0, [])) == (not any(map(str.isalpha, text or "")))
        assert 0 <= result.score <= 1
    assert results[-1][:2] == ("aa", 0)


def test_profiles_trained_on_empty_corpus_return_undetermined(spark):
    assert identify_languages(
        spark, train_language_profiles(documents(spark, [])), ["words"]
    ) == [("und", 0, [])]


def test_held_out_documents_are_identified_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = read_table(spark, str(data_root / "sf0.01"), DOCUMENTS)
    masked_df = docs_df.withColumn(
        "lang", when(in_fold(2, 4), "leak").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.97
    assert "leak" not in {row.lang_pred for row in rows}
