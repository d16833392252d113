import statistics

import pytest
from pyspark.sql.functions import lit

from tallyworks.llm.jobs import document_fingerprints
from tallyworks.llm.minhash import MinHash, fingerprint_to_hex
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def jaccard(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (left.split(), right.split())
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> list[float]:
    pairs_df = documents(
        spark, [{"text": left, "source": right} for left, right in pairs]
    )
    fingerprints_df = pairs_df.select(
        "doc_id",
        minhash.fingerprint("text").alias("a"),
        minhash.fingerprint("source").alias("b"),
    )
    return [
        similarity
        for _, similarity in sorted(
            fingerprints_df.select("doc_id", minhash.likeness("a", "b")).collect()
        )
    ]


@pytest.mark.parametrize(
    "minhash, spread", [(MinHash(), 0.045), (MinHash(bins=128, bits=1), 0.1)]
)
@pytest.mark.parametrize("words", [7, 40, 1500])
def test_similarity_estimate_is_unbiased_even_with_mostly_empty_bins(
    spark, minhash, spread, words
):
    texts = [generate_text(seed, words).split() for seed in range(120)]
    pairs = [
        (" ".join(text), " ".join(text[: -(words // 5)] + ["new"] * (words // 5)))
        for text in texts
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, minhash, pairs), pairs)
    ]
    assert (
        abs(statistics.mean(errors)) < spread / 3 and statistics.stdev(errors) < spread
    )


def test_similarity_uses_full_text_and_is_near_zero_for_unrelated_texts(spark):
    prefix = generate_text(1, 40_000)
    long_text = generate_text(2, 80_000)
    pairs = [(generate_text(3, 500), generate_text(4, 500)), (None, "some words")]
    pairs += [
        (prefix, f"{prefix} {generate_text(5, 40_000)}"),
        (long_text, replace_random_words(long_text, 1)),
    ]
    assert estimate_similarities(spark, MinHash(), pairs) == pytest.approx(
        [0, 0, 0.5, 1], abs=0.09
    )


def test_fingerprints_depend_only_on_normalized_words(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\nwords "])
    )
    fingerprints = [
        fingerprint
        for _, fingerprint in sorted(
            docs_df.select(
                "doc_id", fingerprint_to_hex(MinHash().fingerprint("text"))
            ).collect()
        )
    ]
    num_cases = len(EDGE_CASE_TEXTS)
    assert fingerprints[:num_cases] == fingerprints[num_cases:-1] and {
        len(fingerprint) for fingerprint in fingerprints
    } == {256}
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == num_cases - 2
        and fingerprints[-1] == fingerprints[4]
    )


def test_similarity_is_null_for_null_fingerprint(spark):
    minhash = MinHash()
    similarity = minhash.likeness(
        minhash.fingerprint(lit("a")), lit(None).cast("array<bigint>")
    )
    assert spark.range(1).select(similarity).first()[0] is None


def test_job_plan_has_no_python_udf_or_shuffle(spark, data_root):
    plan = get_physical_plan(document_fingerprints(spark, str(data_root / "sf0.001")))
    assert not [
        operator for operator in ("Python", "Arrow", "Exchange") if operator in plan
    ]


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHash(bins=100)
