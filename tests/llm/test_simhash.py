import random
import re
import string
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from tallyworks.llm import simhash
from tallyworks.llm.jobs import simhash_groups
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    has_clashing_columns,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], radius: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return list(
        reference_connected_components(range(len(fingerprints)), edges).values()
    )


def test_job_matches_reference_implementation(spark, tmp_path):
    near_duplicates = [
        replace_random_words(generate_text(1, 600), seed, changes=1 + seed % 5)
        for seed in range(40)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(2, 30_000),
        *(generate_text(n, 20) for n in range(20)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(plain_simhash, texts))
    expected = list(
        zip(
            range(len(texts)),
            (f"{value:016x}" for value in fingerprints),
            brute_force_components(fingerprints, 3),
        )
    )
    assert (
        values(
            simhash_groups(spark, str(tmp_path)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "bits, radius", [(-1, 1), (-1, 3), (0x0F0F00F3, 3), (0xFFFF, 4)]
)
def test_covering_masks_guarantee_collision_within_hamming_radius(spark, bits, radius):
    masks = (
        spark.range(1)
        .select(simhash.covering_masks(lit(bits).cast("bigint"), radius))
        .first()[0]
    )
    assert len(masks) == 2 ** (radius + 1) - 1 and all(masks)
    for flipped_bits in combinations(
        [1 << bit for bit in range(64) if bits >> bit & 1], radius
    ):
        assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.usefixtures("as_if_huge")
def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 8)
    rng = random.Random(0)
    variable_bits = [1 << bit for bit in range(0, 63, 3)]
    base_fingerprint = -rng.getrandbits(63)
    fingerprints = [
        base_fingerprint ^ sum(rng.sample(variable_bits, rng.randint(3, 7)))
        for _ in range(400)
    ] + [base_fingerprint] * 200
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    actual = values(
        simhash.group_fingerprints(fingerprints_df), "doc_id", "component_id"
    )
    assert actual == list(enumerate(brute_force_components(fingerprints, 3)))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 3000)
    duplicate_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (3, replace_random_words(long_text, 1)),
        (None, long_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, None),
        (9, " "),
        (None, null_id_text),
    ]
    rows.append((None, f"zz {generate_text(4, 50)}"))
    docs_df = with_conflicting_columns(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    actual = deduplicated_df.orderBy("doc_id", "text").collect()
    assert deduplicated_df.columns == docs_df.columns and all(
        map(has_clashing_columns, actual)
    )
    assert [(row.doc_id, row.text) for row in actual] == [
        rows[7],
        rows[8],
        rows[1],
        rows[3],
        rows[5],
    ]
