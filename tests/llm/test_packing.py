import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tallyworks.llm.jobs import packed_pieces
from tallyworks.llm.packing.pieces import TextEncoder, tokenize_and_split
from tallyworks.llm.packing.plan import plan_packing
from tallyworks.llm.packing.sequences import assemble_sequences, pack_pieces
from tallyworks.llm.tokenizer_files import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.helpers import assert_same_rows, max_partition_rows, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Count sequences, asserting that (sequence_id, offset, length) placements are contiguous and within capacity."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts))) and all(
        count <= capacity for count in token_counts.values()
    )
    return len(token_counts)


def count_planned_sequences(
    histogram: dict[int, int], capacity: int, **plan_options
) -> int:
    placements, ranks = [], defaultdict(list)
    for run in plan_packing(histogram, capacity, **plan_options):
        ranks[run.length] += range(run.first_rank, run.first_rank + run.pieces)
        for sequence_index, slot in (
            divmod(piece_index, run.per_sequence) for piece_index in range(run.pieces)
        ):
            placements.append(
                (
                    run.first_sequence + sequence_index,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    return validate_and_count_sequences(placements, capacity)


def expected_pieces(tokenizer_file: str, texts: list, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    encoded = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for doc_id, ids in enumerate(encoded)
        for start in range(0, len(ids), capacity)
    ]


@pytest.mark.parametrize("seed", range(25))
def test_random_histograms_produce_valid_plans(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 200)
    histogram = {
        rng.randint(1, capacity): rng.choice([1, 2, 50, 400])
        for _ in range(rng.randint(0, 40))
    }
    num_sequences = count_planned_sequences(
        histogram,
        capacity,
        groups=rng.randint(1, 30),
        small_share=rng.uniform(0.05, 0.6),
    )
    assert num_sequences <= 2 * math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )


def test_plan_outperforms_best_fit_decreasing_on_its_worst_case():
    # Best-fit decreasing needs 11,000 sequences for this histogram.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert (
        count_planned_sequences(histogram, capacity=100, small_share=0.2, groups=5)
        == 9000
    )


def test_padding_is_under_half_a_percent_for_realistic_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1.1, 30_000).astype(int) % 4096 + 1
    )
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 4096)
        <= 1.005 * lengths.sum() / 4096
    )


def test_plan_stays_small_for_billions_of_pieces():
    histogram = {length: 10**10 // (length + 100) for length in range(1, 4097)}
    plan = plan_packing(histogram, 4096)
    assert len(plan) < 50_000 and sum(run.pieces for run in plan) == sum(
        histogram.values()
    )


def test_per_word_tokenization_matches_full_text_tokenization():
    rng, symbols = random.Random(0), [
        *"aAJzéÉßÿÞİ'stdm  .,!?$*#-1\n\u030c\u00a0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(symbols, k=40)) for _ in range(5000)]
    encoder = TextEncoder(
        Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).to_str()
    )
    assert encoder.encode(pa.array(texts)) == [
        ids[:-4] for *_, ids in expected_pieces(PACKING_TOKENIZER, texts, 4096)
    ]
    assert encoder.encode(pa.array(["", " "])) == [b"", b""]


def test_job_packs_token_ids_matching_reference_tokenizer(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        generate_text(0, 30_000),
    ]
    texts += [generate_text(seed, 9 * seed, "bb") for seed in range(60)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = packed_pieces(spark, str(tmp_path)).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(PACKING_TOKENIZER, texts, 4096)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert num_sequences <= math.ceil(sum(row.length for row in rows) / 4096) + 1


def test_sequences_contain_all_pieces_with_whitespace_preserving_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(40))]
    tokenizer_file = "byte_bpe_50k.json"
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, texts)),
        resolve_tokenizer_path(tokenizer_file),
        1,
        capacity=32,
    )
    actual = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * end]))
        for row in assemble_sequences(pack_pieces(pieces_df, capacity=32)).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 32])
    ]
    assert sorted(actual) == sorted(
        (piece[0], piece[4]) for piece in expected_pieces(tokenizer_file, texts, 32)
    )


def test_skewed_length_is_spread_across_partitions_and_duplicate_rows_are_all_packed(
    spark,
):
    pieces_df = spark.range(4000).selectExpr(
        "nullif(id DIV 2, 0) AS doc_id", "0 AS piece", "30 AS length", "-1 AS offset"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = pack_pieces(with_conflicting_columns(pieces_df), capacity=100)
        assert max_partition_rows(packed_df) < 700
    rows = packed_df.collect()
    assert (
        validate_and_count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in rows], 100
        )
        == 1334
    )
    assert len(rows) == 4000 and all(map(has_clashing_columns, rows))


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), lit(101).alias("length")
    )
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(pieces_df, capacity=100)
