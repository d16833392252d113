import random
import struct

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.llm.jobs import sentence_piece_ids
from tallyworks.llm.sentence_pieces.codec import decode, encode
from tallyworks.llm.sentence_pieces.lattice import segment_words
from tallyworks.llm.sentence_pieces.model import PieceModel
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.llm.tokenizer_files import PIECE_TOKENIZER, resolve_tokenizer_path
from tallyworks.sources.readers import read_table
from tests.helpers import get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(resolve_tokenizer_path(PIECE_TOKENIZER))


def make_unigram_model_file(
    scores: dict[str, float], special_types: dict[str, int]
) -> bytes:
    """Manually serialize a SentencePiece model protobuf with the given normal and special pieces."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return b"\x0a" + bytes([len(body) + 2]) + body + bytes([0x18, piece_type])

    special_pieces = [
        serialize_piece(text, 0, piece_type)
        for text, piece_type in special_types.items()
    ]
    return b"".join(
        [
            *special_pieces,
            *(serialize_piece(text, score, 1) for text, score in scores.items()),
        ]
    )


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(0)
    pieces = [piece.text.replace("▁", " ") for piece in model.pieces[259:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(pieces, k=12)) for _ in range(1500)),
        *("".join(rng.choices(pieces[:600], k=12)) for _ in range(1500)),
        *(f"a{symbol * count}b" for symbol in " -=.a" for count in range(1, 110)),
        generate_text(1, 60_000),
        "ab" * 100_000,
    ]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, texts)).withColumn(
            "token_ids", lit(0)
        ),
        model,
    )
    rows = sorted(
        encoded_df.withColumn("decoded", decode("token_ids", model)).collect()
    )
    assert [row.token_ids for row in rows] == [
        text if text is None else model.processor.encode(text) for text in texts
    ]
    assert [row.decoded for row in rows] == texts
    assert all(map(has_clashing_columns, rows))


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    stems = ("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60))
    pieces = {"▁", *"abc", *("▁" * rng.randint(0, 1) + stem for stem in stems)}
    scores = {piece: -rng.randint(64, 512) / 64 for piece in sorted(pieces)}
    unigram = PieceModel(make_unigram_model_file(scores, {"<unk>": 2}))
    texts = ["".join(rng.choices("aaabbbccc  xé", k=30)) for _ in range(300)]
    for doc_id, ids in values(
        encode(documents(spark, texts), unigram), "doc_id", "token_ids"
    ):
        expected = unigram.processor.encode(texts[doc_id])
        assert sum(map(unigram.processor.get_score, ids)) == sum(
            map(unigram.processor.get_score, expected)
        )
        assert unigram.processor.decode(ids) == unigram.processor.decode(expected)


def test_edge_case_ids_decode_as_documented(spark, model):
    hello_ids = model.processor.encode("hello")
    lead_byte_id = model.byte_ids[0xC3]
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, lead_byte_id], "hello�"),
    ]
    cases += [
        ([*hello_ids, unknown_id], "hello ⁇ ") for unknown_id in (0, None, -5, 10**6)
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string").coalesce(
        1
    )
    assert all(
        row.text == row.expected
        for row in cases_df.withColumn("text", decode("ids", model)).collect()
    )


def test_lattice_plan_uses_broadcast_join_and_aggregate_without_python_udf(
    spark, model
):
    plan = get_physical_plan(
        segment_words(
            spark.range(3).select(col("id").cast("string").alias("word")), model
        )
    )
    assert "BroadcastHashJoin" in plan and "aggregate(" in plan
    assert "EvalPython" not in plan and "InArrow" not in plan


def test_rejects_model_with_user_defined_pieces(tmp_path):
    (tmp_path / "own.model").write_bytes(
        make_unigram_model_file({"a": -1.0}, {"<unk>": 2, "<sep>": 4})
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.from_file(str(tmp_path / "own.model"))


def test_job_matches_sentencepiece_on_sample_corpus(spark, data_root, model):
    data_dir = str(data_root / "sf0.001")
    texts = dict(values(read_table(spark, data_dir, DOCUMENTS), "doc_id", "text"))
    rows = sentence_piece_ids(spark, data_dir).collect()
    expected = {doc_id: model.processor.encode(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
