"""Subword segmentation in pure Spark SQL, using joins and array folds.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches
form the edges of the word's lattice, which the Viterbi algorithm folds over from left to right.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
their sum is meaningless. However, a path is the BPE encoding if and only if no merge would have
crossed the boundary between two adjacent pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The fold rejects those transitions, leaving only the correct path.
"""

import math

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tallyworks.functions.numeric import or_zero
from tallyworks.llm.sentence_pieces.model import PieceModel


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token `ids` to distinct rows with a non-empty, normalized `word`.

    The cost per word is quadratic in its length. Partition `words` by any of its columns
    beforehand to avoid shuffling the edges.
    """
    # Using an increasing id as the first grouping key means rows are already ordered for the aggregation's sort.
    indexed_words = words.withColumn("word_no", monotonically_increasing_id())
    # Build the struct here so it uses codegen; inside the aggregate it would be copied field by field.
    edge = explode(
        array(struct("end", "start", "id", "score", "joint", "prefixes", "suffixes"))
    )
    word_edges = _build_edges(indexed_words, model).select(
        "word_no", *words.columns, edge.alias("edge")
    )
    lattices = word_edges.groupBy("word_no", *words.columns).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    return lattices.select(
        *words.columns, _best_path(col("edges"), col("word"), model).alias("ids")
    )


def _build_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each word's matching pieces with `start` and `end` offsets. Unknown characters get a null `id`."""
    piece_table = model.piece_table()
    start = col("start")
    end = col("end")
    max_piece_length = pc.max(pc.utf8_length(piece_table["piece"])).as_py()
    ends = words.withColumn("end", explode(sequence(lit(1), length("word"))))
    spans = ends.withColumn(
        "start", explode(sequence(greatest(end - max_piece_length, lit(0)), end - 1))
    )
    substrings = spans.withColumn("piece", substring("word", start + 1, end - start))

    # The piece table is safe to broadcast: its size depends on the vocabulary, not the corpus.
    matches = substrings.join(
        broadcast(words.sparkSession.createDataFrame(piece_table)), "piece", "left"
    )
    no_merge_scores = array(lit(-math.inf).cast("float"))
    return matches.filter(col("id").isNotNull() | (end - start == 1)).withColumns(
        {
            "score": coalesce("score", lit(model.unknown_score).cast("float")),
            "joint": coalesce(start + col("joint"), lit(-1)),
            "prefixes": coalesce("prefixes", no_merge_scores),
            "suffixes": coalesce("suffixes", no_merge_scores),
        }
    )


def _edge_indices(edges: Column) -> Column:
    return sequence(lit(0), size(edges) - 1)


def _viterbi_backpointers(edges: Column) -> Column:
    """Return, for each character position, the index of the last edge on the best path ending there."""

    def relax(best: Column, edge_idx: Column) -> Column:
        edge = get(edges, edge_idx)
        score = or_zero(get(best, edge["start"] - 1)["score"]) + edge["score"]
        candidate = struct(edge_idx.alias("edge"), score.alias("score"))
        updated = array_append(F.slice(best, 1, edge["end"] - 1), candidate)
        return when(score <= get(best, edge["end"] - 1)["score"], best).otherwise(
            updated
        )

    return aggregate(
        _edge_indices(edges),
        array().cast("array<struct<edge: int, score: double>>"),
        relax,
    )["edge"]


def _bpe_backpointers(edges: Column) -> Column:
    """Return BPE backpointers. Exactly one edge is valid per end, so the last (single-character) needs no check."""

    def relax(backpointers: Column, edge_idx: Column) -> Column:
        edge = get(edges, edge_idx)
        start, end = edge["start"], edge["end"]
        prev_idx = element_at(backpointers, start)

        def crosses_boundary(merge: Column) -> Column:
            """Check if a merge at the boundary precedes those that would consume its halves. Leftmost wins ties."""
            precedes_left = merge["score"] > get(
                get(edges, prev_idx)["suffixes"], start - merge["start"] - 1
            )
            precedes_right = merge["score"] >= get(
                edge["prefixes"], merge["end"] - start - 1
            )
            return (merge["joint"] == start) & precedes_left & precedes_right

        # A merge across the boundary ends inside this edge, so it sorts between the previous edge and this one.
        has_crossing_merge = exists(
            F.slice(edges, prev_idx + 2, edge_idx - prev_idx - 1), crosses_boundary
        )
        is_rejected = (size(backpointers) == end) | (
            (start > 0) & (edge["joint"] > 0) & has_crossing_merge
        )
        return when(is_rejected, backpointers).otherwise(
            array_append(backpointers, edge_idx)
        )

    return aggregate(_edge_indices(edges), array().cast("array<int>"), relax)


def _best_path(edges: Column, word: Column, model: PieceModel) -> Column:
    """Return the best path's token ids: fold over the edges by end offset, then backtrack from the word's end."""

    def backtrack(path: Column, edge_idx: Column) -> Column:
        is_off_path = (
            get(edges, edge_idx)["end"]
            != get(edges, try_element_at(path, lit(-1)))["start"]
        )
        return when(is_off_path, path).otherwise(array_append(path, edge_idx))

    def get_token_ids(edge_idx: Column) -> Column:
        edge = get(edges, edge_idx)
        return when(
            edge["id"].isNull(), _unknown_ids(substring(word, edge["end"], 1), model)
        ).otherwise(array(edge["id"]))

    backpointers = (
        _bpe_backpointers(edges) if model.is_bpe else _viterbi_backpointers(edges)
    )
    reversed_path = aggregate(
        reverse(backpointers), array().cast("array<int>"), backtrack
    )
    return flatten(transform(reverse(reversed_path), get_token_ids))


def _unknown_ids(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.processor.unk_id()))
    byte_ids = expr(f"array({', '.join(map(str, model.byte_ids))})")
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: get(byte_ids, conv(hex_byte, 16, 10).cast("int"))
    )
