"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), without n-gram pruning.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text. A
start token provides context for the first words but is never predicted.

The highest order is counted first. Lower orders need the number of distinct words that precede and
follow each n-gram, which cannot be derived from hashes alone. Each lower order therefore takes another
pass over the texts, in which a higher-order n-gram with count `c` contributes `1 / c` per occurrence, or
1 in total. No words are shuffled, and frequent words and contexts are pre-aggregated within each task,
which avoids hot keys.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from xxhash import xxh3_64_intdigest

from tallyworks.functions.columns import ColumnOrName
from tallyworks.llm.batches import iter_chunks, map_texts, lengths_to_offsets, ranges
from tallyworks.llm.mapped_arrays import MappedFolder
from tallyworks.llm.ngrams.hash_table import BLOCK_SCHEMA, HashTable
from tallyworks.llm.workers import ship_library
from tallyworks.sources import files
from tallyworks.sources.workspace import create_temp_folder

NGRAM_ORDER = 3
# Approximate input text size per shard. Each shard of each table is merged by a single task.
TEXT_BYTES_PER_SHARD = 8 * 2**20
# Discount for a count of 1 when the corpus is too small to estimate it.
FALLBACK_DISCOUNT = 0.75
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

# These sentinels contain spaces, so they cannot match a real word.
_START, _END = (
    np.uint64(xxh3_64_intdigest(marker))
    for marker in (b"start of text", b"end of text")
)
# The highest order stores only raw counts. Lower orders store the raw count, the adjusted (Kneser-Ney) count,
# the sum of the extensions' adjusted counts, and the number of extensions with adjusted counts of 1, 2 and 3+.
_LOWER_ORDER_WIDTH = 6
_COUNTS = slice(0, 2)
_LONG_WORD_BYTES = 32
_RESULT_TYPE = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double, perplexity: double>"


@dataclass(frozen=True)
class KneserNeyModel:
    """Model metadata: the table location and discounts for each n-gram order, plus corpus statistics."""

    addresses: list[str]
    shards: int
    discounts: list[list[float]]
    tokens: int
    vocabulary: int
    empty_context: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load the most recently trained model from `folder`."""
        return cls(**json.loads(files.read_text(spark, f"{folder}/model.json")))


def train(
    docs: DataFrame, order: int = NGRAM_ORDER, folder: str | None = None
) -> KneserNeyModel:
    """Train a model on all n-grams in `text`. Null text is treated as empty, and duplicate rows are all counted.

    The model is saved to `folder`, or by default to shared storage until the application ends. Its tables are
    about the size of the input text and never pass through the driver. Other columns are ignored. A model
    trained on empty input contains only the unknown token and scores every text as 0.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    texts_df = docs.select("text")
    ship_library(spark)
    folder = folder or create_temp_folder(spark)
    text_bytes = (
        texts_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1
    )
    num_shards = math.ceil(text_bytes / TEXT_BYTES_PER_SHARD)
    addresses = [MappedFolder.create_in(spark, folder).address for _ in range(order)]

    higher_order, discounts = None, []
    for length, table in reversed(
        list(enumerate(_get_ngram_tables(addresses, num_shards), start=1))
    ):
        blocks_df = texts_df.mapInArrow(
            partial(_count, length=length, table=table, longer=higher_order),
            BLOCK_SCHEMA,
        )
        summary = table.build(blocks_df)
        discounts.insert(0, _estimate_discounts(summary.entries_by_sum[_COUNTS][-1]))
        higher_order = table.for_workers(spark)

    n0, n1, n2 = summary.entries_by_sum[1, :3].tolist()
    vocab_size, (num_tokens, num_continuations) = (
        summary.entries - n0,
        summary.totals[_COUNTS].tolist(),
    )
    empty_context = [num_continuations, n1, n2, vocab_size - n1 - n2]
    model = KneserNeyModel(
        addresses, num_shards, discounts, num_tokens, vocab_size, empty_context
    )
    files.write_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score(model: KneserNeyModel, text: ColumnOrName) -> Column:
    """Score each full text, returning a struct of `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the text's log10 probability, and `base_score` is the same under a unigram baseline with
    additive smoothing. All out-of-vocabulary words map to one extra unknown token. Null or blank text is
    scored as just the end token. The result is independent of other rows and columns.
    """
    tables = [
        table.for_workers(SparkSession.active())
        for table in _get_ngram_tables(model.addresses, model.shards)
    ]
    return map_texts(partial(_score_batch, model, tables), text, _RESULT_TYPE)


def _get_ngram_tables(addresses: list[str], num_shards: int) -> list[HashTable]:
    """Return one hash table per n-gram order, starting with unigrams."""
    *lower, highest = map(MappedFolder, addresses)
    return [
        *(HashTable(folder, num_shards, _LOWER_ORDER_WIDTH) for folder in lower),
        HashTable(highest, num_shards, 1),
    ]


def _estimate_discounts(counts_of_counts: np.ndarray) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    A small or heavily duplicated corpus can make an estimate undefined or negative. In that case,
    fall back to the discount for the next lower count.
    """
    n = counts_of_counts.tolist()
    discounts = [FALLBACK_DISCOUNT]
    for count in (1, 2, 3):
        estimate = (
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            if n[1] and n[count]
            else 0
        )
        discounts.append(estimate if 0 < estimate < count else discounts[-1])
    return discounts[1:]


@dataclass(frozen=True)
class _Tokens:
    """Flattened token hashes for a batch of texts, with each token's position within its text."""

    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        word_starts, word_hashes = _hash_words(
            b" ".join(texts.cast(pa.binary()).to_pylist()).lower()
        )
        lengths = np.diff(np.searchsorted(word_starts, text_starts))
        offsets = lengths_to_offsets(lengths + 2)
        hashes = np.full(offsets[-1], _END)
        hashes[offsets[:-1]] = _START
        hashes[ranges(offsets[:-1] + 1, lengths)] = word_hashes
        return cls(hashes, ranges(np.zeros_like(lengths), lengths + 2))

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of all n-grams of the given length."""
        ends = np.flatnonzero(self.places >= length - 1)
        hashes = self.hashes
        for offset in range(1, length):
            hashes = _mix_hashes(hashes[:-1]) + self.hashes[offset:]
        return ends, hashes.take(ends - length + 1)


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and hash. Hashing is vectorized across words, eight bytes at a time."""
    padded = b" " + text + b" " * 8
    data = np.frombuffer(padded, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
    byte_windows = np.ndarray(len(text), "<u8", padded, offset=1, strides=1)
    lengths = ends - starts

    hashes, pending = _mix_hashes(lengths.view(np.uint64)), slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        hashes[pending] = _mix_hashes(
            hashes[pending] ^ byte_windows[starts[pending] + offset] << excess_bits
        )
        pending = np.flatnonzero(lengths > offset + 8)
    hashes[pending] = [
        xxh3_64_intdigest(text[starts[index] : ends[index]]) for index in pending
    ]
    return starts, hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes n-gram hashes sensitive to word order."""
    mixed = hashes ^ hashes >> 30
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        mixed *= factor
        mixed ^= mixed >> shift
    return mixed


def _count(
    batches: Iterator[pa.RecordBatch],
    length: int,
    table: HashTable,
    longer: HashTable | None,
) -> Iterator[pa.RecordBatch]:
    for tokens in (
        _Tokens.of(texts) for batch in batches for texts in iter_chunks(batch["text"])
    ):
        ends, hashes = tokens.ngrams(length)
        target_mask = (tokens.places > 0).astype(np.float32)
        if longer is None:
            yield table.blocks(hashes, target_mask[ends])
            continue
        higher_order_ends, higher_order_hashes = tokens.ngrams(length + 1)
        counts = longer.get(higher_order_hashes, _COUNTS)
        weights = 1 / counts[0]
        adjusted_counts = counts[-1]

        # An n-gram that begins with the start token has no left context, so it keeps its raw count.
        continuations = target_mask.copy()
        continuations[higher_order_ends] = weights
        context_stats = np.zeros((4, len(target_mask)), np.float32)
        context_stats[0, higher_order_ends - 1] = adjusted_counts * weights
        context_stats[
            np.clip(adjusted_counts, 1, 3).astype(np.int64), higher_order_ends - 1
        ] = weights
        yield table.blocks(
            hashes, target_mask[ends], continuations[ends], *context_stats[:, ends]
        )


def _score_batch(
    model: KneserNeyModel, tables: list[HashTable], texts: pa.Array
) -> pa.StructArray:
    tokens = _Tokens.of(texts)
    probs = np.full(len(tokens.hashes), 1 / (model.vocabulary + 1))
    total, *extension_counts = model.empty_context
    # For each token's context: the total count of its extensions, and the mass removed by discounting.
    context_totals = np.full(len(probs) + 1, float(total))
    backoff_mass = np.full(len(probs) + 1, np.dot(model.discounts[0], extension_counts))

    for length, (table, discounts) in enumerate(zip(tables, model.discounts), start=1):
        ends, hashes = tokens.ngrams(length)
        stats = table.get(hashes)
        adjusted_counts = stats[_COUNTS][-1]
        has_context = context_totals[ends] > 0
        discounted_counts = adjusted_counts - np.take(
            [0, *discounts], adjusted_counts.astype(np.int64), mode="clip"
        )
        interpolated = (
            discounted_counts + backoff_mass[ends] * probs[ends]
        ) / np.maximum(context_totals[ends], 1)
        probs[ends[has_context]] = interpolated[has_context]
        if length == 1:
            counts = stats[0].copy()
        if length < len(tables):
            context_totals[ends + 1], backoff_mass[ends + 1] = stats[2], np.dot(
                model.discounts[length], stats[3:]
            )

    def sum_by_text(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(
            np.where(tokens.places > 0, values, 0), np.flatnonzero(tokens.places == 0)
        )

    baseline = (counts + BASELINE_SMOOTHING) / (
        model.tokens + BASELINE_SMOOTHING * (model.vocabulary + 1)
    )
    n_tokens = sum_by_text(1)
    scores = sum_by_text(np.log10(probs))
    columns = [
        n_tokens,
        sum_by_text(counts > 0),
        sum_by_text(np.log10(baseline)),
        scores,
        10 ** (-scores / n_tokens),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "n_known", "base_score", "score", "perplexity"]
    )
