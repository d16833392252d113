"""Encode full texts to SentencePiece ids and decode them back.

Normalized text is split at boundaries that no piece in the model can span, so splitting does not change
the encoding. Each distinct word in the corpus is segmented by the lattice once. The results form a lexicon
in shared storage that workers memory-map, so only the vocabulary is shuffled, never the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnull, pmod, when, xxhash64
from xxhash import xxh3_128_digest, xxh64_intdigest

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.llm.batches import (
    Words,
    iter_chunks,
    find_sorted,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    ranges,
)
from tallyworks.llm.mapped_arrays import MappedFolder
from tallyworks.llm.sentence_pieces.lattice import segment_words
from tallyworks.llm.sentence_pieces.model import PieceModel
from tallyworks.llm.workers import ship_library
from tallyworks.sources.workspace import stage, create_temp_folder

# Lattice segmentation takes quadratic time, so longer words use the SentencePiece library, which gives the same ids.
MAX_LATTICE_WORD_BYTES = 96
WORDS_PER_SHARD = 40_000

_SPARK_HASH_SEED = 42
_CONTINUATION_BYTE = 0b10
_KEY_TYPE = np.dtype("S16")
_ROWS_PER_DECODE = 256


def encode(
    docs: DataFrame, model: PieceModel, verify_as: str | None = None
) -> DataFrame:
    """Add `token_ids`, matching the SentencePiece library's encoding of each full `text`, without BOS or EOS ids.

    Null text yields null, and empty text yields an empty array. All rows are returned, including duplicates.
    An existing `token_ids` column is overwritten; all others are preserved regardless of name. Empty input
    returns an empty result. `docs` is read twice and must not change between reads.

    `verify_as` names an extra boolean column indicating whether the ids round-trip to the original text.
    This is cheaper than comparing with `decode`, which would send every id to a second worker.
    """
    spark = docs.sparkSession
    ship_library(spark)
    model_bc = spark.sparkContext.broadcast(model)
    words_df = docs.select("text").mapInArrow(
        partial(_extract_lattice_words, model=model_bc), "word string"
    )
    lexicon = _Lexicon.build(stage(words_df.distinct()), model)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, model_bc.value, lexicon)
        verified = (
            pc.equal(_decode(ids, model_bc.value), texts)
            if verify_as
            else pa.nulls(len(texts), pa.bool_())
        )
        return pa.StructArray.from_arrays([ids, verified], ["ids", "verified"])

    encoded = map_texts(
        encode_chunk, "text", "struct<ids: array<int>, verified: boolean>"
    )
    is_null = isnull("text")
    verification_columns = (
        {verify_as: is_null | encoded["verified"]} if verify_as else {}
    )
    return docs.withColumns(
        {"token_ids": when(~is_null, encoded["ids"]), **verification_columns}
    )


def decode(token_ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control ids produce no text, null or out-of-vocabulary ids decode as the unknown piece, and invalid
    UTF-8 bytes become U+FFFD. Text round-trips if the model uses identity normalization and byte
    fallback, except that U+2581, the SentencePiece whitespace marker, becomes a space.
    """
    spark = SparkSession.active()
    ship_library(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @arrow_udf("string")
    def to_text(ids: pa.Array) -> pa.Array:
        chunks = (
            ids[offset : offset + _ROWS_PER_DECODE]
            for offset in range(0, len(ids), _ROWS_PER_DECODE)
        )
        return pa.concat_arrays([_decode(chunk, model_bc.value) for chunk in chunks])

    return to_text(as_column(token_ids))


def _split_words(texts: pa.Array, model: PieceModel) -> Words:
    normalized = [model.normalize(text) for text in texts.to_pylist()]
    joined = "".join(normalized)
    text_offsets = lengths_to_offsets([len(text) for text in normalized])
    is_boundary = np.ones(len(joined) + 1, bool)
    is_boundary[1:-1] = model.separable(joined)
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    data = np.frombuffer(joined.encode() + b" ", np.uint8)
    byte_offsets = np.flatnonzero(data >> 6 != _CONTINUATION_BYTE)[bounds].astype(
        np.int32
    )
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(bounds, text_offsets),
    )


def _fits_lattice(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() <= MAX_LATTICE_WORD_BYTES


def _extract_lattice_words(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for texts in (texts for batch in batches for texts in iter_chunks(batch["text"])):
        distinct_words = _split_words(texts, model.value).distinct
        yield pa.record_batch(
            {"word": distinct_words.filter(_fits_lattice(distinct_words))}
        )


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _hash_words(words: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), _KEY_TYPE)


@dataclass(frozen=True)
class _Lexicon:
    """A sharded lookup table from words to token ids. Each shard is sorted by a 128-bit hash of the word."""

    folder: MappedFolder
    shards: int

    @classmethod
    def build(cls, words_df: DataFrame, model: PieceModel) -> "_Lexicon":
        spark = words_df.sparkSession
        num_shards = max(
            math.ceil(words_df.count() / WORDS_PER_SHARD),
            spark.sparkContext.defaultParallelism,
        )
        lexicon = cls(
            MappedFolder.create_in(spark, create_temp_folder(spark)), num_shards
        )
        shard = pmod(xxhash64("word"), num_shards).cast("int")
        sharded_df = words_df.withColumn("shard", shard).repartitionById(
            num_shards, "shard"
        )
        segment_words(sharded_df, model).mapInArrow(
            lexicon._write_shard, "shard int"
        ).collect()
        return cls(lexicon.folder.for_workers(spark), num_shards)

    def _write_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            entries = pa.concat_batches(shard_batches)
            keys = _hash_words(_as_bytes(entries["word"]))
            order = np.argsort(keys)
            keys = keys[order].view(np.uint8)
            ids = entries["ids"].take(order)
            shard_name = f"words-{entries['shard'][0]}"
            self.folder.write(
                shard_name,
                keys=keys,
                offsets=ids.offsets.to_numpy(),
                ids=ids.values.to_numpy(),
            )
            yield entries.select(["shard"])[:1]

    def get(self, words: np.ndarray) -> pa.ListArray:
        hashes = np.fromiter(
            map(xxh64_intdigest, words, repeat(_SPARK_HASH_SEED)), np.uint64, len(words)
        )
        shard_ids = hashes.view(np.int64) % self.shards
        order = np.argsort(shard_ids)
        keys = _hash_words(words[order])
        results = [pa.array([], pa.list_(pa.int32()))]
        for shard, offset, count in zip(
            *np.unique(shard_ids[order], return_index=True, return_counts=True)
        ):
            shard_data = self.folder.read(f"words-{shard}")
            indices, is_present = find_sorted(
                shard_data["keys"].view(_KEY_TYPE), keys[offset : offset + count]
            )
            if not is_present.all():
                raise LookupError(
                    "a word is not in the lexicon: the texts changed while they were being encoded"
                )
            starts = shard_data["offsets"][indices]
            ends = shard_data["offsets"][indices + 1]
            results.append(
                build_list_array(
                    ends - starts, shard_data["ids"][ranges(starts, ends - starts)]
                )
            )
        return pa.concat_arrays(results).take(np.argsort(order))


def _encode(texts: pa.Array, model: PieceModel, lexicon: _Lexicon) -> pa.ListArray:
    words = _split_words(texts, model)
    distinct_words = _as_bytes(words.distinct)
    fits = _fits_lattice(words.distinct)
    fallback_ids = pa.array(
        [model.word_processor.encode(word) for word in distinct_words[~fits]],
        pa.list_(pa.int32()),
    )
    indices = np.where(fits, np.cumsum(fits), fits.sum() + np.cumsum(~fits)) - 1
    ids = words.expand(
        pa.concat_arrays([lexicon.get(distinct_words[fits]), fallback_ids]).take(
            indices
        )
    )
    return ids if model.byte_ids else _merge_unknowns(ids, model.processor.unk_id())


def _merge_unknowns(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids within each text into a single unknown piece."""
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    keep_mask = np.ones(len(values) + 1, bool)
    keep_mask[1:-1] = (values[1:] != unknown_id) | (values[:-1] != unknown_id)
    keep_mask[offsets] = True
    return build_list_array(
        np.diff(lengths_to_offsets(keep_mask)[offsets]), values[keep_mask[:-1]]
    )


def _decode(ids: pa.ListArray, model: PieceModel) -> pa.StringArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)),
        flat_ids,
        model.processor.unk_id(),
    )
    joined = pc.binary_join(
        build_list_array(
            ids.value_lengths().fill_null(0).to_numpy(), model.surfaces.take(flat_ids)
        ),
        b"",
    )
    dummy_prefix = " " if model.hides_first_space else ""
    texts = [
        text.decode("utf-8", "replace").removeprefix(dummy_prefix)
        for text in joined.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )
