"""Tokenize documents and split those that exceed the sequence length."""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyworks.llm.batches import (
    Words,
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
)
from tallyworks.llm.workers import ship_library

SEQUENCE_TOKENS = 4096
# Token id dtype in binary columns and in the files that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")
# Maximum number of words in each worker's token id cache. Frequent words appear early, before it fills up.
WORD_CACHE_SIZE = 600_000

_CHUNK_BYTES = 2 * 2**20
_WORDS_PER_CALL = 1000
_PROBE_TEXT = (
    " It's  a\tfirst line.\n\nThen 42 more, (naïve) Words, Größe$$ Éclat?! \r\n"
)
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PUNCTUATION = "!#$%&*,.:;?"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the result every `capacity` tokens.

    Output rows have `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`, and
    `token_ids` as little-endian 32-bit integers. Null or empty text yields one piece containing only the end id.
    Every input row produces its own pieces, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns an empty result. `tokenizer_file` is read on the driver.
    """
    ship_library(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    return docs.select(docs["doc_id"].cast("bigint"), "text").mapInArrow(
        partial(_generate_pieces, encoder=encoder, end_id=end_id, capacity=capacity),
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


def _generate_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            documents = zip(
                (ids + end_token for ids in encoder.value.encode(texts)), doc_ids
            )
            rows = [
                (doc_id, offset // piece_bytes, ids[offset : offset + piece_bytes])
                for ids, doc_id in documents
                for offset in range(0, len(ids), piece_bytes)
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array([doc_id for doc_id, _, _ in rows], pa.int64()),
                    "piece": pa.array([piece for _, piece, _ in rows], pa.int32()),
                    "start": pa.array(
                        [piece * capacity for _, piece, _ in rows], pa.int64()
                    ),
                    "length": pa.array(
                        [len(ids) // ID_TYPE.itemsize for _, _, ids in rows], pa.int64()
                    ),
                    "token_ids": pa.array([ids for _, _, ids in rows], pa.binary()),
                }
            )


class TextEncoder:
    """Worker-side tokenizer wrapper. Caches token ids per word if the tokenizer ignores whitespace and case."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._remembered: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_word(self) -> bool:
        return [self._encode_text(_PROBE_TEXT)] == self._encode_by_word(
            pa.array([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed bytes, without special tokens."""
        return (
            self._encode_by_word(texts)
            if self._goes_by_word
            else list(map(self._encode_text, texts.to_pylist()))
        )

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode word by word, reusing a base word's ids for variants that differ in case or trailing punctuation."""
        words = Words.between_spaces(texts)
        stripped = pc.ascii_rtrim(words.distinct, _PUNCTUATION)
        is_latin_word = pc.match_substring_regex(stripped, f"^[{_LATIN_LETTERS}]+$")
        bases = pc.if_else(is_latin_word, pc.utf8_lower(stripped), words.distinct)
        suffixes = pc.if_else(
            is_latin_word, pc.utf8_ltrim(words.distinct, _LATIN_LETTERS), ""
        )
        parts = pa.concat_arrays([bases, suffixes]).dictionary_encode()
        ids = self._ids_of(parts.dictionary.to_numpy(zero_copy_only=False)).take(
            parts.indices
        )
        encoded_words = pc.binary_join_element_wise(
            ids[: len(bases)], ids[len(bases) :], b""
        ).take(words.codes)
        return pc.binary_join(
            build_list_array(np.diff(words.offsets), encoded_words), b""
        ).to_pylist()

    def _ids_of(self, words: np.ndarray) -> pa.BinaryArray:
        ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = np.fromiter(
            self._tokenize_each(words[misses].tolist()), object, len(misses)
        )
        self._remembered.update(
            islice(
                zip(words[misses], ids[misses]), WORD_CACHE_SIZE - len(self._remembered)
            )
        )
        return pa.array(ids, pa.binary())

    def _tokenize_each(self, words: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, ID_TYPE).tobytes()
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield from (
                packed[start:end]
                for start, end in pairwise(
                    lengths_to_offsets(lengths * ID_TYPE.itemsize).tolist()
                )
            )
