"""Working on many texts at a time inside a task, in Arrow and NumPy and in bounded memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyworks.functions.columns import ColumnOrName
from tallyworks.llm.workers import ship_library

# Work on a chunk takes some twenty times its size in memory.
CHUNK_BYTES = 4 * 2**20


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about `size` bytes. Texts are never cut, and null texts become empty."""
    chunk_numbers = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // size
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_numbers)) + 1), len(texts)]
    ):
        yield texts[start:end].fill_null("")
    # Workers are reused, and would otherwise keep the peak memory of every operator that they have run.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: ColumnOrName, result_type: str
) -> Column:
    """A column that `function` computes from one chunk of texts after the other."""
    ship_library(SparkSession.active())

    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (function(chunk) for texts in batches for chunk in iter_chunks(texts))

    return arrow_udf(by_chunk, result_type)(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs begins if they are laid end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(lengths: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut items into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), items
    )


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of each wanted key among sorted keys, and whether it is really there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    positions = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return positions, keys[positions] == wanted


@dataclass(frozen=True)
class Words:
    """The words of several texts, coded so that work on a word is done once however often it occurs.

    The words of text `i` are `distinct[codes[offsets[i]:offsets[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        """The non-empty strings of one list per text."""
        items = lists.flatten()
        filled = pc.binary_length(items).to_numpy() > 0
        coded = items.filter(filled).dictionary_encode()
        list_offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
        return cls(
            coded.dictionary,
            coded.indices.to_numpy(),
            lengths_to_offsets(filled)[list_offsets],
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """The runs between ASCII white space."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """For each text, the lists of its words end to end. `per_word` has a list for each distinct word."""
        taken = per_word.take(self.codes)
        return pa.ListArray.from_arrays(taken.offsets.take(self.offsets), taken.values)

    def recode(self, distinct: pa.Array, per_word: pa.ListArray) -> "Words":
        """Replace every word by the entries of `distinct` that its list in `per_word` points to."""
        codes = self.expand(per_word)
        return Words(distinct, codes.values.to_numpy(), codes.offsets.to_numpy())

    def terms(self, separator: str) -> "Words":
        """The lower-case parts that a regular expression cuts the words into."""
        parts = Words.of_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.distinct), separator)
        )
        return self.recode(
            parts.distinct, build_list_array(np.diff(parts.offsets), parts.codes)
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, code and number of occurrences for the distinct words of each text, text by text."""
        texts = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        pairs, counts = np.unique(texts << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
