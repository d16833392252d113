"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents' word shingles.

Each shingle is hashed once, and the top bits of the hash select its bin (Li, Owen and Zhang, "One
Permutation Hashing", 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the lowest bits
of each bin are kept, and the estimate corrects for random collisions (Li and König, "b-Bit Minwise
Hashing", 2010).

Implemented entirely as row-level Spark expressions, so it needs no shuffle or Python worker.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.functions.columns import ColumnOrName, as_column

# After this many failed probes, non-empty bins are sparse, so rank them instead of probing further.
DIRECT_PROBES = 24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _index_range(count: Column | int) -> Column:
    return sequence(lit(0), lit(count) - 1)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Fingerprints are comparable only if computed with the same settings.

    The defaults use 128 bytes per document and have a standard error of at most 0.035.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits or more, with at most 16 bits"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of a full text of any length, packed into an array of bigints.

        The text is lowercased and split on whitespace. A text shorter than the shingle size forms a single
        shingle, so null, empty and blank texts share a fingerprint that is dissimilar to all others.
        The result depends only on the text: identical texts and duplicate rows get identical fingerprints.
        """
        words = array_remove(
            split(lower(coalesce(as_column(text), lit(""))), r"\s+"), ""
        )
        steps = (
            self._sorted_shingle_hashes,
            self._lowest_per_bin,
            self._fill_bins,
            self._pack,
        )
        return reduce(_let, steps, words)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        mismatches = zip_with(
            left, right, lambda a, b: self._nonzero_bins(a.bitwiseXOR(b))
        )
        match_rate = (
            1
            - aggregate(mismatches, lit(0), lambda total, count: total + count)
            / self.bins
        )
        collision_prob = 2.0**-self.bits
        return when(match_rate < collision_prob, 0.0).otherwise(
            (match_rate - collision_prob) / (1 - collision_prob)
        )

    def _sorted_shingle_hashes(self, words: Column) -> Column:
        starts = _index_range(greatest(size(words) - self.shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(F.slice(words, start + 1, self.shingle_words)),
        )
        return sort_array(hashes)

    def _bin_of(self, shingle_hash: Column) -> Column:
        return (
            shiftright(shingle_hash, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _bins_since_previous(
        self, hashes: Column, shingle_hash: Column, index: Column
    ) -> Column:
        return self._bin_of(shingle_hash) - coalesce(
            self._bin_of(get(hashes, index - 1)), lit(-1)
        )

    def _lowest_per_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda value, index: self._bins_since_previous(hashes, value, index) > 0,
        )

    def _fill_bins(self, minima: Column) -> Column:
        """Densify to one value per bin, rehashing with the bin index so that copied values collide independently."""

        def pad_empty_bins(value: Column, index: Column) -> Column:
            padding = array_repeat(
                lit(None).cast("bigint"),
                self._bins_since_previous(minima, value, index) - 1,
            )
            return concat(padding, array(value))

        def densify_bin(by_bin: Column, bin_index: Column) -> Column:
            probes = (
                F.hash(bin_index, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(DIRECT_PROBES)
            )
            ranked = transform(
                minima,
                lambda value: array(xxhash64(bin_index, self._bin_of(value)), value),
            )
            return coalesce(
                *(get(by_bin, index) for index in (bin_index, *probes)),
                array_min(ranked)[1]
            )

        return _let(
            flatten(transform(minima, pad_empty_bins)),
            lambda by_bin: transform(
                _index_range(self.bins), lambda i: xxhash64(densify_bin(by_bin, i), i)
            ),
        )

    def _pack(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return transform(
            _index_range(self.bins // bins_per_word),
            lambda i: aggregate(
                F.slice(values, i * bins_per_word + 1, bins_per_word),
                lit(0).cast("bigint"),
                append,
            ),
        )

    def _nonzero_bins(self, word: Column) -> Column:
        any_bit = reduce(
            lambda a, b: a.bitwiseOR(b),
            (shiftright(word, shift) for shift in range(self.bits)),
        )
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        return bit_count(
            any_bit if self.bits == 1 else any_bit.bitwiseAND(low_bit_mask)
        )


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format an array of bigints as a lowercase hex string with 16 digits per element."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
