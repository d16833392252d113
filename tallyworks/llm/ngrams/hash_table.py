"""Sums keyed by 64-bit hash, aggregated in Spark and stored as sorted arrays that workers memory-map.

Nearly every word in a corpus starts a new trigram, so entry size limits how much text can be counted.
Tasks therefore shuffle sorted, compressed blocks instead of rows, and each stored entry is a 32-bit
remainder plus a small dictionary code for its values. The entry's shard and bucket imply the rest of the key:

    hash modulo the key space  =  shard | bucket (13 bits) | remainder (32 bits)

With two million entries per shard, one lookup in 17 million collides with another hash's entry.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.mapped_arrays import MappedFolder

BLOCK_SCHEMA = "shard int, keys binary, sums binary"
# Inclusive upper bound of the histogram of sums that is computed while building a table.
MAX_HISTOGRAM_SUM = 4

_BUCKET_BITS = 13
_SHARD_SHIFT = 32 + _BUCKET_BITS
_SUMMARY_SCHEMA = "entries bigint, totals array<bigint>, by_sum array<array<bigint>>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TableSummary:
    """The entry count, per-column totals, and per-column histograms of sums from 0 to `MAX_HISTOGRAM_SUM`."""

    entries: int
    totals: np.ndarray
    entries_by_sum: np.ndarray


@dataclass(frozen=True)
class HashTable:
    """A sharded, file-backed table that stores `width` integers per hash."""

    folder: MappedFolder
    shards: int
    width: int

    def blocks(self, hashes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Sum the columns by hash and serialize the result as one row per shard for `build`. Runs on workers."""
        keys, inverse = self._distinct_keys(hashes)
        sums = np.array(
            [
                np.bincount(inverse, column, len(keys)).astype(np.float32)
                for column in columns
            ]
        )
        spans = dict(self._by_shard(keys))
        return pa.record_batch(
            {
                "shard": pa.array(spans, pa.int32()),
                "keys": pa.array(
                    [
                        _compress(np.diff(keys[span], prepend=0))
                        for span in spans.values()
                    ],
                    pa.binary(),
                ),
                "sums": pa.array(
                    [_compress(sums[:, span].ravel()) for span in spans.values()],
                    pa.binary(),
                ),
            }
        )

    def build(self, blocks_df: DataFrame) -> TableSummary:
        """Merge each shard's blocks and write its file, using one task per shard. Sums are rounded to integers."""
        spark = blocks_df.sparkSession
        placeholders_df = spark.range(self.shards).selectExpr(
            "CAST(id AS int) AS shard"
        )
        sharded_df = blocks_df.unionByName(
            placeholders_df, allowMissingColumns=True
        ).repartitionById(self.shards, "shard")
        # The shuffle is as large as the table. Spark reads this setting when a query is defined, not when it runs.
        with _settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
            summaries = sharded_df.mapInArrow(
                partial(_write_shard, table=self), _SUMMARY_SCHEMA
            ).collect()
        num_entries, totals, histograms = (
            np.sum(column, axis=0) for column in zip(*summaries)
        )
        return TableSummary(int(num_entries), totals, histograms)

    def for_workers(self, spark: SparkSession) -> "HashTable":
        """Return a handle to the built table that workers can query with `get`."""
        return replace(self, folder=self.folder.for_workers(spark))

    def get(self, hashes: np.ndarray, columns: slice = slice(None)) -> np.ndarray:
        """Look up hashes, returning one array row per selected column and zeros for misses. Runs on workers."""
        keys, inverse = self._distinct_keys(hashes)
        result = np.zeros((len(range(self.width)[columns]), len(keys)))
        for shard, span in self._by_shard(keys):
            shard_data = self.folder.read(f"shard-{shard}")
            if len(shard_data["remainders"]):
                indices, is_present = _search_buckets(
                    shard_data["buckets"], shard_data["remainders"], keys[span]
                )
                values = shard_data["values"].reshape(self.width, -1)[columns]
                result[:, span] = (
                    values.take(shard_data["codes"][indices], axis=1) * is_present
                )
        return result.take(inverse, axis=1)

    def _distinct_keys(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_space = np.uint64(self.shards << _SHARD_SHIFT)
        return _unique_with_inverse(
            (hashes - hashes // key_space * key_space).view(np.int64)
        )

    def _by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        bounds = np.searchsorted(
            keys, np.arange(self.shards + 1) << _SHARD_SHIFT
        ).tolist()
        return (
            (shard, slice(start, end))
            for shard, (start, end) in enumerate(pairwise(bounds))
            if start < end
        )


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices that reconstruct the input.

    `sort` is several times faster than `argsort`, so each key's high bits are packed with its index and sorted.
    """
    index_bits = len(keys).bit_length()
    relative_keys = keys - keys.min(initial=2**62)
    dropped_bits = max(
        int(relative_keys.max(initial=0)).bit_length() + index_bits - 63, 0
    )
    order = relative_keys >> dropped_bits << index_bits | np.arange(len(keys))
    order.sort()
    order &= 2**index_bits - 1
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order.take(sorted_keys.argsort(kind="stable"))
        sorted_keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first), inverse.astype(np.intp)


def _compress(values: np.ndarray) -> bytes:
    """Compress with Zstandard after a byte shuffle, which groups the many zero bytes together."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.copy().ravel(), level=1
    )


def _decompress(block: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(dtype).ravel()


def _write_shard(
    batches: Iterator[pa.RecordBatch], table: HashTable
) -> Iterator[pa.RecordBatch]:
    blocks = [block for batch in batches for block in batch.to_pylist()]
    shard_name, blocks = f"shard-{blocks[0]['shard']}", [
        block for block in blocks if block["keys"]
    ]
    block_keys = [np.cumsum(_decompress(block["keys"], np.int64)) for block in blocks]
    keys, inverse = _unique_with_inverse(
        np.concatenate([np.empty(0, np.int64), *block_keys])
    )
    sums = np.zeros((table.width, len(keys)))
    for block, indices in zip(
        blocks,
        np.split(inverse, np.cumsum([len(chunk) for chunk in block_keys], dtype=int)),
    ):
        sums[:, indices] += _decompress(block["sums"], np.float32).reshape(
            table.width, -1
        )
    np.rint(sums, out=sums)

    codes = _encode_combinations(sums)
    values = np.zeros((table.width, codes.max(initial=0) + 1), np.int64)
    values[:, codes] = sums
    bucket_sizes = np.bincount(
        keys >> 32 & 2**_BUCKET_BITS - 1, minlength=2**_BUCKET_BITS
    )
    table.folder.write(
        shard_name,
        buckets=np.append(0, np.cumsum(bucket_sizes)),
        remainders=keys.astype(np.uint32),
        codes=codes.astype(np.min_scalar_type(codes.max(initial=0))),
        values=values,
    )
    histograms = [
        [
            int(np.count_nonzero(column == value))
            for value in range(MAX_HISTOGRAM_SUM + 1)
        ]
        for column in sums
    ]
    yield pa.record_batch(
        {
            "entries": [len(keys)],
            "totals": [sums.sum(axis=1).astype(np.int64)],
            "by_sum": [histograms],
        }
    )


def _encode_combinations(sums: np.ndarray) -> np.ndarray:
    """Dictionary-encode each entry's tuple of values. Most counts are small, so cardinality is low."""
    codes = np.zeros(sums.shape[1], np.int64)
    for column in sums:
        combined = codes << 32 | pa.array(column).dictionary_encode().indices.to_numpy()
        codes = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return codes


def _search_buckets(
    buckets: np.ndarray, remainders: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search within each key's bucket. Return candidate indices and a match mask."""
    bucket_ids = keys >> 32 & 2**_BUCKET_BITS - 1
    targets = keys.astype(np.uint32)
    indices = buckets[bucket_ids]
    sizes = buckets[bucket_ids + 1] - buckets[bucket_ids]
    for _ in range(int(sizes.max()).bit_length()):
        half = sizes >> 1
        indices += half * (remainders.take(indices + half, mode="clip") <= targets)
        sizes -= half
    indices = np.minimum(indices, len(remainders) - 1)
    return indices, (sizes > 0) & (remainders[indices] == targets)
