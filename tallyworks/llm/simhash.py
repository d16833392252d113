"""Near-duplicate document detection using SimHash fingerprints and covering locality-sensitive hashing.

Pagh, "Locality-sensitive Hashing without False Negatives" (2016): label each bit position with a
non-zero vector of `radius + 1` bits, and build one mask for each such vector `v` from the positions
whose label has an odd dot product with `v`. Any `radius` labels are all orthogonal to some `v`, so two
fingerprints within the radius match under at least one mask. There are no false negatives.

Identical fingerprints are deduplicated first. A bucket that is still too large for one task is split
recursively with masks over only the bits that vary within it; each level halves the number of those bits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_digest

from tallyworks.functions.columns import ColumnOrName, alias_columns
from tallyworks.functions.numeric import or_zero
from tallyworks.llm.batches import map_texts
from tallyworks.llm.components import build_spanning_edges, with_component_ids
from tallyworks.llm.workers import ship_library
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.reshape import union_by_name
from tallyworks.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Maximum number of fingerprints per bucket for pairwise comparison.
BUCKET_SIZE = 1024


def fingerprint(text: ColumnOrName, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased; repeated shingles count every time.
    A text with fewer than `shingle_size` words is one shingle. Null or blank text has fingerprint zero.
    """

    def hash_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_size)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(hash_chunk, text, "bigint")


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each input row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and each group
    is a connected component. Null and blank texts have fingerprint zero and are linked like any other.
    Duplicate rows are preserved, `component_id` is null only if all ids in the group are null, columns
    other than `doc_id` and `text` are ignored, and empty input gives an empty result.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_size).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept. Ties are broken by a hash of the text,
    and exact duplicates are reduced to one row.
    """
    key = {
        "unnamed": isnull("doc_id"),
        "id": or_zero("doc_id"),
        "text": xxhash64("text"),
    }
    fingerprints = docs.select(
        struct(*alias_columns(key)).alias("doc_id"),
        fingerprint("text", shingle_size).alias("fingerprint"),
    )
    canonical = _fingerprint_groups(stage(fingerprints), max_distance).filter(
        col("first_id") == col("component_id")
    )
    distinct_docs = docs.select(
        *alias_columns(key), struct("*").alias("row")
    ).dropDuplicates(list(key))
    return distinct_docs.join(
        canonical.select("first_id.*"), list(key), "left_semi"
    ).select("row.*")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and bigint `fingerprint`."""
    groups = _fingerprint_groups(fingerprints, max_distance).select(
        col("node").alias("fingerprint"), "component_id"
    )
    return join_dimension(
        fingerprints, groups, ["fingerprint"], spread_by="doc_id", how="inner"
    )


def _fingerprint_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = stage(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    return stage(
        with_component_ids(nodes, _build_edges(nodes.select("node"), max_distance))
    )


def covering_masks(bits: Column, radius: int) -> Column:
    """Build an array of masks over the set `bits`, such that any `radius` of them are all excluded by some mask."""
    num_vectors = 2 ** (radius + 1) - 1
    # The unit vectors come first, so that no mask is empty if there are more than `radius` bits.
    labels = lit(sorted(range(1, num_vectors + 1), key=int.bit_count))
    set_bits = F.filter(
        expr("transform(sequence(0, 63), i -> shiftleft(1L, i))"),
        lambda bit: _has_bit(bits, bit),
    )

    def build_mask(vector: Column) -> Column:
        mask_bits = F.filter(
            set_bits,
            lambda _, i: bit_count(vector.bitwiseAND(labels[i % num_vectors])) % 2 == 1,
        )
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(1), lit(num_vectors)), build_mask)


def _has_bit(bits: Column, bit: Column) -> Column:
    return bits.bitwiseAND(bit) != 0


def _build_edges(nodes: DataFrame, radius: int) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within `radius`."""
    if not 0 <= radius <= 8:
        raise ValueError(
            "max_distance must be from 0 to 8: each further bit doubles the number of tables"
        )
    spark, node = nodes.sparkSession, col("node")
    ship_library(spark)
    initial_masks = (
        spark.range(1).select(covering_masks(lit(-1).cast("bigint"), radius)).scalar()
    )
    pending_nodes = nodes.withColumns({"bucket": lit(0), "masks": initial_masks})
    edge_dfs = []
    while True:
        masked = pending_nodes.select("node", "bucket", explode("masks").alias("mask"))
        entries = masked.select(
            "node",
            xxhash64("bucket", "mask", node.bitwiseAND(col("mask"))).alias("bucket"),
        )
        varying_bits = bit_or(node).bitwiseXOR(bit_and(node))
        buckets = entries.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        buckets = stage(buckets.filter(col("size") > 1))

        # With at most `radius` varying bits, a mask would be empty and split nothing; such a bucket is small anyway.
        needs_split = (col("size") > BUCKET_SIZE) & (bit_count("varying") > radius)
        members = join_dimension(
            entries,
            buckets.filter(~needs_split).select("bucket"),
            ["bucket"],
            "node",
            how="left_semi",
        )
        grouped = (
            members.groupBy("bucket")
            .agg(collect_list(node).alias("nodes"))
            .select("nodes")
        )
        edge_dfs.append(
            grouped.mapInArrow(
                partial(_link_within_buckets, radius=radius),
                "node bigint, other bigint",
            )
        )

        oversized = buckets.filter(needs_split).select(
            "bucket", covering_masks(col("varying"), radius).alias("masks")
        )
        if oversized.isEmpty():
            return union_by_name(*edge_dfs)
        pending_nodes = stage(
            join_dimension(
                entries, oversized, ["bucket"], spread_by="node", how="inner"
            )
        )


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprint pairs in each bucket, one offset at a time, and yield the matches' spanning edges."""
    for batch in batches:
        nodes = batch["nodes"].flatten().to_numpy()
        sizes = batch["nodes"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(nodes))
        left = nodes[:0]
        right = nodes[:0]
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            matches = indices[
                np.bitwise_count(
                    (nodes[indices] ^ nodes[indices + offset]).view(np.uint64)
                )
                <= radius
            ]
            left = np.append(left, nodes[matches])
            right = np.append(right, nodes[matches + offset])
            if len(left) > 2 * len(nodes):
                left, right = build_spanning_edges(left, right)
        yield pa.record_batch(
            list(build_spanning_edges(left, right)), ["node", "other"]
        )
