"""Near-duplicate detection for embeddings using a pivot-permutation index.

A sample of the vectors serves as pivots (reference points). Each vector's signature is the ordered list of
its nearest pivots, and the vector is added to the posting lists of the first few. Two vectors are candidates
if they share a posting list and their signatures have enough pivots in common (Tellez, Chávez and Navarro,
"Succinct nearest neighbor search", 2013). Candidates are verified by exact cosine similarity.

Exact duplicates are collapsed first. Long posting lists are split into blocks, and each pair of blocks (a
tile) is processed independently and returns one row per vector rather than per pair. No list has to be
truncated, and a dense cluster is distributed across all tasks.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.columns import holds
from tallyworks.llm.batches import build_list_array, ranges
from tallyworks.llm.components import build_spanning_edges, with_component_ids
from tallyworks.llm.workers import ship_library
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.sizing import get_shuffle_partitions
from tallyworks.sources.workspace import stage

MIN_COSINE = 0.9
# Minimum angle between pivots, as a multiple of the threshold angle. Several pivots inside one dense
# cluster would give its members different signatures and cause missed matches.
PIVOT_SPACING = 1.5

_MAX_CELLS_IN_MEMORY = 2**22


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings. Recall increases with `lists_per_vector` and decreases with `min_shared`.

    For `n` distinct vectors, `pivots_per_root * sqrt(n)` pivots are sampled, capped at `max_pivots`.
    """

    described_by: int = 32
    lists_per_vector: int = 10
    min_shared: int = 4
    pivots_per_root: float = 8.0
    max_pivots: int = 32_768
    block_rows: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Group near duplicates by `embedding`, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    `n_links` counts the other rows found with cosine similarity of at least `min_cosine`, in double precision.
    `component_id` is the smallest id in the connected component, and the row with that id is marked `kept`.
    False negatives are rare and mostly near the threshold; there are no false positives.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing, and vectors
    of different dimensions never match. Duplicate rows match each other and are all returned. `component_id`
    is null only if every id in the component is. Other columns are ignored; empty input returns no rows.
    """
    ship_library(vectors.sparkSession)
    embedding = col("embedding")
    key = struct(
        xxhash64(embedding).alias("forward"),
        xxhash64(reverse(embedding), lit(1)).alias("backward"),
    )
    keyed = vectors.select(
        "vec_id", embedding, when(_is_finite_nonzero(embedding), key).alias("key")
    )
    valid = keyed.filter(col("key").isNotNull())
    invalid = keyed.filter(col("key").isNull())

    deduplicated = valid.groupBy("key").agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        first(embedding).alias("embedding"),
    )
    nodes = stage(deduplicated.withColumn("node", monotonically_increasing_id()))
    edges = stage(_find_verified_edges(nodes, min_cosine, index))

    degrees = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    groups = with_component_ids(nodes.drop("embedding"), edges).join(
        degrees, "node", "left"
    )
    n_links = coalesce("linked_rows", lit(0)) + col("copies") - 1
    groups = stage(groups.select("key", n_links.alias("n_links"), "component_id"))

    grouped = join_dimension(
        valid.select("vec_id", "key"), groups, ["key"], spread_by="vec_id", how="inner"
    ).drop("key")
    singletons = invalid.select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    return grouped.unionByName(singletons).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    return holds(is_finite & exists(embedding, lambda value: value != 0))


def _to_normalized_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalized rows, truncated or zero-padded to `dim`."""
    lengths = np.minimum(embeddings.value_lengths().to_numpy(), dim)
    values = embeddings.values.to_numpy(zero_copy_only=False)[
        ranges(embeddings.offsets.to_numpy()[:-1], lengths)
    ]
    matrix = np.zeros((len(embeddings), dim))
    tiny = np.finfo(np.float64).smallest_subnormal
    matrix[np.arange(dim) < lengths[:, None]] = values
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    matrix /= np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), tiny)


def _row_slices(n_rows: int, n_columns: int) -> list[slice]:
    step = max(_MAX_CELLS_IN_MEMORY // n_columns, 1)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _choose_pivots(
    nodes: DataFrame, min_cosine: float, index: PivotIndexConfig
) -> np.ndarray:
    sample_size = min(
        math.ceil(index.pivots_per_root * math.sqrt(nodes.count())), index.max_pivots
    )
    if not sample_size:
        return np.ones((1, 1), np.float32)
    sample = (
        nodes.orderBy("key")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    pivots = _to_normalized_matrix(
        sample, int(np.median(sample.value_lengths()))
    ).astype(np.float32)
    max_pivot_cosine = math.cos(min(PIVOT_SPACING * math.acos(min_cosine), math.pi))
    too_close = [
        np.tril(pivots[rows] @ pivots.T >= max_pivot_cosine, rows.start - 1).any(axis=1)
        for rows in _row_slices(len(pivots), len(pivots))
    ]
    return pivots[~np.concatenate(too_close)]


def _find_nearest_pivots(
    embeddings: pa.ListArray, pivots: np.ndarray, k: int
) -> pa.ListArray:
    k, signatures = min(k, len(pivots)), []
    for rows in _row_slices(len(embeddings), len(pivots)):
        distances = (
            _to_normalized_matrix(embeddings[rows], pivots.shape[1]).astype(np.float32)
            @ -pivots.T
        )
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        signatures.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return build_list_array(
        np.full(len(embeddings), k), np.concatenate(signatures, dtype=np.int32).ravel()
    )


def _find_verified_edges(
    nodes: DataFrame, min_cosine: float, index: PivotIndexConfig
) -> DataFrame:
    """Return spanning edges (`node`, `other`) with `linked_rows`, which sums to each node's match count."""
    pivots = nodes.sparkSession.sparkContext.broadcast(
        _choose_pivots(nodes, min_cosine, index)
    )

    @arrow_udf("array<int>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        return _find_nearest_pivots(embeddings, pivots.value, index.described_by)

    signatures = stage(
        nodes.select(
            "node",
            "copies",
            "embedding",
            compute_signatures("embedding").alias("nearest"),
        )
    )
    postings = signatures.withColumn(
        "pivot", explode(F.slice("nearest", 1, index.lists_per_vector))
    )
    block_counts = postings.groupBy("pivot").agg(
        ceil(count("*") / index.block_rows).alias("blocks")
    )
    with_counts = postings.join(broadcast(block_counts), "pivot")
    with_blocks = with_counts.withColumn("block", pmod(xxhash64("node"), "blocks"))
    paired = with_blocks.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )

    tile = {
        "width": size("embedding"),
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
    }
    # Compute cost grows faster than data size, so AQE must not coalesce these partitions.
    tiles = (
        paired.withColumns(tile)
        .drop("blocks", "partner")
        .repartition(get_shuffle_partitions(nodes), "pivot", *tile)
    )
    verify = partial(_verify_tile, min_cosine=min_cosine, index=index)
    return tiles.groupBy("pivot", *tile).applyInArrow(
        lambda table: verify(table), "node bigint, other bigint, linked_rows bigint"
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the shared pivots with an id less than `below` for each pair of `left` and `right` rows."""
    common, counts = np.unique(
        np.concatenate([left] if left is right else [left, right]), return_counts=True
    )
    common = common[(counts > 1) & (common < below)]
    columns = np.full(max(left.max(initial=0), right.max(initial=0)) + 1, len(common))
    columns[common] = np.arange(len(common))

    def encode_multi_hot(signatures: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(signatures), len(common) + 1), np.float32)
        np.put_along_axis(matrix, columns[signatures], 1, axis=1)
        return matrix[:, :-1]

    return encode_multi_hot(left) @ encode_multi_hot(right).T


def _verify_tile(
    tile: pa.Table, min_cosine: float, index: PivotIndexConfig
) -> pa.Table:
    """Verify candidate pairs between two blocks of a posting list, or within a single block."""
    pivot, dim, low, high = (
        tile[name][0].as_py() for name in ("pivot", "width", "low", "high")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    nearest = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)

    def count_shared(signatures: np.ndarray, below: float = math.inf) -> np.ndarray:
        sides = (
            (signatures, signatures)
            if low == high
            else (signatures[rows], signatures[columns])
        )
        return _count_shared_pivots(*sides, below)

    # A pair that shares several posting lists is counted only in the one with the lowest pivot id.
    is_first_shared_list = (
        count_shared(nearest[:, : index.lists_per_vector], below=pivot) == 0
    )
    candidates = is_first_shared_list & (
        count_shared(nearest) >= min(index.min_shared, nearest.shape[1])
    )
    if low == high:
        candidates = np.triu(candidates, 1)
    normalized = _to_normalized_matrix(tile["embedding"].combine_chunks(), dim)
    left, right = np.nonzero(
        candidates & (normalized[rows] @ normalized[columns].T >= min_cosine)
    )
    left, right = rows[left], columns[right]

    linked_rows = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    targets, (members, roots) = nodes.copy(), build_spanning_edges(left, right)
    targets[members] = nodes[roots]
    edges = pa.table(
        {"node": nodes, "other": targets, "linked_rows": linked_rows.astype(np.int64)}
    )
    return edges.filter(linked_rows > 0)
