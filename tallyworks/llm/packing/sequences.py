"""Assign each piece a sequence and offset, and assemble the packed sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks.llm.packing.pieces import SEQUENCE_TOKENS
from tallyworks.llm.packing.plan import (
    GROUPS,
    SMALL_PIECE_FRACTION,
    Placement,
    plan_packing,
)
from tallyworks.operators.reshape import union_by_name
from tallyworks.operators.sizing import get_shuffle_partitions
from tallyworks.sources.workspace import stage


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    groups: int = GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
) -> DataFrame:
    """Bin-pack rows of `doc_id`, `piece` and `length` into sequences, adding `sequence_id` and `offset`.

    Packing is global across all pieces. Only the length histogram (at most `capacity` rows) is collected
    to the driver, and the size of the broadcast plan is also bounded by the settings; see `packing.plan`.

    Sequences are numbered from 0 and filled without gaps. Equal-length pieces are ordered deterministically
    based on their ids, and duplicate rows are each assigned a position. Existing `sequence_id` and `offset`
    columns are overwritten; all others are preserved regardless of name. Empty input returns an empty
    result. A length that is null or outside 1 to `capacity` raises an error.
    """
    length = col("length").cast("bigint").alias("length")
    salt = (
        pmod(xxhash64("doc_id", "piece"), get_shuffle_partitions(pieces_df))
        .cast("int")
        .alias("part")
    )
    salted_df = stage(pieces_df.select(length, salt, struct("*").alias("row")))
    counts_df = stage(salted_df.groupBy("length", "part").count())

    plan = plan_packing(
        dict(counts_df.groupBy("length").sum("count").collect()),
        capacity,
        groups,
        small_share,
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements_df = pieces_df.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )

    local_rank = col("rank") - col("first_rank")
    assigned_df = _rank_within_length(salted_df, counts_df).join(
        broadcast(placements_df), "length"
    )
    assigned_df = assigned_df.filter((local_rank >= 0) & (local_rank < col("pieces")))
    row = col("row").withField(
        "sequence_id", col("first_sequence") + floor(local_rank / col("per_sequence"))
    )
    row = row.withField(
        "offset", col("first_offset") + local_rank % col("per_sequence") * col("length")
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def _rank_within_length(salted_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Assign a zero-based rank within each length. The sort is salted to avoid skew from common lengths."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    offsets_df = counts_df.select(
        "length", "part", (running_count - col("count")).alias("earlier")
    )
    # An offset row sorts first in each window partition and seeds the running sum with the preceding partitions' count.
    partitioned_df = union_by_name(salted_df, offsets_df).repartitionById(
        get_shuffle_partitions(salted_df), "part"
    )
    window = Window.partitionBy("length", "part").orderBy(
        asc_nulls_last("earlier"), "row.doc_id", "row.piece"
    )
    rank = (
        F.sum(coalesce("earlier", lit(1))).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - 1
    )
    return partitioned_df.select("length", "row", rank.alias("rank")).filter(
        col("row").isNotNull()
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with concatenated `token_ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
