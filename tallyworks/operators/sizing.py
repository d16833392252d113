"""Size estimation and skew detection helpers that operators use to choose an execution strategy."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from tallyworks.sources.workspace import stage

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 20_000
# With this many top keys tracked per task, no other key can exceed half of an average task's rows.
HOT_KEYS_PER_TASK = 2
# Splits are assigned to tasks at random, so a hot key needs several splits per task to balance the load.
ROWS_PER_PIECE = 2000
MAX_SPLITS_PER_TASK = 8


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


@dataclass
class SharedSample:
    """A sample of a DataFrame's key columns, computed lazily at most once and shared across joins."""

    keys: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        """The materialized sample."""
        return stage(_sample(self.keys))


@dataclass(frozen=True)
class KnownKeyCounts:
    """Precomputed totals by key, used instead of sampling. `count` names the row count column."""

    totals: DataFrame
    count: str


def _sample(frame: DataFrame) -> DataFrame:
    return frame.sample(SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    frame: DataFrame | SharedSample | KnownKeyCounts, keys: Sequence[str]
) -> dict[int, float]:
    """Find keys with too many rows for one task and map each key's `xxhash64` to its estimated row count."""
    if isinstance(frame, KnownKeyCounts):
        source = frame.totals
        row_count = F.sum(frame.count)
    else:
        source = (
            frame.rows
            if isinstance(frame, SharedSample)
            else _sample(frame.select(*keys))
        )
        row_count = F.count("*") / SAMPLE_FRACTION
    key_counts = source.groupBy(xxhash64(*keys)).agg(row_count.alias("rows"))
    hot_keys = key_counts.filter(col("rows") >= MIN_HOT_ROWS).orderBy(desc("rows"))
    return dict(hot_keys.take(HOT_KEYS_PER_TASK * get_shuffle_partitions(source)))


def get_split_count(frame: DataFrame, rows: float) -> int:
    """Return the number of splits to use when shuffling the given number of the DataFrame's rows."""
    return min(
        int(rows / ROWS_PER_PIECE) + 1,
        MAX_SPLITS_PER_TASK * get_shuffle_partitions(frame),
    )


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
