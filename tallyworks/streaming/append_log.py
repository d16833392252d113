"""An append-only Parquet table for streaming writes, compacted to limit the number of folders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyworks.operators.reshape import union_by_name
from tallyworks.sources.readers import read_existing
from tallyworks.streaming.pointer import Commit, CommitPointer


@dataclass(frozen=True)
class AppendLog:
    """An append-only log with tiered compaction: `fan_in` folders at one level merge into one at the next.

    After `n` batches, each row has been rewritten about log(n) times and each level has fewer than `fan_in`
    active folders. A level reuses its folder names every second cycle, so obsolete folders do not accumulate
    and a concurrent reader has a full cycle before its files are overwritten.
    """

    spark: SparkSession
    path: str
    layout: Callable[[DataFrame], DataFrameWriter] = lambda df: df.write
    fan_in: int = 4

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. Replaying a committed batch is a no-op."""
        pointer = CommitPointer(self.spark, self.path)
        if (last_commit := pointer.before(batch_id)) is None:
            return
        level, sequence_number = 0, batch_id + 1
        while sequence_number % self.fan_in == 0:
            level = level + 1
            sequence_number = sequence_number // self.fan_in
        num_retained = len(last_commit.folders) - level * (self.fan_in - 1)
        compaction_paths = (
            f"{self.path}/{name}" for name in last_commit.folders[num_retained:]
        )
        to_merge = [
            read_existing(batch.sparkSession, [path], batch.schema)
            for path in compaction_paths
        ]

        folder = f"level-{level}-{sequence_number % (2 * self.fan_in)}"
        writer = self.layout(
            union_by_name(batch, *to_merge).hint("rebalance") if to_merge else batch
        ).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/{folder}"
        )
        pointer.write(Commit(batch_id, (*last_commit.folders[:num_retained], folder)))

    def folders(self) -> list[str]:
        """Return the active folders, which together contain every committed row exactly once."""
        return [
            f"{self.path}/{name}"
            for name in CommitPointer(self.spark, self.path).read().folders
        ]
