"""A keyed Parquet table that supports streaming upserts without a transactional table format."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.readers import read_existing
from tallyworks.streaming.pointer import Commit, CommitPointer


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Batches write delta directories, which are periodically compacted into a snapshot.

    `merge` reduces any versions of a key's row to the current one. A directory is visible only once committed,
    so a crash never exposes a partial batch. Generations alternate between two sets of directory names, which limits
    storage to two snapshots plus deltas and gives readers a full compaction cycle before their files are overwritten.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Idempotently upsert one batch of new and changed rows. Usable with `foreachBatch`."""
        pointer = CommitPointer(self.spark, self.path)
        if (last_commit := pointer.before(batch_id)) is None:
            # Evaluate the replayed batch anyway: a stateful query updates its state only when the batch is consumed.
            changes.write.format("noop").mode("append").save()
            return
        generation, offset = divmod(batch_id, self.compact_after)
        if offset == 0 and last_commit.folders:
            changes = changes.unionByName(
                self._versions(changes.sparkSession, last_commit)
            )
        folder = (
            f"{generation % 2}-changes-{offset}"
            if offset
            else f"{generation % 2}-whole"
        )
        self.merge(changes).write.mode("overwrite").parquet(f"{self.path}/{folder}")
        pointer.write(Commit(batch_id, (*last_commit.folders[:offset], folder)))

    def read(self) -> DataFrame:
        """Return the current row for each key. Safe to call while the stream runs."""
        last_commit = CommitPointer(self.spark, self.path).read()
        versions = self._versions(self.spark, last_commit)
        return self.merge(versions) if len(last_commit.folders) > 1 else versions

    def _versions(self, spark: SparkSession, commit: Commit) -> DataFrame:
        return read_existing(
            spark, [f"{self.path}/{name}" for name in commit.folders], self.schema
        )
