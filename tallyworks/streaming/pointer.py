"""Commit metadata that tracks the committed data directories of a streaming table."""

import json
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallyworks.sources import files

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class Commit(NamedTuple):
    """A table's last committed batch ID and the names of its data directories."""

    batch_id: int = -1
    folders: tuple[str, ...] = ()


@dataclass(frozen=True)
class CommitPointer:
    """Stores commits in two alternating files, so a crash mid-write leaves one intact. Never lists directories."""

    spark: SparkSession
    path: str

    def read(self) -> Commit:
        """Return the latest complete commit."""
        return max(self._read_file(slot) for slot in (0, 1))

    def before(self, batch_id: int) -> Commit | None:
        """Return the commit preceding `batch_id`, or None if the batch is a replay of the last committed one."""
        last_commit = self.read()
        if batch_id not in (last_commit.batch_id, last_commit.batch_id + 1):
            raise RuntimeError(
                f"{self.path} ends at batch {last_commit.batch_id}, but its stream is at batch {batch_id}"
            )
        return last_commit if batch_id > last_commit.batch_id else None

    def write(self, commit: Commit) -> None:
        """Commit a batch by writing its pointer file."""
        files.write_text(
            self.spark,
            f"{self.path}/_pointer-{commit.batch_id % 2}",
            json.dumps(commit),
        )

    def _read_file(self, slot: int) -> Commit:
        path = f"{self.path}/_pointer-{slot}"
        if not files.exists(self.spark, path):
            return Commit()
        try:
            batch_id, folders = json.loads(files.read_text(self.spark, path))
        except json.JSONDecodeError:
            return Commit()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                return Commit()
            raise
        return Commit(batch_id, tuple(folders))
