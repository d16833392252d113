"""Arrays that tasks write to shared storage and workers later memory-map instead of loading.

A memory-mapped file uses no heap, is shared by all workers on a machine, and is paged in on demand.
"""

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyworks.llm.workers import create_file, mounted_path
from tallyworks.sources import files


@dataclass(frozen=True)
class MappedFolder:
    """A folder of files that each hold a few named arrays. Files can be safely rewritten on task retry."""

    address: str
    copied: bool = False
    _open: dict[str, dict[str, np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def create_in(cls, spark: SparkSession, parent: str) -> "MappedFolder":
        """Create a uniquely named folder so that memory-mapped files are never overwritten."""
        uri = files.qualify_path(spark, f"{parent}/arrays-{uuid.uuid4().hex}")
        files.make_folder(spark, uri)
        return cls(uri)

    def write(self, name: str, **arrays: np.ndarray) -> None:
        """Flatten the arrays and write them to a single uncompressed Arrow file."""
        batch = pa.record_batch(
            {
                key: pa.LargeListArray.from_arrays([0, array.size], array.ravel())
                for key, array in arrays.items()
            }
        )
        with create_file(f"{self.address}/{name}") as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def for_workers(self, spark: SparkSession) -> "MappedFolder":
        """Make the completed folder readable by tasks: in place if mounted, otherwise copied to each executor."""
        needs_copy = not mounted_path(self.address)
        if needs_copy:
            spark.sparkContext.addFile(self.address, recursive=True)
        return MappedFolder(self.address, needs_copy)

    def read(self, name: str) -> dict[str, np.ndarray]:
        """Return a file's arrays as read-only, memory-mapped views."""
        if name not in self._open:
            folder = (
                SparkFiles.get(self.address.rpartition("/")[2])
                if self.copied
                else mounted_path(self.address)
            )
            with pa.memory_map(f"{folder}/{name}") as mapped_file:
                batch = pa.ipc.open_file(mapped_file).get_batch(0)
            self._open[name] = {
                key: batch[key].values.to_numpy() for key in batch.schema.names
            }
        return self._open[name]
