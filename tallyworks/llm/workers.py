"""Utilities for shipping this library to Python workers and accessing shared storage from them."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import tallyworks
from tallyworks.sources import files
from tallyworks.sources.workspace import new_scratch_path

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it does not have to be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(tallyworks.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark)}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    files.delete_on_exit(spark, path)
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_app_ids.add(sc.applicationId)


def mounted_path(address: str) -> str | None:
    """Return the local path for a plain path or `file:` URI, or None for any other scheme."""
    if urlsplit(address).scheme not in ("", "file"):
        return None
    return address.removeprefix("file://").removeprefix("file:")


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    path = mounted_path(address)
    return (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(address)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so a failed task leaves no partial file at `address`."""
    filesystem, path = _resolve_filesystem(address)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
