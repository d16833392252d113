"""File system operations that Spark's readers and writers do not expose.

These use the Hadoop FileSystem API, so they work on any storage the session can read.
"""

import hashlib
from contextlib import closing
from functools import lru_cache
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def short_digest(text: str) -> str:
    """Return a truncated SHA-256 hex digest that is safe to use in a path."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a folder just created by this application for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise OSError if the target exists or the rename fails."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def read_parquet_columns(spark: SparkSession, uri: str) -> frozenset[str]:
    """Return the lowercased column names from a Parquet file's footer."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    status = file_system.getFileStatus(hadoop_path)
    return _read_footer_columns(
        spark, unquote(uri), (status.getLen(), status.getModificationTime())
    )


@lru_cache(maxsize=256)
def _read_footer_columns(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> frozenset[str]:
    """Read column names from the footer. `version` is only used in the cache key, so modified files are reread."""
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_cls.fromPath(
        _resolve_hadoop_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        fields = reader.getFileMetaData().getSchema().getFields().toArray()
    return frozenset(field.getName().lower() for field in fields)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a digest of the path, size and modification time of every data file at or under `paths`."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return short_digest(str(tuple(listing.agg(count("*"), digest).first())))
