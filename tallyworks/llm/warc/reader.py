"""Read ZIP-packaged web archives in parallel, without extracting them.

`locate_records` turns each package's directory and indexes into a DataFrame of byte ranges, which can be
filtered like any other. `read_records` fetches only those ranges, so a large package is split across many
tasks and a selective query needs little I/O.
"""

import gzip
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, floor, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm.warc.records import PAGE_ID_HEADER, unpack_record
from tallyworks.llm.warc.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    read_data_offset,
    open_member,
    read_directory,
)
from tallyworks.llm.workers import open_file, ship_library
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.reshape import union_by_name
from tallyworks.operators.sizing import get_shuffle_partitions
from tallyworks.sources.workspace import stage

# Requested records that start in the same span of this size are coalesced into one range read.
SPAN_BYTES = 2**20

_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_INDEX_BYTES_PER_BATCH = 2**20
_LOCATION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
    }
)
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "page_id": PAGE_ID_HEADER.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(_HEADERS, pa.string()), "payload": pa.binary()}
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` of every package under `folder`, for archives that have no manifest."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": True}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the `path`, `offset`, `length`, `url` and `mime` of every indexed record in the packages at `path`.

    Null paths are dropped and the rest are deduplicated. A package that is corrupt, has no index, or
    double-compresses its archives raises an error that includes its path; it is never skipped silently.
    """
    ship_library(packages.sparkSession)
    paths = (
        packages.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(packages), "path")
        .distinct()
    )
    return paths.mapInArrow(_read_indexes, from_arrow_schema(_LOCATION_SCHEMA))


def read_records(locations: DataFrame) -> DataFrame:
    """Read one row per location: `record_id`, `record_type`, `url`, `captured_at`, `refers_to`, `page_id`, `payload`.

    Missing headers are null. Revisit records have an empty payload; see `resolve_revisits`.
    """
    ship_library(locations.sparkSession)
    spans = locations.select(
        "path", floor(col("offset") / SPAN_BYTES).alias("span"), "offset", "length"
    )
    # The rows are small but expensive to process, so AQE must not coalesce their partitions by size.
    requests = spans.repartition(
        get_shuffle_partitions(locations), "path", "span"
    ).groupBy("path", "span")
    requests = requests.agg(
        sort_array(collect_list(array("offset", "length"))).alias("ranges")
    )
    records = requests.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumns(
        {
            "page_id": col("page_id").try_cast("bigint"),
            "captured_at": col("captured_at").try_cast("timestamp"),
        }
    )


def resolve_revisits(records: DataFrame, *content_cols: str) -> DataFrame:
    """Populate each revisit record's `content_cols` and `original_page_id` from the record it refers to.

    Derive the columns you need from the payloads first, so each payload is processed once and only the
    results are shuffled. These columns are null if the original is not in `records`.
    """
    records = stage(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    full_records = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*content_cols)
    originals = full_records.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *content_cols,
    ).dropDuplicates(["refers_to"])
    return union_by_name(
        full_records,
        join_dimension(revisits, originals, ["refers_to"], spread_by="record_id"),
    )


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    with open_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{path}: {error}") from error


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_archive(path) as file:
            members = read_directory(file).values()
            indexes = [
                member
                for member in members
                if _INDEX_NAME_PATTERN.fullmatch(member.name)
            ]
            if not indexes:
                raise ArchiveError("the package has no CDXJ index")
            archive_ranges = {
                member.name.removeprefix("archive/"): (
                    read_data_offset(file, member),
                    member.size,
                )
                for member in members
                if member.name.startswith("archive/") and member.method == STORED
            }
            for lines in (
                lines for index in indexes for lines in _read_index_lines(file, index)
            ):
                rows = [
                    {"path": path, **_parse_location(line, archive_ranges)}
                    for line in lines
                ]
                yield pa.RecordBatch.from_pylist(rows, _LOCATION_SCHEMA)


def _read_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[list[bytes]]:
    stream = (
        gzip.open(open_member(file, index))
        if index.name.endswith(".gz")
        else open_member(file, index)
    )
    while lines := stream.readlines(_INDEX_BYTES_PER_BATCH):
        yield [
            line for line in lines if line.strip() and not line.startswith(b"!meta ")
        ]


def _parse_location(
    line: bytes, archive_ranges: dict[str, tuple[int, int]]
) -> dict[str, object]:
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        name = entry["filename"].removeprefix("archive/")
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (LookupError, ValueError) as error:
        raise ArchiveError(f"the index line {line!r} cannot be read") from error
    if name not in archive_ranges:
        raise ArchiveError(
            f"the archive {name} is missing or is not stored uncompressed"
        )
    start, size = archive_ranges[name]
    if not 0 <= offset <= offset + length <= size:
        raise ArchiveError(f"the index points outside the archive {name}")
    return {
        "offset": start + offset,
        "length": length,
        "url": entry.get("url"),
        "mime": entry.get("mime"),
    }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for request in (request for batch in batches for request in batch.to_pylist()):
        ranges = request["ranges"]
        start, end = ranges[0][0], max(map(sum, ranges))
        with _open_archive(request["path"]) as file:
            buffer = file.read_at(end - start, start)
            records = [
                unpack_record(buffer[offset - start : offset - start + size])
                for offset, size in ranges
            ]
        columns = [
            [headers.get(header) for headers, _ in records]
            for header in _HEADERS.values()
        ]
        yield pa.record_batch(
            [*columns, [payload for _, payload in records]], _RECORD_SCHEMA
        )
