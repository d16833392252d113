"""Write pages to ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from tallyworks.functions.columns import holds
from tallyworks.llm.warc.records import PAGE_ID_HEADER, pack_record, payload_digest
from tallyworks.llm.workers import create_file, ship_library
from tallyworks.operators.lookup import join_dimension
from tallyworks.sources import files
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.workspace import stage

# A package's index is sorted in memory, so a task starts a new package after this many records.
RECORDS_PER_PACKAGE = 100_000

_WARC_NAME = "data.warc.gz"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADERS = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/:?#]*)(:\d+)?/?([^#]*)")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write a WARC record per row of `page_id`, `url` and `html`; return each package's `path` and `records`.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest ID gets a response record and the rest
    get revisit records. Rows tied for the smallest ID are all responses. Null IDs sort first, a null URL
    is replaced by a URN built from the ID, other columns are ignored, and empty input writes no package.

    The returned table is saved as `<folder>/manifest`, and only the packages it lists are valid. Each task
    attempt writes to a unique path, so a lost executor or an earlier run cannot duplicate records.
    """
    spark = pages.sparkSession
    ship_library(spark)
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )

    by_digest = payloads_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_counts = by_digest.agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    originals = stage(digest_counts.filter(col("pages") > 1).drop("pages"))

    joined_df = join_dimension(payloads_df, originals, ["digest"], spread_by="page_id")
    is_revisit = holds(
        col("original").isNotNull()
        & ~col("page_id").eqNullSafe(col("original.page_id"))
    )
    write_partition = partial(
        _write_packages,
        folder=f"{files.qualify_path(spark, folder)}/packages",
        captured_at=(captured_at or datetime.now()).astimezone(timezone.utc),
        records_per_package=records_per_package,
    )
    records_df = joined_df.withColumn("original", when(is_revisit, col("original")))
    return OutputFolder(spark, folder).write_table(
        "manifest",
        records_df.mapInArrow(write_partition, "path string, records bigint"),
    )


def _write_packages(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured_at: datetime,
    records_per_package: int,
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        index = []
        package_pages = (
            page
            for _, page in zip(range(records_per_package), chain([first_page], pages))
        )
        with create_file(path) as stream, zipfile.ZipFile(stream, "w") as package:
            resources = [
                _add_member(
                    package,
                    f"archive/{_WARC_NAME}",
                    _generate_records(package_pages, captured_at, index),
                )
            ]
            resources.append(
                _add_member(package, "indexes/index.cdxj", [b"".join(sorted(index))])
            )
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(metadata))
        yield pa.record_batch({"path": [path], "records": [len(index)]})


def _add_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Write a ZIP member, uncompressed to allow range reads, and return its resource descriptor."""
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _generate_records(
    pages: Iterable[dict], captured_at: datetime, index: list[bytes]
) -> Iterator[bytes]:
    """Yield a WARC record for each page and append its CDXJ line to `index`."""
    offset = 0
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    for page in pages:
        record = _build_record(page, date)
        url = _target(page)
        entry = {
            "url": url,
            "mime": "warc/revisit" if page["original"] else "text/html",
            "status": 200,
            "digest": f"sha1:{page['digest']}",
            "offset": offset,
            "length": len(record),
            "filename": _WARC_NAME,
        }
        index.append(f"{_to_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode())
        offset += len(record)
        yield record


def _build_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return pack_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target(original),
        "WARC-Refers-To-Date": date,
    }
    return pack_record(headers | revisit_headers, http_head)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target(page: dict) -> str:
    return _UNSAFE_IN_HEADERS.sub(
        lambda match: quote(match[0]), page["url"] or f"urn:page:{page['page_id']}"
    )


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT key (reversed host) that replay tools use for index lookups."""
    match = _URL_PARTS.match(url.lower())
    if not match:
        return url.lower()
    host, port, path_and_query = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"
