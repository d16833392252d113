import base64
import gzip
import hashlib
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallyworks.llm.jobs import archived_pages
from tallyworks.llm.tables import PAGES
from tallyworks.llm.warc.reader import (
    list_packages,
    locate_records,
    read_records,
    resolve_revisits,
)
from tallyworks.llm.warc.records import unpack_record
from tallyworks.llm.warc.writer import write_archives
from tallyworks.llm.warc.zip_directory import ArchiveError, open_member, read_directory
from tallyworks.llm.workers import mounted_path
from tests.helpers import assert_same_rows, make_dataframe, values
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

# Synthetic pages and URLs that mimic WARC and ZIP structures.
EDGE_CASE_PAGES = [
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    "PK\x05\x06" + "\0" * 18,
]
EDGE_CASE_URLS = [
    None,
    "",
    "http://a.example/x y\r\nWARC-Type: revisit",
    "https://www.bücher.example:8080/ü?q=1#top",
]


def make_third_party_record(
    record_type: str, record_id: int, body: bytes, extra_headers: str = ""
) -> bytes:
    block = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n" + body
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n{extra_headers}"
    header += f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def write_third_party_package(
    path: Path, archives: dict[str, list[bytes]], compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a package as a third-party tool might, with string-typed numbers and a double-compressed index."""
    lines = ['!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(path, "w") as package:
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records), compression)
            for i, record in enumerate(records):
                byte_range = {
                    "offset": str(sum(map(len, records[:i]))),
                    "length": str(len(record)),
                }
                lines.append(
                    f"key 2020 {json.dumps({'url': f'{name}/{i}', 'filename': name, **byte_range})}\n"
                )
        index = b"".join(gzip.compress(line.encode()) for line in lines)
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_as_response_or_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_PAGES,
        generate_text(1, 400_000),
        *EDGE_CASE_TEXTS,
        *["<p>common</p>"] * 60,
    ]
    pages = [
        {"page_id": page_id, "url": EDGE_CASE_URLS[page_id % 4], "html": html}
        for page_id, html in enumerate(htmls)
    ]
    make_dataframe(spark, PAGES, pages[::-1]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_id = (
            payloads.index(payload) if len(payload) >= min_revisit_bytes else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("response", None) if first_id == page_id else ("revisit", first_id)),
            )
        )
    assert_same_rows(
        archived_pages(
            spark, str(tmp_path), min_revisit_bytes=min_revisit_bytes
        ).collect(),
        expected,
    )


def test_packages_are_valid_zip_files_and_rerun_adds_no_duplicates(spark, tmp_path):
    rows = [
        {"page_id": page_id, "html": html}
        for page_id, html in [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (3, "b")]
    ]
    pages_df = with_conflicting_columns(make_dataframe(spark, PAGES, rows)).coalesce(1)
    write_archives(pages_df, str(tmp_path))
    manifest_df = write_archives(pages_df, str(tmp_path), records_per_package=2)
    assert values(manifest_df, "records") == [1, 2, 2]
    for path, records in manifest_df.collect():
        with zipfile.ZipFile(mounted_path(path)) as package:
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == records
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    records = resolve_revisits(
        read_records(locate_records(manifest_df.union(manifest_df))), "payload"
    )
    assert values(records, "page_id", "record_type", "payload") == [
        (None, "response", b"b"),
        *[(1, "response", b"a")] * 2,
        (2, "revisit", b"a"),
        (3, "revisit", b"b"),
    ]


@pytest.mark.parametrize("zip64_from", [10, 2**31])
def test_read_directory_ignores_eocd_signature_in_comment(
    tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "empty": b"",
        "stored/ü": b"plain " * 50,
        "deflated": generate_text(1, 600_000).encode(),
        "tiny": b"x",
    }
    with zipfile.ZipFile(tmp_path / "own.zip", "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    data = (tmp_path / "own.zip").read_bytes()
    file = pa.BufferReader(data)
    assert (b"PK\x06\x06" in data) == (zip64_from == 10)
    assert {
        name: open_member(file, member).read()
        for name, member in read_directory(file).items()
    } == contents


def test_reads_third_party_packages_by_byte_range(spark, tmp_path):
    revisits = [
        make_third_party_record(
            "revisit", 3 + n, b"", f"WARC-Refers-To: <urn:test:{n}>\r\n"
        )
        for n in (1, 99)
    ]
    # The first record is deliberately corrupt. It is never read as long as the URL filter excludes it.
    responses = [
        b"damaged",
        gzip.compress(make_third_party_record("response", 1, b"\xff\x00")),
    ]
    write_third_party_package(
        tmp_path / "crawl.wacz", {"a.warc.gz": responses, "b.warc": revisits}
    )
    locations_df = locate_records(list_packages(spark, str(tmp_path)))
    records_df = resolve_revisits(
        read_records(locations_df.filter("url != 'a.warc.gz/0'")), "payload"
    )
    assert values(records_df, "record_id", "payload") == [
        ("<urn:test:102>", None),
        ("<urn:test:1>", b"\xff\x00"),
        ("<urn:test:4>", b"\xff\x00"),
    ]
    with pytest.raises(PythonException, match="crawl.wacz: the index does not point"):
        read_records(locations_df).collect()


def test_deflated_archive_raises_error_with_archive_name(spark, tmp_path):
    archives = {"a.warc": [make_third_party_record("response", 1, b"")]}
    write_third_party_package(tmp_path / "packed.zip", archives, zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="packed.zip: the archive a.warc"):
        locate_records(list_packages(spark, str(tmp_path))).collect()


def test_truncated_files_and_records_raise_archive_error(tmp_path):
    record = make_third_party_record("response", 1, b"some body")
    write_third_party_package(tmp_path / "whole.wacz", {"a.warc": [record]})
    for data in (b"", (tmp_path / "whole.wacz").read_bytes()[:-5]):
        with pytest.raises(ArchiveError):
            read_directory(pa.BufferReader(data))
    for data in (record[:-8], gzip.compress(record)[:-8]):
        with pytest.raises(ArchiveError):
            unpack_record(data)
