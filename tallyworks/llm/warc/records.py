"""Serialize and parse WARC 1.1 records, each compressed separately to allow random access by byte range."""

import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    conv,
    lit,
    lpad,
    regexp_extract_all,
    sha1,
    transform,
    translate,
)

from tallyworks.functions.columns import ColumnOrName
from tallyworks.llm.warc.zip_directory import ArchiveError

# Custom WARC header that links a record to its row in the pages table.
PAGE_ID_HEADER = "Page-ID"
COMPRESSION_LEVEL = 3

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def payload_digest(payload: ColumnOrName) -> Column:
    """Compute the payload's SHA-1 digest in uppercase Base32, as it appears after `sha1:` in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
    return (
        compressor.compress(head.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def unpack_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzipped or uncompressed record into its headers, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the body as stored; for any other record, it is the content block.
    """
    try:
        record = (
            zlib.decompress(data, _GZIP_FORMAT)
            if data.startswith(_GZIP_MAGIC)
            else data
        )
    except zlib.error as error:
        raise ArchiveError(f"a record cannot be decompressed: {error}") from error
    head, _, rest = record.partition(_BLANK_LINE)
    version, *lines = (
        head.decode("utf-8", "replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(rest)
    ):
        raise ArchiveError("the index does not point to a complete WARC record")
    block = rest[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block
