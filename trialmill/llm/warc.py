"""Write pages as WARC archives (ISO 28500), and split possibly corrupt archives into records."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from trialmill.sources import files

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER_FIELD = re.compile(rb"\r\n([!-9;-~]+):[ \t]*([^\r]*)")
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class RecordExtent(NamedTuple):
    """The byte range and header fields of a record. `fields` is None for a corrupt range."""

    offset: int
    length: int
    fields: dict[bytes, bytes] | None


def build_response_record(
    url: str | None, html: str | None, date: str, name: str = ""
) -> bytes:
    """Serialize a page as a WARC response record with an ID derived from `name`, URL and content."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _DOUBLE_CRLF
    block += (html or "").encode()
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {target_uri} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    compress: bool = True,
    records_per_file: int = 5_000,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to `folder`, which must not exist.

    Compressed archives have one gzip member per record. Output goes through Spark's text writer,
    so it uses Spark's file names, works on any file system and is safe under task retries. Null
    HTML is written as an empty page and a null URL as `about:blank`. Rows are not deduplicated,
    and other columns are ignored.
    """
    # The writer appends a line separator to every row, so use the record's trailing bytes as it.
    line_sep = b"\0" if compress else _DOUBLE_CRLF

    def encode_page(page: dict) -> bytes:
        record = build_response_record(
            page["url"], page["html"], date, str(page["page_id"])
        )
        if compress:
            record = gzip.compress(record, compresslevel=1, mtime=0)
            # A gzip member ends with the high byte of its uncompressed size, which is 0 below
            # 16 MB. For larger records, append an empty member so the last byte is still 0.
            record += gzip.compress(b"", mtime=0) if record[-1] else b""
        return record.removesuffix(line_sep)

    def encode_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                records = [
                    encode_page(page) for page in batch.slice(start, 256).to_pylist()
                ]
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    columns = "page_id", "url", "html"
    records = (
        pages.select(*columns)
        .toDF(*columns)
        .mapInArrow(encode_batches, "record binary")
    )
    writer = records.select(col("record").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", line_sep.decode()
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` recursively into `file` (relative path) and `content` columns.

    Each file must be smaller than 2 GB.
    """
    files.require(spark, folder, "archive folder")
    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    depth = len(re.findall("[^/]+", files.qualify_path(spark, folder)))
    relative_path = regexp_replace("path", f"^(?:[^/]+/+){{{depth}}}", "")
    return archives.select(relative_path.alias("file"), "content")


def split_records(archive: bytes) -> Iterator[RecordExtent]:
    """Yield extents that cover a compressed or uncompressed archive without gaps or overlaps.

    A record is valid if it is well formed and passes any checksums it declares. After a corrupt
    range, parsing resumes at the next valid record.
    """
    last_end = position = 0
    while match := _RECORD_START.search(archive, position):
        start = match.start()
        read_extent = _read_gzip_member if match[0] == _GZIP_MAGIC else _read_record
        if (extent := read_extent(archive, start)) is None:
            position = start + 1
            continue
        if start > last_end:
            yield RecordExtent(last_end, start - last_end, None)
        yield extent
        last_end = position = start + extent.length
    if last_end < len(archive):
        yield RecordExtent(last_end, len(archive) - last_end, None)


def _read_gzip_member(archive: bytes, start: int) -> RecordExtent | None:
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    end = start
    try:
        while not decompressor.eof and end < len(archive):
            chunks.append(decompressor.decompress(archive[end : end + _INFLATE_BYTES]))
            end = min(end + _INFLATE_BYTES, len(archive))
    except zlib.error:
        return None
    content = b"".join(chunks)
    record = _read_record(content, 0) if content else RecordExtent(0, 0, {})
    if record is None or not decompressor.eof:
        return None
    return RecordExtent(
        start, end - len(decompressor.unused_data) - start, record.fields
    )


def _read_record(data: bytes, start: int) -> RecordExtent | None:
    header_end = data.find(_DOUBLE_CRLF, start, start + _MAX_HEADER_BYTES)
    if header_end < 0 or not data.startswith(b"WARC/", start):
        return None
    fields = {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD.findall(data, start, header_end)
    }
    if not re.fullmatch(rb"[0-9]{1,18}", length := fields.get(b"content-length", b"")):
        return None
    block_start = header_end + len(_DOUBLE_CRLF)
    block_end = block_start + int(length)
    block = memoryview(data)[block_start:block_end]
    digest = fields.get(b"warc-block-digest", b"")
    if data.startswith(_DOUBLE_CRLF, block_end) and _matches_digest(block, digest):
        return RecordExtent(start, block_end + len(_DOUBLE_CRLF) - start, fields)
    return None


def _matches_digest(block: memoryview, declared_digest: bytes) -> bool:
    """Check a block against its declared digest. A missing or unsupported digest passes."""
    algorithm, _, value = declared_digest.lower().partition(b":")
    if algorithm not in (b"md5", b"sha1", b"sha256", b"sha512"):
        return True
    digest = hashlib.new(algorithm.decode(), block).digest()
    encoded_digests = (
        base64.b32encode(digest).lower().rstrip(b"="),
        digest.hex().encode(),
    )
    return value.rstrip(b"=") in encoded_digests
