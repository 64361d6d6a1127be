"""Write pages to WARC 1.1 archives with payload deduplication, and read archives back.

Each record is a separate gzip member, so a reader can seek directly to an indexed offset.
Spark handles file I/O, so any file system it supports works and its commit protocol applies.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    timestamp_add,
    translate,
    unhex,
    unix_seconds,
    url_decode,
    when,
)

from loadgate.functions.text import column
from loadgate.llm.tasks import arrow_schema, sliced_udf
from loadgate.operators.joins import lookup
from loadgate.sources.location import Location
from loadgate.sources.scratch import snapshot
from loadgate.sources.workers import ship_library

_RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, url string, "
    "captured_at string, page_id long, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_READ_BYTES = 1 << 14
_BATCH_BYTES = 2 << 20
_RECORD_BATCH_SIZE = 1024
_MAX_CONCURRENT_RENAMES = 32
_ARCHIVE_GLOB = "*.warc.gz"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(capture: dict) -> str:
    """Return the URL, percent-encoding characters that would break its header line."""
    url = capture["url"] or "about:blank"
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def _record_id(capture: dict, digest: str) -> str:
    name = f"{_target_uri(capture)} {capture['date']} {capture['id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_record(payload: bytes, capture: dict, original: dict | None) -> bytes:
    """Serialize a response record, or a revisit of ``original`` with headers but no payload."""
    digest = _digest(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b%b" % (
        len(payload),
        _BLANK_LINE,
        b"" if original else payload,
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["id"],
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _gzip_records_for_text_writer(*columns: pa.Array) -> list[bytes]:
    """Gzip records, dropping the final zero byte that Spark's text writer restores as ``lineSep``.

    A gzip member under 16 MiB uncompressed always ends in a zero byte. If a larger one does not,
    an empty member is appended first.
    """
    records = map(_format_record, *(values.to_pylist() for values in columns))
    members = (gzip.compress(record, 4, mtime=0) for record in records)
    return [
        (member + _EMPTY_MEMBER if member[-1] else member)[:-1] for member in members
    ]


def _rename_to_warc(output_dir: Location) -> None:
    """Rename part files to ``.warc.gz``, concurrently because remote storage has high latency."""

    def rename(name: str) -> None:
        (output_dir / name).rename_to(
            output_dir / f"{name.removesuffix('.txt')}.warc.gz"
        )

    part_files = [
        name for name in output_dir.names() if re.fullmatch(r"part-.*\.txt", name)
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for names in batched(part_files, _MAX_CONCURRENT_RENAMES):
            list(pool.map(rename, names))


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    records_per_file: int = 2000,
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new directory, encoding text as UTF-8.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes
    a response and the others become revisits of it. Rows sharing that id are also responses, as are
    all duplicates if none has an id. Ids are stored in ``Page-ID`` and ``Refers-To-Page-ID``.

    A null payload is written as empty, a null or empty URL as ``about:blank``, and a missing
    timestamp as the Unix epoch. Timestamps are truncated to seconds. Empty input produces a
    directory with no records.
    """
    spark = pages.sparkSession
    epoch_seconds = unix_seconds(column(time_column)) if time_column else lit(None)
    utc_timestamp = timestamp_add(
        "second",
        coalesce(epoch_seconds, lit(0)),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    capture = struct(
        column(id_column).cast("long").alias("id"),
        column(url_column).cast("string").alias("url"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
    )
    payload = coalesce(column(payload_column).cast("binary"), lit(b""))
    captures = pages.select(
        capture.alias("capture"), payload.alias("payload")
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .where("copies > 1 AND original.id IS NOT NULL")
    )
    refers_to = when(~col("capture.id").eqNullSafe(col("original.id")), col("original"))
    gzip_udf = sliced_udf(spark, _gzip_records_for_text_writer, "binary")
    lookup(captures, snapshot(originals), ["content"], "left").select(
        gzip_udf("payload", "capture", refers_to).cast("string")
    ).write.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    _rename_to_warc(Location(spark, path))


def _iter_gzip_members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed data of each gzip member."""
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        end = offset
        while not decompressor.eof:
            if end == len(content):
                raise ValueError("it ends within a record")
            chunks.append(decompressor.decompress(content[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(content)) - len(decompressor.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]+", text) else None


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block from arbitrarily chunked, decompressed bytes."""
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is not None:
                if len(buffer) < content_length + len(_BLANK_LINE):
                    break
                yield fields, bytes(buffer[:content_length])
                del buffer[:content_length]
                fields = None
            while buffer.startswith(b"\r\n"):
                del buffer[:2]
            if (header_end := buffer.find(_BLANK_LINE)) < 0:
                break
            fields = _parse_header_fields(buffer[:header_end])
            if (
                not buffer.startswith(b"WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError("a record lacks its version or its length")
            content_length = int(fields["content-length"])
            del buffer[: header_end + len(_BLANK_LINE)]
    if buffer or fields is not None:
        raise ValueError("it ends within a record")


def _parse_records(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Yield response and revisit records as tuples of the columns from ``record_type`` onwards."""
    for fields, block in _split_records(chunks):
        http_header, payload = b"", block
        if block.startswith(b"HTTP/"):
            http_header, _, payload = block.partition(_BLANK_LINE)
        if fields["warc-type"] == "response":
            content = len(payload), _digest(payload), payload
        elif fields["warc-type"] == "revisit":
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            content = (
                _parse_int(_parse_header_fields(http_header).get("content-length")),
                digest,
                None,
            )
        else:
            continue
        field_names = ("warc-type", "warc-record-id", "warc-target-uri", "warc-date")
        page_ids = (
            _parse_int(fields.get(name)) for name in ("page-id", "refers-to-page-id")
        )
        yield *map(fields.get, field_names), *page_ids, *content


def _parse_files(
    chunks: DataFrame, parse: Callable[[Iterator], Iterator[tuple]]
) -> DataFrame:
    """Parse each file's ``bytes`` into records with ``parse``; a file's rows must be contiguous."""
    ship_library(chunks.sparkSession)
    schema = arrow_schema(_RECORD_SCHEMA)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["bytes"])
        )
        for file, file_rows in groupby(rows, itemgetter(0)):
            try:
                for record in parse(
                    memoryview(data.as_buffer()) for _, data in file_rows
                ):
                    yield file, *record
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(f"{file} is damaged: {error}") from error

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in iter_records(batches):
            buffer.append(record)
            buffered_bytes += len(record[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or len(buffer) == _RECORD_BATCH_SIZE:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    parsed = chunks.mapInArrow(parse_partition, _RECORD_SCHEMA)
    return parsed.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into one row per response or revisit record.

    ``file``, ``offset`` and ``length`` locate the record. ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) describe the full payload; they are computed for a response and read from the
    headers for a revisit. A revisit's ``payload`` is null and its ``refers_to`` is the ``page_id``
    of the original response. Missing fields are null. For a non-HTTP response, such as a crawler's
    DNS lookup, the whole block is the payload. A corrupt file raises an error naming the file.

    Each compressed file is loaded into memory and must be under 2 GB; ``stream_warc`` has no limit.
    """

    def parse_with_offsets(contents: Iterator[memoryview]) -> Iterator[tuple]:
        for content in contents:
            for offset, length, data in _iter_gzip_members(content):
                yield from (
                    (offset, length, *record) for record in _parse_records([data])
                )

    files = spark.read.load(path, "binaryFile", pathGlobFilter=_ARCHIVE_GLOB)
    return _parse_files(
        files.select("path", "content").toDF("file", "bytes"), parse_with_offsets
    )


def stream_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read archives like ``read_warc``, supporting any file size and whole-file gzip compression.

    Spark decompresses each file as a stream, which does not expose record positions, so
    ``offset`` and ``length`` are null.
    """

    def parse_without_offsets(segments: Iterator[memoryview]) -> Iterator[tuple]:
        chunks = (bytes(segment) + _BLANK_LINE for segment in segments)
        return ((None, None, *record) for record in _parse_records(chunks))

    segments = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter=_ARCHIVE_GLOB
    )
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    file_segments = segments.select(
        file_path.alias("file"), col("value").cast("binary").alias("bytes")
    )
    return _parse_files(file_segments, parse_without_offsets)
