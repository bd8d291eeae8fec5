"""Write web pages to WARC 1.1 archives with payload deduplication, and read them back.

Each record is a separate gzip member, so it can be fetched by offset and length. I/O goes through
Spark's built-in writer and reader, so archives can be stored on any file system Spark supports,
and task retries do not produce duplicate output.
"""

import base64
import gzip
import hashlib
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    sha1,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.functions import ColumnOrName, as_column
from tillworks.llm.batches import sanitize_text, use_small_batches
from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize_to_parquet
from tillworks.sources.filesystem import literal_pattern, glob_paths, rename

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_LINE_ENDS = re.compile(rb"[\r\n]*")
_GZIP_LEVEL = 4
_READ_BYTES = 1 << 14
_RECORDS_PER_BATCH = 1024

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: ColumnOrName,
    min_revisit_bytes: int = 0,
    records_per_file: int = 20_000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `output_dir`, which must not already exist.

    `captured_at` is the capture time as a timezone-naive UTC timestamp. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the first page by id, then URL, then capture time is
    written as a response, and the others as revisit records that refer to it. Rows that tie on all
    of these produce identical records.

    A null `html` becomes an empty payload, a null or empty `url` becomes about:blank, and a null time
    becomes the Unix epoch. A null id is omitted from its record and sorts last. Payloads are never
    split across records. Empty input produces an empty archive.
    """
    use_small_batches()
    payload = coalesce("html", lit("")).cast("binary")
    timestamp = coalesce(
        as_column(captured_at).cast("timestamp_ntz"),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    capture = struct(
        isnull("page_id").alias("unnamed"),
        col("page_id"),
        sanitize_text("url").alias("url"),
        concat(
            translate(substring(timestamp.cast("string"), 1, 19), " ", "T"), lit("Z")
        ).alias("date"),
    )
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    captures = captures.withColumn("digest", unhex(sha1("payload")))

    digest_groups = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = digest_groups.agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    joined_df = lookup_join(
        captures,
        materialize_to_parquet(originals.drop("copies"), "repeated-payloads"),
        "digest",
    )
    revisited = when(col("original") != col("capture"), col("original"))
    records = joined_df.select(
        arrow_udf(_build_gzip_members, "binary")(
            "capture", revisited, "digest", "payload"
        ).cast("string")
    )

    records.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    for path in glob_paths(
        pages.sparkSession, f"{literal_pattern(output_dir)}/part-*.txt"
    ):
        rename(pages.sparkSession, path, path.removesuffix(".txt") + _SUFFIX)


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit record from the *.warc.gz files in `input_dir`, skipping other types.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload, even for a revisit,
    whose `refers_to` is the page id of the original response. `archive`, `offset` and `length` locate
    the record's gzip member, which holds several records if the file was compressed as a whole.
    `with_payloads` adds a `payload` column, populated for responses. A truncated file or record, or
    a payload digest mismatch, raises an error. Each task holds one file in memory at a time.
    """
    use_small_batches()
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(literal_pattern(input_dir))
    )
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _RECORD_SCHEMA
    )
    files = files.select(substring_index("path", "/", -1), "content")
    return files.mapInArrow(
        partial(_read_files, schema=schema), from_arrow_schema(schema)
    )


def _build_gzip_members(
    captures: pa.Array, revisited: pa.Array, digests: pa.Array, payloads: pa.Array
) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which the text writer restores as its line separator."""
    members = []
    for *metadata, payload in zip(
        captures.to_pylist(), revisited.to_pylist(), digests.to_pylist(), payloads
    ):
        member = gzip.compress(
            _serialize_record(*metadata, payload.as_py()), _GZIP_LEVEL, mtime=0
        )
        # A member ends with its little-endian uncompressed size. At 16 MB and above, an empty member supplies the zero byte.
        members.append(
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
        )
    return pa.array(members, pa.binary())


def _serialize_record(
    capture: dict, original: dict | None, digest: bytes, payload: bytes
) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Page-ID": capture["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(capture: dict, digest: bytes) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest.hex()} {capture['url']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _escape_uri(url: str) -> str:
    """Percent-encode any URL characters that could break a header line."""
    return quote(url, safe=string.punctuation) or "about:blank"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in zip(*batch.columns))
    records = (
        record
        for name, content in files
        for record in _iter_captures(name.as_py(), content.as_buffer())
    )
    while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _iter_captures(archive: str, content: pa.Buffer) -> Iterator[dict]:
    for offset, length, headers, block in _iter_records(archive, memoryview(content)):
        record_type = headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = _split_headers_and_body(block)
        algorithm, _, expected_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        digest = (
            _base32(hashlib.sha1(payload).digest())
            if record_type == "response"
            else expected_digest
        )
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"the payload at offset {offset} of {archive} does not have its digest"
            )
        yield {
            "page_id": _parse_optional_int(headers.get("page-id")),
            "url": headers.get("warc-target-uri"),
            "captured_at": headers.get("warc-date"),
            "record_type": record_type,
            "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
            "payload_bytes": (
                len(payload)
                if record_type == "response"
                else _parse_optional_int(http_headers.get("content-length"))
            ),
            "payload_digest": digest,
            "archive": archive,
            "offset": offset,
            "length": length,
            "payload": payload if record_type == "response" else None,
        }


def _iter_records(
    archive: str, content: memoryview
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield (gzip member offset, compressed member length, headers, content block) for each record."""
    for offset, length, member in _iter_gzip_members(archive, content):
        start = 0
        while start < len(member):
            header_end = member.find(_BLANK_LINE, start)
            headers, _ = _split_headers_and_body(member[start:header_end])
            block_start = header_end + len(_BLANK_LINE)
            block_end = block_start + int(headers.get("content-length", -1))
            if header_end < 0 or not block_start <= block_end <= len(member):
                raise ValueError(
                    f"a record at offset {offset} of {archive} does not have its length"
                )
            yield offset, length, headers, member[block_start:block_end]
            start = _LINE_ENDS.match(member, block_end).end()


def _iter_gzip_members(
    archive: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each gzip member."""
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        end = offset
        while not decompressor.eof:
            if end == len(content):
                raise ValueError(
                    f"{archive} ends in the middle of the record at offset {offset}"
                )
            chunk = content[end : end + _READ_BYTES]
            chunks.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
