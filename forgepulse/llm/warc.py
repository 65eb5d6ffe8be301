"""Read and write WARC archives of web pages, with support for segmented records and revisits.

A record that exceeds the segment size is split into continuation records, which may be in other files.
Reading shuffles only these segments: they are grouped by origin id, sorted and validated against
the declared total length. File I/O uses Spark's own readers and committer, so any Hadoop file
system works and task retries do not produce duplicate output.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    first,
    isnotnull,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from forgepulse.llm import warc_format
from forgepulse.llm.batches import rows_to_batches, map_batches, iter_rows
from forgepulse.llm.tables import checkpoint_step
from forgepulse.operators.joins import lookup_join
from forgepulse.sources import files

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_MAX_SEGMENT_BYTES = 8 << 20

_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_HEADER_COLUMN_TYPES = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.string(),
    "url": pa.string(),
    "captured_at": pa.string(),
    "refers_to_record": pa.string(),
    "file": pa.string(),
}
_HEADER_FIELDS = (
    "warc-record-id",
    "warc-type",
    "page-id",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)
_RECORD_SCHEMA = pa.schema(
    _HEADER_COLUMN_TYPES
    | {
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "file": pa.string(),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size limits. Readers load whole files: up to ``segment_bytes * records_per_file`` bytes of blocks."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 16_384

    def __post_init__(self) -> None:
        if (
            not 0 < self.segment_bytes <= _MAX_SEGMENT_BYTES
            or min(self.chunk_bytes, self.records_per_file) < 1
        ):
            raise ValueError(
                f"sizes must be positive, and segment_bytes at most {_MAX_SEGMENT_BYTES}"
            )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a record for each row (page_id, url, html) to ``.warc.gz`` files in a new directory.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest ``page_id``
    is written as a response and the rest as revisits, including duplicate rows. Null ids rank lowest.
    A null html becomes an empty payload and a null url becomes ``about:blank``. Other columns are ignored.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = map_batches(
        _deduplicate_payloads(pages, min_revisit_bytes),
        partial(_gzip_members, date, layout),
        _MEMBER_SCHEMA,
    )
    # A gzip member under 16 MiB uncompressed ends in a zero byte, which the writer adds back as its line separator.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in files.names(pages.sparkSession, output_dir):
        fs, source_path = files.get_fs_and_path(
            pages.sparkSession, f"{output_dir}/{name}"
        )
        _, target_path = files.get_fs_and_path(
            pages.sparkSession, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {name} in {output_dir}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` as one row per record, reassembling segments.

    ``payload`` is the body without chunked framing for HTTP messages, null for revisits, and the
    content block for any other record. ``payload_digest`` is its SHA-1 in base32. Repeated segments
    are deduplicated.

    An invalid record has a null payload and an ``error``: missing_segments, length_mismatch, bad_chunking
    or digest_mismatch. A corrupt file yields the records read so far, plus an error row with
    truncated_file, damaged_gzip or malformed_record.
    """
    contents = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented = map_batches(
        contents,
        lambda batches: rows_to_batches(
            _read_unsegmented_records(batches), _RECORD_SCHEMA, "payload"
        ),
        _RECORD_SCHEMA,
    )
    segments = map_batches(
        contents,
        lambda batches: rows_to_batches(
            _read_segments(batches), _SEGMENT_SCHEMA, "block"
        ),
        _SEGMENT_SCHEMA,
    )
    return unsegmented.union(_reassemble_segments(segments)).withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": col("captured_at").try_cast("timestamp"),
        }
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload_bytes", "payload_digest")
) -> DataFrame:
    """Fill ``columns`` of each revisit from the response it references, and add that page's id as ``refers_to``.

    These columns are null if the response is not in ``records``.
    """
    original = F.min(struct("page_id", *columns)).alias("original")
    responses = records.filter(col("record_type") == "response").groupBy(
        col("record_id").alias("refers_to_record")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(
        records.filter(is_revisit), responses.agg(original), "refers_to_record", "left"
    )
    resolved_columns = {name: col("original")[name] for name in columns} | {
        "refers_to": col("original.page_id")
    }
    resolved_revisits = revisits.withColumns(resolved_columns).drop("original")
    return records.filter(~is_revisit).unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one response per distinct payload, plus duplicates numbered by ``copy``. Revisits have a null payload.

    Only the response aggregation shuffles payloads, and partial aggregation first deduplicates them in each task.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page_payloads = pages.select(
        struct("page_id", "url").alias("page"), payload.alias("payload")
    )
    page_payloads = page_payloads.withColumn("key", sha2("payload", 256))
    responses = page_payloads.groupBy("key").agg(
        F.max("page").alias("page"), first("payload").alias("payload")
    )
    small_payload = when(length("payload") < min_revisit_bytes, col("payload"))
    copies = checkpoint_step(
        page_payloads.withColumns(
            {
                "sha1": F.sha1("payload"),
                "payload": small_payload,
                "copy": monotonically_increasing_id() + 1,
            }
        )
    )
    duplicates = copies.join(
        copies.groupBy("key").agg(max_by("copy", "page").alias("copy")),
        "copy",
        "left_anti",
    )
    records = duplicates.unionByName(
        responses.withColumns({"sha1": F.sha1("payload"), "copy": lit(0)})
    )
    return records.select("key", "copy", "page.page_id", "page.url", "sha1", "payload")


def _gzip_members(
    date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_page(
        key: str,
        copy_id: int,
        page_id: int | None,
        url: str | None,
        sha1: str,
        payload: bytes | None,
    ):
        response_id = warc_format.record_id(date, key)
        is_revisit = payload is None
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": (
                warc_format.record_id(date, key, page_id, url, copy_id)
                if copy_id
                else response_id
            ),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
            "WARC-Payload-Digest": "sha1:"
            + base64.b32encode(bytes.fromhex(sha1)).decode(),
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": response_id if is_revisit else None,
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        block = (
            _HTTP_HEAD
            if is_revisit
            else _HTTP_HEAD + warc_format.encode_chunked(payload, layout.chunk_bytes)
        )
        for record in warc_format.segments(fields, block, layout.segment_bytes):
            member = gzip.compress(record, compresslevel=1, mtime=0)
            if member[-1]:
                raise ValueError(f"the header of page {page_id} is too long")
            yield (member[:-1],)

    return rows_to_batches(
        (member for row in iter_rows(batches) for member in encode_page(*row)),
        _MEMBER_SCHEMA,
        "member",
    )


def _read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path, content in iter_rows(batches, at_once=1):
        try:
            for fields, block in warc_format.parse_records(content):
                if "warc-segment-number" not in fields:
                    yield _decode_record(fields, path, block)
        except warc_format.FormatError as exc:
            yield _decode_record({}, path, b"", str(exc))


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path, content in iter_rows(batches, at_once=1):
        try:
            for fields, block in warc_format.parse_records(content):
                if "warc-segment-number" in fields:
                    yield fields, path, block
        except warc_format.FormatError:
            continue  # _read_unsegmented_records reports the error for this file.


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    fields = col("fields")
    segment_number = fields["warc-segment-number"].try_cast("int")
    origin_id = coalesce(
        fields["warc-segment-origin-id"], fields["warc-record-id"], "file"
    )
    segment = struct(
        segment_number.alias("number"), col("block").cast("string").alias("block")
    )
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        min_by(struct("fields", "file"), coalesce(segment_number, lit(2))).alias(
            "first"
        ),
        F.max(fields["warc-segment-total-length"].try_cast("long")).alias("total"),
        sort_array(collect_set(segment)).alias("parts"),
    )
    is_complete = (col("parts.number") == sequence(lit(1), size("parts"))) & isnotnull(
        "total"
    )
    reassembled = grouped.withColumn(
        "block", array_join("parts.block", "").cast("binary")
    )
    error = when(~is_complete, "missing_segments").when(
        length("block") != col("total"), "length_mismatch"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                _decode_record(dict(header), *rest)
                for header, *rest in iter_rows(batches)
            ),
            _RECORD_SCHEMA,
            "payload",
        )

    return map_batches(
        reassembled.select("first.*", "block", error.alias("error")),
        decode_batches,
        _RECORD_SCHEMA,
    )


def _decode_record(
    fields: dict[str, str], path: str, block: bytes, error: str | None = None
) -> tuple:
    header = (*map(fields.get, _HEADER_FIELDS), path)
    if error or fields.get("warc-type") == "revisit":
        return *header, None, None, None, error
    try:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
    except warc_format.FormatError as exc:
        return *header, None, None, None, str(exc)
    digest = warc_format.payload_digest(payload)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    if (
        algorithm.lower() == "sha1"
        and len(expected_digest) == len(digest)
        and expected_digest.upper() != digest
    ):
        return *header, None, None, None, "digest_mismatch"
    return *header, payload, len(payload), digest, None
