"""Read and write WARC archives of web pages, including segmented records.

A crawler may split a large record into a first segment and ``continuation`` records, which can span
files. The reader groups segments by origin id, sorts them by segment number and validates the total
length before decoding the HTTP framing, because a segment boundary can fall inside a chunk.
Unsegmented records are never shuffled. Tasks access storage through PyArrow filesystems.
"""

from __future__ import annotations

import gzip
import io
import itertools
import uuid
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closequarters.llm.arrays import BLOCK_BYTES, blocks
from closequarters.llm.rows import sanitize_text
from closequarters.llm.sieve import bloom_filter_join
from closequarters.llm.warc_format import (
    FramingError,
    chunked,
    is_digest_mismatch,
    extract_http_body,
    read_records,
    serialise_record,
    parse_int64,
    decode_transfer_codings,
)
from closequarters.operators.skew import lookup_join
from closequarters.sources.folders import Folder, literal_path
from closequarters.sources.scratch import stage
from closequarters.sources.task_files import resolve_filesystem

RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("file", "record_type", "record_id", "url", "date"), pa.string()
        ),
        **dict.fromkeys(("page_id", "refers_to"), pa.int64()),
        **dict.fromkeys(("digest", "problem"), pa.string()),
        "payload": pa.binary(),
    }
)

_SEGMENT_FIELDS = {"is_http": pa.bool_(), "number": pa.int64(), "total": pa.int64()}
_SEGMENT_SCHEMA = pa.schema([*RECORD_SCHEMA, *_SEGMENT_FIELDS.items()])
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for serialising pages as WARC records."""

    min_revisit_bytes: int = 100
    """Duplicate payloads below this size are stored in full instead of as revisit records."""
    segment_bytes: int = 32 << 10
    """Blocks above this size are split into segments to bound the record size for readers."""
    chunk_bytes: int = 8 << 10
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the files written.

    Pages are deduplicated by payload: rows with the smallest id (nulls last) become responses and
    the rest become revisits. Null HTML is written as an empty payload, and a null id or URL omits
    that header field. Duplicate rows produce separate records, other columns are ignored, and
    empty input writes no files. Each record is one gzip member. Files become visible only once
    complete, and a retried task overwrites its own output.
    """
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("text"),
    ).withColumn("digest", sha2("text", 256))
    canonical_page = F.min(struct(isnull("page_id"), "page_id", "url")).alias("first")
    duplicates = (
        hashed_pages.where(octet_length("text") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(canonical_page, count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
    )
    prefix = f"{Folder(pages.sparkSession, folder).path}/pages-{uuid.uuid4().hex[:12]}"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = bloom_filter_join(
        hashed_pages, stage(duplicates, "repeated-payloads"), "digest"
    ).mapInArrow(
        partial(_write_file, prefix, date, layout), "file string, n_pages long"
    )
    return stage(manifest, "archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into one ``RECORD_SCHEMA`` row per logical record.

    Corrupt data never fails the job. A record with a missing segment, a length mismatch, malformed
    chunks or a digest mismatch has ``problem`` set and a null ``payload``. A file that cannot be
    read to the end adds one such row. Revisits have a null payload; see ``resolve_revisits``.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(literal_path(folder)).select("path")
    unsegmented = files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(RECORD_SCHEMA)
    )
    return unsegmented.union(
        reassemble(files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA)))
    )


def reassemble(segments: DataFrame) -> DataFrame:
    """Deduplicate and concatenate the segments of each ``record_id``."""
    metadata_columns = [
        name
        for name in _SEGMENT_SCHEMA.names
        if name not in ("record_id", "payload", "total")
    ]
    grouped = segments.groupBy("record_id").agg(
        min_by(struct(*metadata_columns), struct("number", "file")).alias("head"),
        sort_array(collect_set(struct("number", "payload"))).alias("parts"),
        F.max("total").alias("total"),
    )
    in_sequence = transform(
        "parts", lambda part, index: part["number"].eqNullSafe(index + 1)
    )
    actual_length = aggregate(
        "parts.payload", lit(0).cast("long"), lambda acc, x: acc + length(x)
    )
    error_message = when(
        array_contains(in_sequence, False) | isnull("total"),
        "a segment is missing or ambiguous",
    ).when(
        actual_length != col("total"),
        "the segments do not add up to their total length",
    )
    validated = grouped.select(
        "record_id",
        col("head").withField("problem", error_message).alias("head"),
        col("parts.payload").alias("parts"),
    )
    return validated.select("record_id", "head.*", "parts").mapInArrow(
        _reassemble_segments, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from a valid response with the same ``digest``.

    Unmatched revisits get nulls. ``records`` is scanned several times, so select only the required
    columns and stage it first.
    """
    is_revisit = col("record_type") == "revisit"
    revisit_digests = records.where(is_revisit).select("digest").distinct()
    valid_responses = records.where("record_type = 'response' AND problem IS NULL")
    originals = (
        lookup_join(valid_responses, revisit_digests, ["digest"], "left_semi")
        .groupBy("digest")
        .agg(F.min(struct(*columns)).alias("original"))
    )
    joined = lookup_join(records, stage(originals, "originals"), ["digest"])
    resolved_columns = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in columns
    }
    return joined.withColumns(resolved_columns).select(*records.columns)


def _write_file(prefix, date, layout, batches):
    pages = (page for block in blocks(batches) for page in block.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    path = f"{prefix}-{task.partitionId():06d}.warc.gz"
    file_system, fs_path = resolve_filesystem(path)
    parent, _, filename = fs_path.rpartition("/")
    temp_path = f"{parent}/.{filename}.{task.taskAttemptId()}"
    file_system.create_dir(parent)
    record_ids = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{n}').urn}>"
        for n in itertools.count()
    )
    n_pages = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        for n_pages, page in enumerate(itertools.chain([first_page], pages), start=1):
            for record in _page_to_records(page, date, layout, record_ids):
                out.write(gzip.compress(record, layout.gzip_level, mtime=0))
    file_system.move(temp_path, fs_path)
    yield pa.record_batch({"file": [path], "n_pages": [n_pages]})


def _page_to_records(page, date, layout, record_ids):
    common_fields = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": next(record_ids),
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["first_id"] not in (None, page["page_id"]):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To-Target-URI": page["first_url"],
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["first_id"],
        }
        yield serialise_record(fields | revisit_fields, _HTTP_RESPONSE_HEADER)
        return
    block = _HTTP_RESPONSE_HEADER + chunked(page["text"].encode(), layout.chunk_bytes)
    segment_size = layout.segment_bytes
    offsets = range(segment_size, len(block), segment_size)
    yield serialise_record(
        fields | {"WARC-Segment-Number": 1 if offsets else None}, block[:segment_size]
    )
    for segment_number, offset in enumerate(offsets, start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": next(record_ids),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if offset == offsets[-1] else None,
        }
        yield serialise_record(
            continuation_fields, block[offset : offset + segment_size]
        )


def _read_physical_records(batches):
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = resolve_filesystem(path)
        with file_system.open_input_stream(fs_path, compression=None) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            stream = gzip.open(stream) if path.endswith(".gz") else stream
            try:
                for fields, block in read_records(stream):
                    yield _parse_record(path, fields, block)
            except (FramingError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                yield {"file": path, "problem": f"unreadable from here on: {exc}"}


def _parse_record(path, fields, block):
    return {
        "file": path,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-segment-origin-id")
        or fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": parse_int64(fields.get("warc-page-id")),
        "refers_to": parse_int64(fields.get("warc-refers-to-page-id")),
        "digest": fields.get("warc-payload-digest"),
        "problem": None,
        "payload": block,
        "is_http": fields.get("content-type", "").startswith("application/http"),
        "number": parse_int64(fields.get("warc-segment-number")),
        "total": parse_int64(fields.get("warc-segment-total-length")),
    }


def _is_segment(record):
    return record.get("number") is not None and record["record_id"] is not None


def _read_unsegmented_records(batches):
    records = itertools.filterfalse(_is_segment, _read_physical_records(batches))
    return _to_record_batches(map(_decode_record, records), RECORD_SCHEMA)


def _read_segments(batches):
    return _to_record_batches(
        filter(_is_segment, _read_physical_records(batches)), _SEGMENT_SCHEMA
    )


def _reassemble_segments(batches):
    records = (record for batch in batches for record in batch.to_pylist())
    reassembled = (
        record | {"payload": b"".join(record.pop("parts"))} for record in records
    )
    return _to_record_batches(map(_decode_record, reassembled), RECORD_SCHEMA)


def _decode_record(record):
    """Decode the payload from the record's block and verify it against the digest."""
    if record["problem"] or record["record_type"] == "revisit":
        return record | {"payload": None}
    try:
        block = record["payload"]
        body, codings = extract_http_body(block) if record["is_http"] else (block, [])
        payload = decode_transfer_codings(body, codings)
    except FramingError as exc:
        return record | {"payload": None, "problem": str(exc)}
    # Some crawlers compute the digest over the raw body, including its transfer encoding.
    if is_digest_mismatch(record["digest"], payload) and is_digest_mismatch(
        record["digest"], body
    ):
        return record | {
            "payload": None,
            "problem": "the payload does not match its digest",
        }
    return record | {"payload": payload}


def _to_record_batches(records, schema):
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"") + 1_000
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
