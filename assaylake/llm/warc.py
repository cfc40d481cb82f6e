"""Write web pages to WARC archives and read them back, reassembling segmented records.

A large record may be split into a first segment and continuation records, which can be spread across files. The reader
groups them by origin id, sorts them by segment number, and validates them against the total length declared in the
last segment. Only segments are shuffled; unsegmented records are decoded in the task that reads them.
"""

import base64
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    isnull,
    lit,
    md5,
    min_by,
    regexp_replace,
    replace,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaylake.distributed.skew import skew_join
from assaylake.llm.warc_format import (
    CRLF,
    WarcFormatError,
    build_chunked_response,
    format_record,
    parse_records,
    payload_digest,
    extract_response_payload,
    segments,
    parse_unsigned_int,
)
from assaylake.runtime import materialize
from assaylake.sources.filesystem import change_suffix

SEGMENT_BYTES = 1 << 14
ARCHIVE_BYTES = 1 << 30

# The standard revisit profile for an unchanged payload, and the extension field that stores the page id.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "X-Page-ID"

_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_GZIP_NAMES = "*.gz"
_OTHER_NAMES = "{*[!z],*[!g]z,*[!.]gz,z,gz}"

_BATCH_BYTES = 1 << 22
_METADATA_COLUMNS = [
    "record_id",
    "record_type",
    "url",
    "date",
    "page_id",
    "refers_to",
    "stated_digest",
    "archive",
]
_PART_SCHEMA = pa.schema(
    dict.fromkeys([*_METADATA_COLUMNS, "content_type", "origin"], pa.string())
    | {"number": pa.int64(), "total_length": pa.int64(), "block": pa.binary()}
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_METADATA_COLUMNS, "problem", "payload_digest"], pa.string())
    | {"segments": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` to ``.warc.gz`` files in a new ``output_dir``, one gzip member per record.

    The payload is ``html`` as UTF-8 (empty if null) with chunked transfer encoding. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes the response and the others
    become revisits of it. Null ids sort last, and a row hash breaks ties. Blocks over ``segment_bytes`` are segmented,
    and each file holds at most ``archive_bytes`` of block data. A null ``url`` is written as ``about:blank``. Duplicate
    rows produce duplicate records with the same record id. Other columns are ignored, and empty input produces an
    empty archive.
    """
    if not 0 < segment_bytes <= 1 << 23:
        raise ValueError("Segments must hold from 1 byte to 8 MiB.")
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha1")
    )
    captures = hashed_pages.withColumn("record_id", _record_id())
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    grouped = captures.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    originals = materialize(
        grouped.agg(original_id.alias("original"), count("*").alias("copies")).where(
            "copies > 1"
        )
    )
    joined = skew_join(captures, originals.drop("copies"), ["sha1"], "left")

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = joined.mapInArrow(
        partial(_compress_records, date=date, segment_bytes=segment_bytes),
        "member binary",
    )
    # The text writer passes bytes through unchanged and commits each file exactly once, even if tasks fail. It requires
    # a line separator, so use that to supply the zero byte that ends every gzip member under 16 MiB.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, archive_bytes // segment_bytes)).text(
        output_dir, "none", lineSep="\0"
    )
    change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per record.

    Archives named ``*.gz`` are streamed and can be any size. Any other archive must fit in a task's memory.

    Each row has ``record_id``, ``record_type``, ``url``, ``date``, ``page_id``, ``refers_to``, the source ``archive``
    and the number of ``segments``. ``payload``, ``payload_bytes`` and ``payload_digest`` describe the dechunked HTTP
    body, or the entire block if it is not an HTTP response. They are null for revisits; see
    :func:`resolve_revisits`.

    Corrupt data does not fail the read. A record with missing or conflicting segments, a length or digest mismatch, or
    malformed framing has a null payload, with the reason in ``problem``. A corrupt archive yields its records up to the
    corruption, followed by a row with only ``archive`` and ``problem``. Identical segments are deduplicated.
    """
    files = _read_archive_chunks(spark, path)
    unsegmented = files.mapInArrow(
        _decode_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    reassembled = _reassemble_segments(
        files.mapInArrow(_extract_segments, from_arrow_schema(_PART_SCHEMA))
    )
    records = unsegmented.unionByName(
        reassembled.mapInArrow(
            _decode_reassembled_records, from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    return records.withColumn("page_id", col("page_id").try_cast("long")).drop(
        "stated_digest"
    )


def resolve_revisits(
    records: DataFrame,
    inherited_columns: Sequence[str] = ("payload", "payload_bytes", "payload_digest"),
) -> DataFrame:
    """Populate each revisit's ``inherited_columns`` and ``original_page_id`` from the record it refers to.

    These stay null if that record is missing. All rows are materialized, so drop ``payload`` first if it is not needed.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*inherited_columns)
    non_revisits = records.where(~is_revisit)
    originals = (
        non_revisits.where(isnull("problem"))
        .select(
            col("record_id").alias("refers_to"),
            col("page_id").alias("original_page_id"),
            *inherited_columns
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = skew_join(revisits, materialize(originals), ["refers_to"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _record_id() -> Column:
    """Derive a deterministic UUID from the row, so that a retried task writes the same id."""
    row_hash = md5(to_json(struct("page_id", "url", "sha1")))
    return regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive as consecutive byte chunks in one task. The last may extend past the file's ``length``."""
    # The passthrough codec skips decompression, so that corruption is reported instead of failing the task.
    codec_options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION: ".gz",
    }
    lines = spark.read.options(**codec_options).text(
        path, lineSep=CRLF.decode(), pathGlobFilter=_GZIP_NAMES
    )
    line_with_crlf = concat(col("value").cast("binary"), lit(CRLF))
    whole_files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter=_OTHER_NAMES)
        .select("path", "length", "content")
    )
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return whole_files.union(
        lines.select(file_path, "_metadata.file_size", line_with_crlf)
    )


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Group segments into one row per record: the first segment's fields, ordered ``blocks`` and any ``problem``."""
    metadata = struct(*_METADATA_COLUMNS[1:], "content_type")
    grouped = segments_df.groupBy(col("origin").alias("record_id")).agg(
        min_by(metadata, "number").alias("first"),
        sort_array(collect_set(struct("number", "total_length", "block"))).alias(
            "parts"
        ),
    )
    numbers = col("parts.number")
    last = element_at("parts", -1)
    actual_length = aggregate(
        "parts.block", lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    has_gap = (
        (numbers[0] != 1)
        | (last["number"] != size(numbers))
        | last["total_length"].isNull()
    )
    problem = (
        when(size(array_distinct(numbers)) < size(numbers), "conflicting segments")
        .when(has_gap, "missing segment")
        .when(actual_length != last["total_length"], "wrong total length")
    )
    return grouped.select(
        "record_id",
        "first.*",
        col("parts.block").alias("blocks"),
        problem.alias("problem"),
    )


def _compress_records(
    batches: Iterator[pa.RecordBatch], date: str, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        part
        for page in _rows(batches)
        for part in segments(*_build_capture_record(page, date), segment_bytes)
    )
    members = (
        {"member": zlib.compress(format_record(*record), 1, wbits=31)[:-1]}
        for record in records
    )
    return _to_record_batches(members, pa.schema({"member": pa.binary()}))


def _build_capture_record(page: dict, date: str) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] in (None, page["record_id"]):
        return fields, build_chunked_response(page["payload"])
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": page["original"],
    }
    return fields | revisit, build_chunked_response(None)


def _decode_unsegmented_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            _decode_record(part, [part.get("block")])
            for part in _parts(files)
            if not part.get("origin")
        ),
        _RECORD_SCHEMA,
    )


def _extract_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (part for part in _parts(files) if part.get("origin")), _PART_SCHEMA
    )


def _decode_reassembled_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (_decode_record(record, record["blocks"]) for record in _rows(batches)),
        _RECORD_SCHEMA,
    )


def _parts(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each raw record without reassembly. Only segments have an ``origin``."""
    for (path, length), chunks in groupby(
        _rows(files, at_once=1), itemgetter("path", "length")
    ):
        try:
            for fields, block in parse_records(_iter_content_chunks(chunks, length)):
                yield _part(fields) | {"archive": path, "block": block}
        except WarcFormatError as error:
            yield {"archive": path, "problem": str(error)}


def _iter_content_chunks(
    chunks: Iterable[dict], remaining_bytes: int
) -> Iterator[bytes]:
    for chunk in chunks:
        yield chunk["content"][:remaining_bytes]
        remaining_bytes -= len(chunk["content"])


def _part(fields: dict[str, str]) -> dict:
    number = parse_unsigned_int(fields.get("warc-segment-number"))
    is_continuation = fields.get("warc-type") == "continuation"
    origin = (
        fields.get("warc-segment-origin-id" if is_continuation else "warc-record-id")
        if number
        else None
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": fields.get(PAGE_ID_FIELD.lower()),
        "refers_to": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "content_type": fields.get("content-type"),
        "origin": origin,
        "number": number,
        "total_length": parse_unsigned_int(fields.get("warc-segment-total-length")),
        "problem": (
            "segment without a place"
            if not origin and (is_continuation or "warc-segment-number" in fields)
            else None
        ),
    }


def _decode_record(record: dict, blocks: list[bytes]) -> dict:
    record["segments"] = len(blocks)
    if record["problem"] or record["record_type"] == "revisit":
        return record
    is_http = record["record_type"] == "response" and (
        record["content_type"] or ""
    ).startswith("application/http")
    try:
        payload = (
            extract_response_payload(b"".join(blocks)) if is_http else b"".join(blocks)
        )
    except WarcFormatError as error:
        return record | {"problem": str(error)}
    digest, (algorithm, _, expected) = payload_digest(payload), (
        record["stated_digest"] or ""
    ).upper().partition(":")
    if (
        is_http
        and algorithm == "SHA1"
        and len(expected) == len(digest)
        and expected != digest
    ):
        return record | {"problem": "wrong payload digest"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, estimating size from the last column, which holds the binary data."""
    buffer = []
    buffered_bytes = 0
    binary_column = schema.names[-1]
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_column) or b"") + 1000
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
