"""Test lossless WARC round trips and parsing of hand-crafted archives."""

import base64
import gzip
import hashlib
import math
from random import Random

import pytest

from assaylake.llm import jobs, warc
from assaylake.llm.warc import read_warc, resolve_revisits, write_warc
from assaylake.llm.warc_format import (
    WarcFormatError,
    build_chunked_response,
    extract_response_payload,
)
from tests.llm.corpora import sorted_rows, pages, random_text, with_clashing_columns

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, **fields):
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header += f"Content-Type:\r\n application/http\r\ncontent-length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, blocks, total_length=None):
    first_segment = record(
        blocks[0], Type="response", Record_ID=record_id, Segment_Number=1
    )
    extra_fields = {
        len(blocks): {"Segment_Total_Length": total_length or sum(map(len, blocks))}
    }
    return [first_segment] + [
        record(
            block,
            Type="continuation",
            Segment_Origin_ID=record_id,
            Segment_Number=n,
            **extra_fields.get(n, {}),
        )
        for n, block in enumerate(blocks[1:], 2)
    ]


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path, tiny_tasks):
    edge_case_html = "WARC/1.1\r\n\r\n0\r\n\r\n\x00é😀" * 40
    rows = [
        (9, "http://a.example/", edge_case_html),
        (3, None, edge_case_html),
        (None, "http://b.example/", edge_case_html),
        (1, "x", None),
    ]
    rows += [
        (2, "x y\r\nWARC-Type: é", ""),
        (4, "x", random_text(30_000, 4)),
        *[(5, "x", "twice")] * 2,
    ]
    rows += [(100 + n, "x", "hot") for n in range(60)]
    archive_dir = tmp_path / "archive"
    write_warc(
        with_clashing_columns(pages(spark, rows)),
        str(archive_dir),
        segment_bytes=500,
        archive_bytes=20_000,
    )
    records = resolve_revisits(read_warc(spark, str(archive_dir))).collect()

    original_ids = {9: 3, None: 3, 2: 1} | dict.fromkeys(range(101, 160), 100)
    expected = [
        (page_id, (html or "").encode(), original_ids.get(page_id), None)
        for page_id, _, html in rows
    ]
    actual = [
        (row.page_id, bytes(row.payload), row.original_page_id, row.problem)
        for row in records
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert {row.page_id for row in records if row.record_type == "revisit"} == set(
        original_ids
    )
    assert {row.url for row in records if row.page_id in (2, 3)} == {
        "about:blank",
        "x%20y%0D%0AWARC-Type:%20%C3%A9",
    }
    assert max(row.segments for row in records) == math.ceil(
        len(build_chunked_response(random_text(30_000, 4).encode())) / 500
    )
    files = [
        file.read_bytes()
        for file in archive_dir.glob("*.warc.gz")
        if file.stat().st_size
    ]
    assert len(files) > 10 and all(
        gzip.decompress(file).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    write_warc(
        pages(
            spark, [(1, "x", "ab"), (2, "x", "ab"), (3, "x", "abc"), (4, "x", "abc")]
        ),
        f"{tmp_path}/a",
        3,
    )
    records_df = read_warc(spark, f"{tmp_path}/a").select("page_id", "record_type")
    assert sorted_rows(records_df.collect()) == [
        (1, "response"),
        (2, "response"),
        (3, "response"),
        (4, "revisit"),
    ]


def test_reports_corrupt_records_without_failing(spark, tmp_path):
    # These records are synthetic, and most are intentionally corrupted.
    blocks = [
        CHUNKED_HEADERS[:20],
        CHUNKED_HEADERS[20:] + b"4;note=1\r",
        b"\nWi",
        b"ki\r\nA\r\npedia text\r\n0\r\nExpires: 0\r\n\r\n",
    ]
    valid, missing_middle, missing_first, missing_last = (
        make_segmented_records(record_id, blocks)
        for record_id in ("good", "gap", "headless", "endless")
    )
    first_archive = [
        valid[3],
        valid[1],
        valid[1],
        *missing_middle[:2],
        missing_middle[3],
        *missing_first[1:],
        *missing_last[:3],
        *make_segmented_records("short", blocks, 7),
    ]
    second_archive = [
        valid[2],
        valid[0],
        *make_segmented_records("torn", blocks),
        make_segmented_records("torn", [b"a", b"b", b"c", b"d"])[1],
    ]
    second_archive += [
        record(CHUNKED_HEADERS + b"5\r\nabc", Type="response", Record_ID="framing"),
        record(b"HTTP/1.0 200 OK\r\n\r\nplain", Type="response", Record_ID="plain"),
        record(
            b"HTTP/1.0 200 OK\r\n\r\nx",
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + digest(b"y"),
        ),
        record(b"software: x", Type="warcinfo", Record_ID="info"),
    ]
    (tmp_path / "first.warc").write_bytes(
        b"".join(first_archive) + record(b"lost", Type="response")[:-7]
    )
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_archive))
    )
    actual = {
        row.record_id: row.problem or bytes(row.payload)
        for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert actual == {
        "good": b"Wikipedia text",
        "plain": b"plain",
        "info": b"software: x",
        **dict.fromkeys(["gap", "headless", "endless"], "missing segment"),
        "short": "wrong total length",
        "torn": "conflicting segments",
        "framing": "broken chunk framing",
        "digest": "wrong payload digest",
        None: "record cut off",
    }


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"3\r\nabc\r\n",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"-1\r\n",
        b"f" * 40 + b"\r\nabc",
    ],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError):
        extract_response_payload(CHUNKED_HEADERS + body)


def test_empty_table(spark, tmp_path):
    write_warc(pages(spark, []), f"{tmp_path}/a")
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/a")).collect() == []


def test_archiving_preserves_sample_page_digests(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(
        spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    ):
        original_id = first_id_by_html.setdefault(html, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html.encode()), *record_fields)
        )
    actual = jobs.archived_pages(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == expected
    assert any(row.segments > 1 for row in actual)


def test_large_archive_is_streamed_in_chunks(spark, tmp_path):
    blocks = [Random(n).randbytes(20_000) + b"\r\r\n\r\n\r" * 500 for n in range(200)]
    members = [
        gzip.compress(record(block, Type="resource", Record_ID=n), mtime=0)
        for n, block in enumerate(blocks)
    ]
    archive = tmp_path / "long + 100%.warc.gz"
    archive.write_bytes(b"".join(members))
    assert (
        max(
            len(row.content)
            for row in warc._read_archive_chunks(spark, str(tmp_path)).collect()
        )
        < 1_000_000
    )
    records = read_warc(spark, str(tmp_path)).collect()
    assert {(row.archive, row.problem) for row in records} == {
        (f"file:{archive}", None)
    }
    assert sorted((int(row.record_id), bytes(row.payload)) for row in records) == list(
        enumerate(blocks)
    )
