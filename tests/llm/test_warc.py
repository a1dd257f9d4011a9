"""WARC read and write tests using synthetic pages and records, some deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm import queries, warc
from lakeward.llm.warc_format import (
    CorruptRecordError,
    encode_chunked,
    extract_http_payload,
    parse_records,
)
from tests.llm.corpus import read_sample_table

CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\nServer: test\r\n\r\n"
MESSAGE = (
    CHUNKED_HEAD
    + b"5;note=1\r\nHello\r\nA\r\n,\r\n0\r\n\r\nyo\r\n0\r\nExpires: 0\r\n\r\n"
)
BODY = b"Hello,\r\n0\r\n\r\nyo"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_pages(pages):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        yield page_id, payload, digest(payload), *type_and_ref


def build_warc_record(block, **fields):
    lines = "".join(
        f"warc-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type:\r\n application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_warc_segments(record_id, total=len(MESSAGE), message=MESSAGE):
    """Split a message into twelve segments, so that numeric and lexicographic order differ."""
    size = -(-len(message) // 12)
    blocks = [message[i * size : (i + 1) * size] for i in range(12)]
    segments = [
        build_warc_record(
            blocks[0], type="response", record_id=record_id, segment_number=1
        )
    ]
    for number, block in enumerate(blocks[1:], 2):
        last_segment_fields = {"segment_total_length": total} if number == 12 else {}
        fields = {
            "segment_origin_id": record_id,
            "segment_number": number,
            **last_segment_fields,
        }
        segments.append(
            build_warc_record(
                block, type="continuation", record_id=f"{record_id}-{number}", **fields
            )
        )
    return segments


@settings(deadline=None, database=None)
@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(body, chunk_size):
    assert extract_http_payload(CHUNKED_HEAD + encode_chunked(body, chunk_size)) == body
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nHel", b"2\r\nHello\r\n0\r\n\r\n", b"x\r\n", b"1\r\na\r\n"]
)
def test_malformed_chunks_raise_error(body):
    with pytest.raises(CorruptRecordError, match="bad_chunks"):
        extract_http_payload(CHUNKED_HEAD + body)


def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path, corpus):
    pages_df = corpus.docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    pages_df = pages_df.selectExpr(
        "*", r"concat(source, ' é\r\nWARC-Type: forged') as url"
    )
    layout = warc.ArchiveLayout(segment_bytes=300, chunk_bytes=70, records_per_file=100)
    warc.write_archives(pages_df, str(tmp_path / "warc"), layout)
    records_df = warc.read_archives(spark, str(tmp_path / "warc"))
    resolved_df = warc.resolve_revisits(records_df, "payload", "payload_digest")
    actual_df = resolved_df.select(
        "page_id", "payload", "payload_digest", "record_type", "refers_to"
    )
    assert sorted(actual_df.collect()) == list(expected_pages(corpus.texts))

    for file in tmp_path.glob("warc/part-*"):
        assert file.name.endswith(".warc.gz")
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            ((fields, block),) = parse_records(decompressor.decompress(remaining))
            assert (
                decompressor.eof
                and len(block) <= 300
                and fields["warc-type"] != "forged"
            )
            remaining = decompressor.unused_data


def test_reassembles_shuffled_segments_and_reports_each_error(spark, tmp_path):
    records = [
        *build_warc_segments("ok"),
        *build_warc_segments("sent twice") * 2,
        *build_warc_segments("no first")[1:],
        *build_warc_segments("no last")[:-1],
        *build_warc_segments("no middle")[::11],
        *build_warc_segments("too long", total=1),
        *build_warc_segments("at odds"),
        build_warc_segments("at odds", message=MESSAGE.upper())[3],
        build_warc_record(
            MESSAGE,
            type="response",
            record_id="whole",
            payload_digest=f"sha1:{digest(BODY)}",
        ),
        build_warc_record(
            MESSAGE,
            type="response",
            record_id="altered",
            payload_digest=f"sha1:{digest(b'')}",
        ),
        build_warc_record(MESSAGE[:-30], type="response", record_id="cut"),
        build_warc_record(b"HTTP/1.1", type="response", record_id="headless"),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + build_warc_record(MESSAGE)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert len(rows) == 12
    assert {row.record_id: row.payload or row.status for row in rows} == {
        "ok": BODY,
        "sent twice": BODY,
        "whole": BODY,
        "no first": "missing_segment",
        "no last": "missing_segment",
        "no middle": "missing_segment",
        "too long": "wrong_length",
        "at odds": "conflicting_segment",
        "altered": "wrong_digest",
        "cut": "bad_chunks",
        "headless": "bad_http_head",
        None: "unreadable_record",
    }


def test_query_round_trips_all_sample_pages(spark, sample_dir):
    pages = {
        row["page_id"]: row["html"] for row in read_sample_table(sample_dir, "pages")
    }
    expected = [
        (page_id, len(payload), *rest, "ok")
        for page_id, payload, *rest in expected_pages(pages)
    ]
    assert sorted(queries.archived_pages(spark, sample_dir).collect()) == expected
