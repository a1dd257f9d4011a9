"""Write pages to WARC archives, and read archives with segmented and chunked records.

A record that exceeded its writer's size limit is split into continuation records, possibly across
files. Only these segments are shuffled: they are grouped by origin record, sorted by segment
number and validated against the total length declared in the last segment.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeward.llm.arrays import slice_text_batches
from lakeward.llm.frames import (
    NarrowTable,
    map_texts,
    deduplicate_by_key,
    with_group_representative,
)
from lakeward.llm.warc_format import (
    CorruptRecordError,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
    whole_number,
)
from lakeward.operators.joins import lookup_join
from lakeward.sources.filesystem import FileSystem
from lakeward.workspace import materialize

_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Maps each output column to the WARC header field it is read from.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured": "warc-date",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_COMMON_FIELDS = [
    ("page_id", pa.int64()),
    *((name, pa.string()) for name in ("file", *_WARC_HEADER_BY_COLUMN)),
]
_RECORD_SCHEMA = pa.schema(
    [
        *_COMMON_FIELDS,
        ("status", pa.string()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_COMMON_FIELDS,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing archives.

    Blocks over ``segment_bytes`` are segmented, so ``records_per_file`` also bounds file size.
    Duplicate payloads under ``least_revisit_bytes`` are stored in full instead of as revisits.
    """

    segment_bytes: int = 8192
    chunk_bytes: int = 2048
    records_per_file: int = 8192
    least_revisit_bytes: int = 0


def write_archives(
    pages_df: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write each ``page_id``, ``url`` and ``html`` to a new directory of ``*.warc.gz`` files.

    Among pages with identical html, the highest id is written as the response and the rest as
    revisit records. Null html is treated as empty, and a page without a url gets a URN. Empty
    input produces an empty archive. See ``deduplicate_by_key`` for how null ids, duplicate ids
    and other columns are handled.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages_df = deduplicate_by_key(pages_df, "page_id", "html", "url").select(
        "page_id", "url", payload
    )
    revisits = NarrowTable(
        _find_revisits(pages_df, layout.least_revisit_bytes), "revisits"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    joined_df = revisits.join_to(pages_df, ["page_id"], "left")
    members_df = map_texts(
        joined_df, partial(_gzip_members, layout, date), "member binary"
    )
    # Spark's text writer copies bytes unchanged and ends each row with a separator. The gzip
    # member of a record under 16 MB ends in a zero byte, so that byte serves as the separator.
    lines_df = members_df.select(
        F.expr("substring(member, 1, length(member) - 1)").cast("string")
    )
    lines_df.write.option("maxRecordsPerFile", layout.records_per_file).text(
        path, "none", "\0"
    )
    fs = FileSystem(pages_df.sparkSession, path)
    for part_file in fs.glob(f"{path}/part-*.txt"):
        fs.publish(part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into one row per logical record, with its payload and digest.

    ``status`` is 'ok' or the reason there is no payload: 'missing_segment', 'conflicting_segment',
    'wrong_length', 'bad_http_head', 'bad_chunks' or 'wrong_digest'. A truncated or corrupt file
    yields one 'unreadable_record' row. Duplicate segments count once. Revisit records have no
    payload; see ``resolve_revisits``. A task holds one file and one full record at a time.
    """
    files_df = spark.read.load(path, "binaryFile").select("path", "content")
    record_schema = from_arrow_schema(_RECORD_SCHEMA)
    segments_df = map_texts(
        files_df, _read_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    sorted_df = segments_df.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return map_texts(files_df, _read_unsegmented_records, record_schema).union(
        map_texts(sorted_df, _reassemble_segments, record_schema)
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose ``page_id`` becomes ``refers_to``.

    These columns are null if the response is not in ``records_df``.
    """
    is_revisit = F.equal_null("record_type", F.lit("revisit"))
    responses_df = records_df.where("record_type = 'response'").dropDuplicates(
        ["record_id"]
    )
    responses_df = responses_df.selectExpr(
        "record_id as refers_to_record", "page_id as refers_to", *columns
    )
    revisits_df = records_df.where(is_revisit).drop(*columns)
    resolved_df = lookup_join(revisits_df, responses_df, ["refers_to_record"], "left")
    return records_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    eligible_df = pages_df.where(F.length("payload") >= min_bytes)
    digests_df = eligible_df.select(
        "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests_df = materialize(digests_df, "payload-digests")
    references_df = with_group_representative(
        digests_df, "digest", "page_id", F.max, "refers_to"
    )
    return references_df.where("page_id != refers_to").drop("digest")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int, date: str, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}/{date}/{segment}').urn}>"


def _format_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    page_id = page["page_id"]
    record_id = _record_id(page["page_id"], date)
    url = quote(page["url"] or f"urn:page:{page_id}", safe=string.punctuation)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    first_record_headers = {
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{_digest(page['payload'])}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Refers-To": _record_id(page["refers_to"], date),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
        yield format_record(
            revisit_headers | first_record_headers, _HTTP_RESPONSE_HEADER
        )
        return

    block = _HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    segment_size = layout.segment_bytes
    response_headers = {
        "WARC-Type": "response",
        "WARC-Segment-Number": 1 if len(block) > segment_size else None,
    }
    yield format_record(response_headers | first_record_headers, block[:segment_size])
    for segment_number, offset in enumerate(
        range(segment_size, len(block), segment_size), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, date, segment_number),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_size >= len(block) else None
            ),
        }
        yield format_record(
            continuation_headers | common_headers, block[offset : offset + segment_size]
        )


def _gzip_members(
    layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in slice_text_batches(batches, 2**20, column="payload"):
        records = [
            record
            for page in pages.to_pylist()
            for record in _format_page_records(page, layout, date)
        ]
        if max(map(len, records)) >= 2**24:
            raise ValueError("a segment and its header have to stay under 16 MB")
        members = [zlib.compress(record, level=1, wbits=31) for record in records]
        yield pa.record_batch({"member": members})


def _read_raw_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield raw records. Segments have an ``origin``; a corrupt file yields a ``status`` row."""
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for fields, block in parse_records(content.as_py()):
                    record = {
                        column: fields.get(name)
                        for column, name in _WARC_HEADER_BY_COLUMN.items()
                    }
                    if (
                        "warc-segment-number" in fields
                        or record["record_type"] == "continuation"
                    ):
                        origin = fields.get(
                            "warc-segment-origin-id", record["record_id"]
                        )
                        record |= {
                            "origin": origin or path,
                            "number": whole_number(fields.get("warc-segment-number")),
                            "total_length": whole_number(
                                fields.get("warc-segment-total-length")
                            ),
                        }
                    page_id = whole_number(fields.get("page-id"))
                    yield record | {"file": path, "page_id": page_id, "block": block}
            except CorruptRecordError as error:
                yield {"file": path, "status": str(error)}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )


def _read_unsegmented_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    unsegmented = (
        record for record in _read_raw_records(files) if "origin" not in record
    )
    return _to_record_batches(
        (row if "status" in row else _decode_record([row]) for row in unsegmented),
        _RECORD_SCHEMA,
    )


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (record for record in _read_raw_records(files) if "origin" in record),
        _SEGMENT_SCHEMA,
    )


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches, 2**20, column="block")
    segments = (segment for batch in slices for segment in batch.to_pylist())
    records = (
        _decode_record(list(group))
        for _, group in groupby(segments, itemgetter("origin"))
    )
    return _to_record_batches(records, _RECORD_SCHEMA)


def _decode_record(parts: list[dict]) -> dict:
    """Decode and validate a record from its sorted segments or a single unsegmented part."""
    record = parts[0]
    try:
        payload = (
            _concat_segment_blocks(parts) if "origin" in record else record["block"]
        )
        if record["record_type"] == "revisit":
            return record | {"status": "ok"}
        if (record["content_type"] or "").lower().startswith("application/http"):
            payload = extract_http_payload(payload)
        digest = _digest(payload)
        algorithm, _, expected_digest = (
            (record["stated_digest"] or "").upper().partition(":")
        )
        if (
            algorithm == "SHA1"
            and len(expected_digest) == len(digest)
            and expected_digest != digest
        ):
            raise CorruptRecordError("wrong_digest")
    except CorruptRecordError as error:
        record_id = record.get("origin", record["record_id"])
        return record | {"record_id": record_id, "status": str(error)}
    return record | {"status": "ok", "payload": payload, "payload_digest": digest}


def _concat_segment_blocks(segments: list[dict]) -> bytes:
    blocks = {segment["number"]: segment["block"] for segment in segments}
    if any(blocks[segment["number"]] != segment["block"] for segment in segments):
        raise CorruptRecordError("conflicting_segment")
    total_length = segments[-1]["total_length"]
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        raise CorruptRecordError("missing_segment")
    if total_length != sum(map(len, blocks.values())):
        raise CorruptRecordError("wrong_length")
    return b"".join(blocks.values())
