"""Write web pages to WARC archives, deduplicating with revisit records, and read archives that may be corrupt."""

import io
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import split_batches
from tillbook.llm.part_files import new_file, open_file, get_part_file_name
from tillbook.llm.rows import to_keyed_rows
from tillbook.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
)
from tillbook.operators.joins import lookup
from tillbook.sources.files import Location
from tillbook.sources.scratch import (
    materialize,
    releasing_shuffles,
    short_lived_scratch,
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MISSING_URL = "about:invalid"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:\s*(\d{1,18})\b", re.IGNORECASE
)
_BYTES_PER_BATCH = 2**22
_BYTES_PER_ROW = 512

_ENTRY_SCHEMA = """
    file string, offset long, page_id long, url string, record_id string, record_type string, refers_to long,
    refers_to_record string, stated_bytes long, stated_digest string, payload binary, end long, reason string
"""


class Archive(NamedTuple):
    """The result of `read_warc`.

    `records`: `file`, `offset`, `page_id`, `url`, `record_id`, `record_type`, `refers_to` (a page id),
    `refers_to_record`, `payload`, and `payload_bytes` and `payload_digest` (SHA-256, hexadecimal) of the full payload.
    Revisit records have a null payload and report the size and digest declared in their headers.
    `gaps`: the quarantined byte ranges `[offset, end)` of each `file`, with the failure `reason`.
    """

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    compression_level: int | None = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new or empty `folder` shared by all executors.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets a response
    record and the rest get revisit records that refer to it. Each task writes one file, with one gzip member per
    record unless `compression_level` is None. A `_SUCCESS` marker is written on completion.

    Null or empty HTML is stored as an empty payload, and payloads are never truncated. Null URLs round-trip as null;
    whitespace, control and non-ASCII characters in URLs are percent-encoded. Rows with duplicate or null ids each
    get their own record; null ids sort last. Empty input produces no records. Other columns are ignored.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    target.make_empty_folder()
    folder_uri, namespace = target.uri(), uuid4()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = get_part_file_name(
            "warc" if compression_level is None else "warc.gz"
        )
        with new_file(folder_uri, file_name) as stream:
            for page in (
                page for batch in split_batches(batches) for page in batch.to_pylist()
            ):
                stream.write(
                    format_record(
                        *_page_to_record(page, namespace, warc_date), compression_level
                    )
                )
        yield pa.record_batch({"file": [file_name]})

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    rows = to_keyed_rows(pages.select("page_id", "url", payload), "page_id").select(
        "key", "row.*"
    )
    hashed_pages = rows.withColumn("digest", sha2("payload", 256))
    with short_lived_scratch(), releasing_shuffles(spark):
        dedup_candidates = materialize(
            hashed_pages.where(length("payload") >= min_revisit_bytes).select(
                "key", "page_id", "digest"
            )
        )
        canonical_pages = dedup_candidates.groupBy("digest").agg(
            F.min("key").alias("first_key"),
            F.min("page_id").alias("first_page_id"),
            count("*").alias("n_pages"),
        )
        duplicates = lookup(
            dedup_candidates,
            materialize(canonical_pages.where("n_pages > 1")),
            "digest",
        ).where("key != first_key")
        revisits = materialize(duplicates.select("key", "first_key", "first_page_id"))
        materialize(
            hashed_pages.join(revisits, "key", "left").mapInArrow(
                write_partition, "file string"
            )
        )
    (target / "_SUCCESS").create("")


def read_warc(
    spark: SparkSession, folder: str, max_record_bytes: int = 2**30
) -> Archive:
    """Read all `*.warc` and `*.warc.gz` files under `folder`, returning the valid records and corrupt byte ranges.

    Corruption never fails the job; only the affected record or the rest of its gzip member is lost (see
    `warc_records.recover_records`). Files are streamed one record or member at a time, and any that exceed
    `max_record_bytes` are reported in `gaps`. Missing headers become nulls. Empty files or folders produce no rows.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(open_file(path), 2**20) as stream:
                for item in recover_records(stream, max_record_bytes):
                    entries.append(
                        {
                            "file": path,
                            **(
                                item._asdict()
                                if isinstance(item, CorruptRange)
                                else _record_to_entry(item)
                            ),
                        }
                    )
                    buffered_bytes += _BYTES_PER_ROW + len(
                        entries[-1].get("payload") or b""
                    )
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(entries, arrow_schema)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    entries = reader.load(folder).select("path").mapInArrow(read_partition, schema)
    payload_columns = {
        "payload_bytes": coalesce(length("payload").cast("long"), "stated_bytes"),
        "payload_digest": coalesce(sha2("payload", 256), "stated_digest"),
    }
    valid_entries = entries.where("reason IS NULL").withColumns(payload_columns)
    records = valid_entries.drop("stated_bytes", "stated_digest", "end", "reason")
    return Archive(
        records,
        entries.where("reason IS NOT NULL").select("file", *CorruptRange._fields),
    )


def _page_to_record(page: dict, namespace: UUID, warc_date: str) -> tuple[dict, bytes]:
    """Build a page's WARC headers and block. Record ids are derived from row keys, so task retries are idempotent."""
    is_revisit = page["first_key"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid5(namespace, str(page['key'])).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            _MISSING_URL
            if page["url"] is None
            else quote(page["url"], safe=string.punctuation)
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(page["payload"])).encode()
    if not is_revisit:
        return headers, http_header + page["payload"]
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{uuid5(namespace, str(page['first_key'])).urn}>",
        "WARC-Refers-To-Page-ID": page["first_page_id"],
    }
    return headers | revisit_headers, http_header


def _record_to_entry(record: Record) -> dict:
    def parse_page_id(header_name: str) -> int | None:
        value = record.headers.get(header_name, "")
        return (
            int(value)
            if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )

    http_header, payload = record.split_block()
    url = record.headers.get("warc-target-uri")
    length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
    digest_match = re.fullmatch(
        "sha-?256:([0-9a-f]{64})", record.headers.get("warc-payload-digest", "").lower()
    )
    return {
        "offset": record.offset,
        "page_id": parse_page_id("warc-page-id"),
        "url": None if url == _MISSING_URL else url,
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers["warc-type"],
        "refers_to": parse_page_id("warc-refers-to-page-id"),
        "refers_to_record": record.headers.get("warc-refers-to"),
        "stated_bytes": length_match and int(length_match[1]),
        "stated_digest": digest_match and digest_match[1],
        "payload": None if record.headers["warc-type"] == "revisit" else payload,
    }
