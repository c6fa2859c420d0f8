"""Tests for WARC I/O. All pages and URLs are synthetic, and the archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate

import pytest

from tests.llm.corpus import LONG_TEXT, random_text, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
)
from tillbook.llm.warc import read_warc, write_warc
from tillbook.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [random_text(seed, n).encode() for seed, n in enumerate([20, 30, 4000, 20])]


def records(level: int | None) -> list[bytes]:
    return [format_record({"WARC-Type": "resource"}, block, level) for block in BLOCKS]


def read(
    data: bytes, max_record_bytes: int = 2**20
) -> tuple[list[bytes], list[CorruptRange]]:
    items = list(recover_records(io.BytesIO(data), max_record_bytes))
    return [item.block for item in items if isinstance(item, Record)], [
        item for item in items if isinstance(item, CorruptRange)
    ]


@pytest.mark.parametrize("level", [None, 3])
def test_record_truncated_at_any_offset_does_not_affect_other_records(level):
    first, second, *rest = records(level)
    assert read(b"".join(records(level))) == (BLOCKS, [])
    for length in range(1, len(second)):
        blocks, gaps = read(b"".join([first, second[:length], *rest]))
        assert blocks == [BLOCKS[0], *BLOCKS[2:]]
        assert [gap[:2] for gap in gaps] == [(len(first), len(first) + length)]


@pytest.mark.parametrize(
    "level, reason", [(None, "digest does not match"), (3, "gzip member is corrupt")]
)
def test_gaps_cover_exactly_the_unrecoverable_bytes(level, reason):
    chunks = records(level)
    chunks[2] = chunks[2][:9000] + b"??" + chunks[2][9002:]
    chunks = [b"junk \x1f\x8b\x08 WARC/1.1\r\nfalse starts", *chunks, chunks[0][:-5]]
    ends = list(accumulate(map(len, chunks)))
    blocks, gaps = read(b"".join(chunks))
    assert blocks == [BLOCKS[0], BLOCKS[1], BLOCKS[3]]
    assert [gap[:2] for gap in gaps] == [
        (0, ends[0]),
        (ends[2], ends[3]),
        (ends[4], ends[5]),
    ]
    assert gaps[1].reason == reason


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_single_member_gzip_yields_each_complete_record_once(level):
    compressed = gzip.compress(b"".join(records(None)), level)
    truncated = compressed[: len(compressed) * 3 // 4]
    blocks, gaps = read(truncated)
    assert blocks == BLOCKS[:2]
    assert (gaps[0].offset, gaps[-1].end, gaps[0].reason) == (
        0,
        len(truncated),
        "gzip member is cut off",
    )
    blocks, gaps = read(truncated + records(3)[3])
    assert blocks == [*BLOCKS[:2], BLOCKS[3]] and gaps[-1].end == len(truncated)


def test_invalid_lengths_and_oversized_records_are_quarantined():
    uncompressed = b"".join(records(None))
    for length in (b"5", b"99999999999", b"-1", b"many"):
        assert (
            read(
                uncompressed.replace(
                    b"Length: %d" % len(BLOCKS[0]), b"Length: " + length, 1
                )
            )[0]
            == BLOCKS[1:]
        )
    for data in (uncompressed, b"".join(records(3))):
        blocks, (gap,) = read(data, max_record_bytes=1000)
        assert len(blocks) == 3 and "too large" in gap.reason


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nWARC-Payload-Digest: sha1:%s\r\n"
        % digest
    )
    record += b"content-length: 3\r\n\r\nabc\r\n\r\n"
    nested = format_record({"WARC-Type": "resource"}, record, None)
    assert read(record + gzip.compress(record + nested)) == (
        [b"abc", b"abc", record],
        [],
    )
    assert read(record.replace(b"abc", b"abd"))[0] == []


@pytest.mark.parametrize("level", [None, 3])
def test_pages_round_trip_with_revisits(spark, tmp_path, level):
    url = "https://example.org/a?b=c"
    duplicate_html = "é" * 50
    short_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        *[
            (3, url, duplicate_html),
            (2, url, duplicate_html),
            (2, url, duplicate_html),
            (None, url, duplicate_html),
        ],
        *[(4, url, short_html), (5, url, short_html), (6, None, None), (7, "", "")],
        *[(-8, "a\r\nb: é", warc_like_html), (9, url, LONG_TEXT)],
    ]
    with settings(spark, LARGE_DATA_CONF):
        write_warc(
            with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)),
            str(tmp_path / "a b"),
            compression_level=level,
        )
    archive = read_warc(spark, str(tmp_path / "a b"))
    expected = []
    for index, (page_id, page_url, html) in enumerate(rows):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 2, None) if index in (0, 2, 3) else ("response", None, payload)
        )
        page_url = "a%0D%0Ab:%20%C3%A9" if page_id == -8 else page_url
        expected.append(
            (
                page_id,
                page_url,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(collect_rows(archive.records.select(columns)), expected)
    record_ids, referenced_ids = zip(
        *collect_rows(archive.records.select("record_id", "refers_to_record"))
    )
    assert len(set(record_ids)) == len(rows) and set(referenced_ids) - {None} < set(
        record_ids
    )
    assert archive.gaps.isEmpty()


def test_corrupt_file_yields_intact_records_and_reports_gap(spark, tmp_path):
    write_warc(
        create_df(
            spark, PAGES_SCHEMA, [(i, None, random_text(i, 99)) for i in range(5)]
        ).coalesce(1),
        str(tmp_path),
    )
    offsets = dict(
        collect_rows(
            read_warc(spark, str(tmp_path)).records.select("page_id", "offset")
        )
    )
    (part_file,) = tmp_path.glob("*.warc.gz")
    data = part_file.read_bytes()
    part_file.write_bytes(data[: offsets[2] + 50] + bytes(9) + data[offsets[2] + 59 :])
    archive = read_warc(spark, str(tmp_path))
    assert collect_rows(archive.records.select("page_id")) == [(0,), (1,), (3,), (4,)]
    assert collect_rows(archive.gaps) == [
        (f"file:{part_file}", offsets[2], offsets[3], "gzip member is corrupt")
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert [collect_rows(df) for df in read_warc(spark, str(tmp_path))] == [[], []]
