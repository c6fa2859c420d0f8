"""Serialize WARC 1.1 records and recover valid records from files that may be corrupt."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import takewhile
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_START_BYTES = len(_VERSION_LINES[0])
_VERSION_LINE_PATTERN = re.compile(b"|".join(map(re.escape, _VERSION_LINES)))
_MEMBER_OR_VERSION_LINE_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_HEADER_LINE_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A valid WARC record. `offset` is the start of the record or its gzip member; header names are lowercased."""

    offset: int
    headers: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header and payload. The header is empty for non-HTTP blocks."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        http_header, _, payload = self.block.partition(_BLANK_LINE)
        return http_header, payload


class CorruptRange(NamedTuple):
    """A quarantined byte range `[offset, end)` and the reason for its first validation failure."""

    offset: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. `intact` holds valid records preceding the corruption in the same gzip member."""

    def __init__(self, reason: str, intact: Sequence[Record] = ()):
        super().__init__(reason)
        self.intact = intact


def format_record(
    headers: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record, adding its length and block digest and omitting headers whose value is None.

    The output is a gzip member unless `compression_level` is None.
    """
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [_VERSION_LINES[-1], lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return (
        record
        if compression_level is None
        else zlib.compress(record, compression_level, _GZIP_FORMAT)
    )


def recover_records(
    stream: BinaryIO, max_record_bytes: int, allow_members: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt byte ranges of a seekable archive, either uncompressed or gzipped.

    A record is valid if its gzip member checksum, header, length and digests pass validation. After a failure, the
    reader scans forward through candidate gzip member starts and version lines until one passes validation.

    A corrupt member with multiple records, such as a file that was gzipped as a whole and then truncated, is also
    reported as a corrupt range. Its leading records are still recovered as long as their block digests verify.
    """
    size, position, corrupt_range = stream.seek(0, io.SEEK_END), 0, None
    # Track recovered records to avoid duplicates: the scan finds them again if a corrupt member stored them uncompressed.
    recovered_headers: set[tuple] = set()

    def is_new(item: Record | CorruptRange) -> bool:
        return (
            not recovered_headers
            or isinstance(item, CorruptRange)
            or tuple(item.headers.items()) not in recovered_headers
        )

    while position < size:
        stream.seek(position)
        is_gzip_member = allow_members and stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        stream.seek(position)
        try:
            if is_gzip_member:
                items = _read_member(stream, max_record_bytes)
            else:
                items = [_read_record(stream, size, max_record_bytes)]
        except _CorruptRecordError as error:
            yield from (record._replace(offset=position) for record in error.intact)
            recovered_headers.update(
                tuple(record.headers.items()) for record in error.intact
            )
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            position = _find_next_start(
                stream,
                position + 1,
                (
                    _MEMBER_OR_VERSION_LINE_PATTERN
                    if allow_members
                    else _VERSION_LINE_PATTERN
                ),
            )
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        position, corrupt_range = stream.tell(), None
        yield from items if is_gzip_member else filter(is_new, items)
    if corrupt_range:
        yield corrupt_range


def _find_next_start(stream: BinaryIO, position: int, pattern: re.Pattern) -> int:
    while True:
        stream.seek(position)
        window = stream.read(_READ_BYTES + _START_BYTES)
        if match := pattern.search(window):
            return position + match.start()
        if len(window) <= _READ_BYTES:
            return position + len(window)
        position += _READ_BYTES


def _read_member(
    stream: BinaryIO, max_record_bytes: int
) -> list[Record | CorruptRange]:
    """Decompress and parse one gzip member. Corruption found after decompression is reported for the whole member."""
    offset = stream.tell()
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise _CorruptRecordError(
                "gzip member is cut off", _read_intact_prefix(content, max_record_bytes)
            )
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptRecordError(
                "gzip member is corrupt", _read_intact_prefix(content, max_record_bytes)
            ) from error
        if content.tell() > max_record_bytes:
            raise _CorruptRecordError("gzip member is too large")
    end = stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    items = recover_records(content, max_record_bytes, allow_members=False)
    return [
        (
            CorruptRange(offset, end, item.reason)
            if isinstance(item, CorruptRange)
            else item._replace(offset=offset)
        )
        for item in items
    ]


def _read_intact_prefix(content: BinaryIO, max_record_bytes: int) -> list[Record]:
    """Return the leading digest-verified records of a corrupt gzip member.

    At least two are required, so a corrupt single-record member is rejected entirely.
    """
    items = recover_records(content, max_record_bytes, allow_members=False)
    verified = list(
        takewhile(
            lambda item: isinstance(item, Record)
            and "warc-block-digest" in item.headers,
            items,
        )
    )
    return verified if len(verified) > 1 else []


def _read_record(stream: BinaryIO, stream_size: int, max_record_bytes: int) -> Record:
    offset = stream.tell()
    if stream.read(_START_BYTES) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    headers = _read_headers(stream)
    if not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ) or not headers.get("warc-type"):
        raise _CorruptRecordError("type or length is missing")
    length = int(headers["content-length"])
    block_start = stream.tell()
    # Check the record terminator first to avoid a large read when the declared length is wrong.
    stream.seek(min(block_start + length, stream_size))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("record does not end at its stated length")
    if length > max_record_bytes:
        raise _CorruptRecordError("record is too large")
    stream.seek(block_start)
    record = Record(offset, headers, stream.read(length))
    stream.seek(len(_BLANK_LINE), io.SEEK_CUR)

    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], record.block)
    elif (
        "warc-payload-digest" in headers
        and headers["warc-type"] != "revisit"
        and "warc-truncated" not in headers
    ):
        _check_digest(headers["warc-payload-digest"], record.split_block()[1])
    return record


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not line.endswith(b"\r\n"):
            raise _CorruptRecordError("header is cut off")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        elif field := _HEADER_LINE_PATTERN.match(text):
            name = field[1].lower()
            # A second WARC-Type belongs to the next record, so this header was truncated.
            if name == "warc-type" and name in headers:
                raise _CorruptRecordError("header is cut off")
            headers[name] = field[2].strip()
        else:
            raise _CorruptRecordError("header is malformed")
    return headers


def _check_digest(expected_digest: str, content: bytes) -> None:
    """Validate `content` against a hex, base32 or base64 digest. Validation is skipped for unknown algorithms."""
    label, _, value = expected_digest.partition(":")
    if (algorithm := label.lower().replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            encode(digest).decode()
            for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
        )
        if not any(
            encoded.rstrip("=").lower() == value.rstrip("=").lower()
            for encoded in encoded_digests
        ):
            raise _CorruptRecordError("digest does not match")
