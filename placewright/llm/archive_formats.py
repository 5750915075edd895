"""Web archive record formats: legacy ARC (versions 1 and 2) and WARC 1.1 (ISO 28500)."""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

# ARC header fields that follow the URL, IP address, date and content type and precede the length, by version.
ARC_EXTRA_FIELDS = {
    1: (),
    2: ("Result-Code", "Checksum", "Location", "Offset", "Filename"),
}
# Old crawlers left spaces in URLs and content types, so the regex anchors on the date and matches from both ends.
_ARC_LINE_START = rb"(\w[\w+.-]*:.*?) (\S*) (\d{12}|\d{14}) (.*?)"
_ARC_LINES = {
    version: re.compile(
        _ARC_LINE_START + rb" (\S+)" * len(extra) + rb" (\d{1,15})\r?\n"
    )
    for version, extra in ARC_EXTRA_FIELDS.items()
}
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_CORRUPTION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


@dataclass(frozen=True)
class CorruptSegment:
    """An archive segment that cannot be parsed as a record."""

    offset: int
    problem: str


@dataclass(frozen=True)
class ArcRecord:
    """A single ARC record. Its `offset` is measured in uncompressed bytes."""

    offset: int
    url: str
    ip_address: str
    date: datetime
    content_type: str
    block: bytes
    extra: Mapping[str, str] = field(default_factory=dict)

    @property
    def warc_type(self) -> str:
        """The type of the equivalent WARC record."""
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return (
            "response"
            if self.block.startswith(b"HTTP/") or self.url.startswith("dns:")
            else "resource"
        )


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield records from an uncompressed ARC stream, using the version declared by the latest `filedesc` record.

    After an invalid header line or a block that does not match its declared length, parsing resumes at the next
    valid header. Each corrupt segment is reported once.
    """
    version, offset, in_sync = 1, 0, True
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            is_filedesc = line.startswith(b"filedesc:")
            header = (
                _parse_arc_header(line, 2) or _parse_arc_header(line, 1)
                if is_filedesc
                else _parse_arc_header(line, version)
            )
            if not header:
                if in_sync:
                    yield CorruptSegment(start, "bad header line")
                in_sync = False
                continue
            fields, length = header
            block = _read_exactly(stream, length)
            # ARC writers differ on whether a filedesc record's length includes its trailing blank line.
            rest_of_line = b"" if is_filedesc else stream.readline(_MAX_LINE_BYTES)
            offset += len(block) + len(rest_of_line)
            in_sync = len(block) == length and not rest_of_line.strip()
            if is_filedesc:
                version = 2 if block.startswith(b"2 ") else 1
            yield (
                ArcRecord(start, block=block, **fields)
                if in_sync
                else CorruptSegment(start, "wrong declared length")
            )
    except _CORRUPTION_ERRORS:
        yield CorruptSegment(offset, "broken compression")


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(headers, block)` for each record in an uncompressed WARC stream, with header names lowercased."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        headers, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and header_line[0] in " \t":
                headers[name] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                headers[name := name.lower()] = value.strip()
        block = _read_exactly(stream, length := int(headers["content-length"]))
        if len(block) < length:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is cut short"
            )
        yield headers, block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP head (including the blank line) and raw payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEAD.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def digest(data: bytes) -> str:
    """Return the SHA-256 digest in the `algorithm:value` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def record_id(source_path: str, offset: int) -> str:
    """Derive a deterministic record ID from the source path and offset, so it is stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_path}#{offset}').urn}>"


def warc_date(date: datetime) -> str:
    """Format a UTC datetime for a WARC header."""
    return f"{date.year:04d}-{date:%m-%dT%H:%M:%S}Z"


def to_warc_record(
    record: ArcRecord, source_path: str, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize an ARC record as WARC, producing a revisit record if `original` (record_id, url, date) is given."""
    http_head, payload = split_http(record.block)
    headers = {
        "WARC-Type": "revisit" if original else record.warc_type,
        "WARC-Record-ID": record_id(source_path, record.offset),
        "WARC-Date": warc_date(record.date),
    }
    if record.warc_type != "warcinfo":
        headers |= {
            "WARC-Target-URI": record.url,
            "WARC-Payload-Digest": digest(payload),
        }
        if record.ip_address.strip("0.-"):
            headers["WARC-IP-Address"] = record.ip_address
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    block = http_head if original else record.block
    headers |= {
        f"ARC-{name}": value for name, value in record.extra.items() if value != "-"
    }
    mime_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    headers |= {
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http;msgtype=response" if http_head else mime_type,
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def _parse_arc_header(line: bytes, version: int) -> tuple[dict, int] | None:
    """Parse a header line into its fields and declared block length, or return None if it is invalid."""
    if not (match := _ARC_LINES[version].fullmatch(line)):
        return None
    url, *raw_fields, length = match.groups()
    ip_address, timestamp, content_type, *extra = (
        " ".join(value.decode("latin-1").split()) for value in raw_fields
    )
    try:
        date = datetime(
            int(timestamp[:4]),
            *(int(timestamp[i : i + 2] or 0) for i in range(4, 14, 2)),
            tzinfo=UTC,
        )
    except ValueError:
        return None
    fields = {
        "url": quote(url, _URI_CHARACTERS),
        "ip_address": ip_address,
        "date": date,
        "content_type": content_type,
    }
    return fields | {"extra": dict(zip(ARC_EXTRA_FIELDS[version], extra))}, int(length)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes, or fewer at EOF. Reads are chunked because a corrupt length can be very large."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
