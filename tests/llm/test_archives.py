"""Tests for ARC to WARC conversion, using synthetic archives, some of them deliberately corrupted."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest

from placewright.llm.archive_formats import (
    ArcRecord,
    CorruptSegment,
    to_warc_record,
    parse_arc,
    parse_warc,
)
from placewright.llm.archives import convert_arc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    url, block, date="19961104142103", version=1, content_type="text/html", length=None
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(*records, version=1):
    block = f"{version} 0 Made Up\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    return make_arc_record(
        "filedesc://old.arc", block, version=version, content_type="text/plain"
    ) + b"".join(records)


def parse_arc_bytes(content):
    return list(parse_arc(io.BytesIO(content)))


@pytest.mark.parametrize("version", [1, 2])
def test_parses_record_by_declared_length_and_maps_headers_to_warc(version):
    payload = (
        b"\x00\xff\n"
        + make_arc_record("http://decoy.invalid/", b"no record", version=version)
        + b"WARC/1.1\r\n\r\n"
    )
    page = make_arc_record(
        "http://a.invalid/two words",
        HTTP_HEADER + payload,
        version=version,
        content_type="text/html; charset=x",
    )
    file_header, capture = parse_arc_bytes(make_arc_file(page, version=version))
    ((headers, block),) = parse_warc(io.BytesIO(to_warc_record(capture, "old.arc")))
    assert file_header.warc_type == "warcinfo" and block == HTTP_HEADER + payload
    assert headers.pop("warc-record-id").startswith("<urn:uuid:")
    assert headers.get("arc-result-code") == {1: None, 2: "200"}[version]
    assert {
        name: value for name, value in headers.items() if not name.startswith("arc-")
    } == {
        "warc-type": "response",
        "warc-date": "1996-11-04T14:21:03Z",
        "warc-target-uri": "http://a.invalid/two%20words",
        "warc-ip-address": "192.0.2.7",
        "warc-payload-digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "warc-block-digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "content-type": "application/http;msgtype=response",
        "content-length": str(len(block)),
    }


def test_parses_concatenated_files_with_mixed_versions_and_non_http_records():
    dns_record = make_arc_record("dns:a.invalid", b"A", date="200001020304")
    ftp_record = make_arc_record("ftp://a.invalid/", b"", version=2)
    records = parse_arc_bytes(
        make_arc_file(dns_record) + make_arc_file(ftp_record, version=2)
    )
    assert [record.warc_type for record in records] == [
        "warcinfo",
        "response",
        "warcinfo",
        "resource",
    ]
    assert records[1].date == datetime(2000, 1, 2, 3, 4, tzinfo=UTC)


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk\nmore junk\n", "bad header line"),
        (
            make_arc_record("http://b.invalid/", b"text", date="19961399000000"),
            "bad header line",
        ),
        (
            make_arc_record("http://b.invalid/", b"longer\nthan declared", length=3),
            "wrong declared length",
        ),
    ],
)
def test_parsing_resumes_after_corrupt_segment(damaged, problem):
    _, corrupt_segment, next_record = parse_arc_bytes(
        make_arc_file(damaged, make_arc_record("http://c.invalid/", b"sound"))
    )
    assert (
        corrupt_segment == CorruptSegment(len(make_arc_file()), problem)
        and next_record.block == b"sound"
    )


def test_truncated_arc_keeps_complete_records_and_truncated_warc_raises():
    content = make_arc_file(make_arc_record("http://a.invalid/", b"cut", length=10**14))
    assert [type(record) for record in parse_arc_bytes(content)] == [
        ArcRecord,
        CorruptSegment,
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(
            parse_warc(
                io.BytesIO(to_warc_record(parse_arc_bytes(content)[0], "old.arc")[:-9])
            )
        )


def test_preserves_payloads_and_writes_large_duplicates_as_revisits(
    spark, as_if_large, tmp_path
):
    source_dir = tmp_path / "old files"
    target_dir = tmp_path / "new files"
    (source_dir / "deeper").mkdir(parents=True)
    payloads = {
        "empty": b"",
        "small": b"s" * 99,
        "large": b"l" * 100,
        "huge": bytes(range(256)) * 30_000,
    }

    def make_captures(site, date, version):
        return [
            make_arc_record(
                f"http://{site}/{name}", HTTP_HEADER + payload, date, version
            )
            for name, payload in payloads.items()
        ]

    (source_dir / "same.arc").write_bytes(
        make_arc_file(*make_captures("later", "20050101000000", 1) * 2, b"junk\n")
    )
    members = [
        make_arc_file(version=2),
        *make_captures("first", "19990101000000", 2),
        *make_captures("tied", "19990101000000", 2),
    ]
    (source_dir / "deeper" / "same.arc.gz").write_bytes(
        b"".join(map(gzip.compress, members)) + gzip.compress(b"cut")[:12]
    )

    report = convert_arc(spark, str(source_dir), str(target_dir)).collect()
    with pytest.raises(FileExistsError):
        convert_arc(spark, str(source_dir), str(target_dir))
    file_stats = {
        (row.records, row.revisits, *[segment.problem for segment in row.damage])
        for row in report
    }
    assert file_stats == {(9, 4, "bad header line"), (9, 2, "broken compression")}

    records = read_warc(spark, str(target_dir)).collect()
    records_by_id = {row.record_id: row for row in records}
    assert len(records_by_id) == len(records) == 18
    for row in (row for row in records if row.record_type != "warcinfo"):
        site, name = row.url.split("/")[2:]
        assert (
            row.payload_digest == f"sha256:{hashlib.sha256(payloads[name]).hexdigest()}"
        )
        if site != "first" and name in ("large", "huge"):
            assert (row.record_type, row.payload, records_by_id[row.refers_to].url) == (
                "revisit",
                b"",
                f"http://first/{name}",
            )
        else:
            assert (row.record_type, row.payload, row.refers_to) == (
                "response",
                payloads[name],
                None,
            )
    first_members = [
        zlib.decompressobj(wbits=31).decompress(path.read_bytes())
        for path in target_dir.iterdir()
    ]
    assert [member.count(b"WARC/1.1") for member in first_members] == [1, 1]


def test_directory_without_archives_returns_no_rows(spark, tmp_path):
    assert convert_arc(spark, str(tmp_path), str(tmp_path / "new")).collect() == []
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
