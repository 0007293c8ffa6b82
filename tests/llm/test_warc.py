"""Tests for lossless WARC round trips, format compliance and corruption reporting. All archives are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from tests.building import frame
from tests.llm.prose import generate_text
from tillhouse.llm.frames import BROADCAST_BYTES_SETTING
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.llm.warc_format import read_records

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2024-05-01T10:00:00Z\r\n"
    b"WARC-Target-URI: http://a.example/\r\nNote: folded\r\n over two lines\r\n"
    b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % base64.b32encode(hashlib.sha1(b"hello").digest())


def parse_archive(archive):
    return list(read_records(io.BytesIO(archive), len(archive)))


def skippable(magic, content):
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_round_trip_with_revisits_and_edge_case_rows(
    spark, tmp_path, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_SETTING: broadcast_bytes})
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_text = generate_text(0, 500_000)
    rows = [
        (3, "u", at_threshold),
        (2, "u", at_threshold),
        (2, "u", at_threshold),
        (None, "u", at_threshold),
        (4, None, below_threshold),
    ]
    rows += [
        (5, "a b\r\nc", below_threshold),
        (6, "", None),
        (7, "u", ""),
        (8, "u", long_text),
        (9, "u", "\r\n\r\nWARC/1.1\0"),
    ]
    write_warc(
        frame(spark, PAGE_SCHEMA, *rows).selectExpr("*", "1 AS digest", "2 AS key"),
        str(tmp_path / "warc"),
    )
    actual_df = read_warc(spark, str(tmp_path / "warc")).selectExpr(
        "bigint(headers['page-id'])",
        "headers['warc-target-uri']",
        "string(payload)",
        "headers['refers-to-page-id']",
    )
    expected = [
        (3, "u", "", "2"),
        (6, "about:blank", "", None),
        *((*row, None) for row in rows[1:4] + rows[7:]),
    ]
    expected += [
        (4, "about:blank", below_threshold, None),
        (5, "a%20b%0D%0Ac", below_threshold, None),
    ]
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)


def test_archives_have_a_dictionary_and_one_frame_per_record(spark, tmp_path):
    rows = [(page_id, "u", generate_text(page_id % 290, 300)) for page_id in range(300)]
    write_warc(
        frame(spark, PAGE_SCHEMA, *rows).coalesce(1),
        str(tmp_path / "a b"),
        archive_bytes=100_000,
    )
    records = read_warc(spark, str(tmp_path / "a b")).collect()
    archives = {
        path.name: path.read_bytes() for path in (tmp_path / "a b").glob("*.warc.zst")
    }
    assert len(records) == 300 and len(archives) > 1
    for record in records:
        archive = archives[record.path.rpartition("/")[2]]
        magic, length = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + length])
        )
        content = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[record.offset :][: record.length]
        )
        assert (
            magic == 0x184D2A5D
            and content.startswith(b"WARC/1.1\r\n")
            and record.payload in content
        )

    page_id_by_record_id = {
        record.headers["warc-record-id"]: record.headers["page-id"]
        for record in records
    }
    revisits = [
        record.headers for record in records if record.headers["warc-type"] == "revisit"
    ]
    assert sorted(
        int(page_id_by_record_id[headers["warc-refers-to"]]) for headers in revisits
    ) == list(range(10))
    streamed_records = read_warc(
        spark, str(tmp_path / "a b"), whole_file_bytes=0
    ).collect()
    assert sorted(streamed_records, key=lambda row: row[:2]) == sorted(
        records, key=lambda row: row[:2]
    )


def test_reads_uncompressed_dictionary_extension_frames_and_folded_headers():
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(seed, 20).encode() for seed in range(200)]
    )
    compressed = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    archive = (
        skippable(0x184D2A5D, dictionary.as_bytes())
        + compressed
        + skippable(0x184D2A51, b"index")
        + compressed
    )
    actual = [
        (record.payload, record.headers["note"]) for record in parse_archive(archive)
    ]
    assert actual == [(b"hello", "folded over two lines")] * 2
    assert parse_archive(compressed)[0].error


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"WARC/9.9", "not a WARC header"),
        (b"Note: ", b"Note ", "not a WARC header"),
        (b"WARC-Record-ID", b"Other", "warc-record-id is missing"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri is missing"),
        (b"T10:00:00Z", b" 10 o'clock", "warc-date is not a UTC time"),
        (b"Length: 5", b"Length: 6", "content-length does not match the frame"),
        (b"hello\r\n\r\n", b"hello", "content-length does not match the frame"),
        (RECORD, RECORD + RECORD, "content-length does not match the frame"),
        (b"hello", b"jello", "warc-block-digest does not match"),
    ],
)
def test_reports_invalid_record_between_valid_records(old, new, error):
    archive = b"".join(
        map(zstandard.compress, [RECORD, RECORD.replace(old, new), RECORD])
    )
    assert [record.error for record in parse_archive(archive)] == [None, error, None]


def test_reader_resumes_after_corruption_and_accounts_for_every_byte():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    archive = (
        valid_frame
        + valid_frame[:-1]
        + b"?"
        + valid_frame
        + b"noise" * 5000
        + valid_frame
        + valid_frame[:40]
    )
    records = parse_archive(archive)
    assert [record.error is None for record in records] == [
        True,
        False,
        True,
        False,
        True,
        False,
    ]
    assert sum(record.length for record in records) == len(archive)


def test_empty_table(spark, tmp_path):
    write_warc(frame(spark, PAGE_SCHEMA), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
