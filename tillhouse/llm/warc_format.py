"""Serialize and parse Zstandard-compressed WARC files: an optional dictionary frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for compressed frames, skippable frames and the skippable frame that holds the dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8

# WARC specification requirements for all records, plus the extra fields required by some record types.
SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
HEADER_TERMINATOR = b"\r\n\r\n"

READ_CHUNK_BYTES = 2**13
MAX_RECORD_BYTES = 2**30


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. If `error` is set, only `offset` and `length` are known."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


class FormatError(ValueError):
    """Raised when a frame or WARC record is malformed."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields that are None and adding `Content-Length`."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        [
            "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode(),
            HEADER_TERMINATOR,
            block,
            HEADER_TERMINATOR,
        ]
    )


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    """Build a Zstandard skippable frame, which decompressors ignore."""
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


def read_records(archive: BinaryIO, file_size: int) -> Iterator[Record]:
    """Stream records one at a time from a seekable archive. After corrupt data, reading resumes at the next frame."""
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < file_size:
        try:
            magic, end = _peek_skippable_frame(archive, offset, file_size)
            if magic == DICTIONARY_MAGIC:
                decompressor = _load_decompressor(archive, end)
            elif magic is None:
                content, end = _read_frame(archive, offset, decompressor)
                yield _try_parse_record(content, offset, end - offset)
        except (FormatError, zstandard.ZstdError) as exc:
            end = _find_next_frame(archive, offset + 1, file_size)
            yield Record(offset, end - offset, error=str(exc))
        offset = end


def _peek_skippable_frame(
    archive: BinaryIO, offset: int, file_size: int
) -> tuple[int | None, int]:
    """Return the magic number and end offset of the skippable frame at `offset`, or `(None, offset)` if absent."""
    archive.seek(offset)
    header = archive.read(SKIPPABLE_HEADER_BYTES).ljust(SKIPPABLE_HEADER_BYTES, b"\0")
    magic, length = struct.unpack(SKIPPABLE_HEADER, header)
    if magic not in SKIPPABLE_MAGICS:
        return None, offset
    if (end := offset + SKIPPABLE_HEADER_BYTES + length) > file_size:
        raise FormatError("skippable frame is cut off")
    return magic, end


def _load_decompressor(archive: BinaryIO, end: int) -> zstandard.ZstdDecompressor:
    start = archive.tell()
    dictionary = archive.read(end - start)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _read_frame(archive, start, zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(
    archive: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and end offset. Zstandard verifies size and checksum."""
    archive.seek(offset)
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (compressed := archive.read(READ_CHUNK_BYTES)):
            raise FormatError("frame is cut off")
        content += decoder.decompress(compressed)
        if len(content) > MAX_RECORD_BYTES:
            raise FormatError("record is too large for one row")
    return bytes(content), archive.tell() - len(decoder.unused_data)


def _find_next_frame(archive: BinaryIO, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, READ_CHUNK_BYTES):
        archive.seek(start)
        if (
            magic_index := archive.read(READ_CHUNK_BYTES + len(FRAME_MAGIC)).find(
                FRAME_MAGIC
            )
        ) >= 0:
            return start + magic_index
    return file_size


def _try_parse_record(content: bytes, offset: int, length: int) -> Record:
    try:
        return Record(offset, length, *_parse_record(content))
    except FormatError as exc:
        return Record(offset, length, error=str(exc))


def _parse_record(
    content: bytes,
) -> tuple[dict[str, str], dict[str, str] | None, bytes]:
    raw_header, _, rest = content.partition(HEADER_TERMINATOR)
    version, headers, well_formed = _parse_header_fields(raw_header)
    if version not in SUPPORTED_VERSIONS or not well_formed:
        raise FormatError("not a WARC header")
    for name in (*MANDATORY_FIELDS, *FIELDS_BY_TYPE.get(headers.get("warc-type"), ())):
        if not headers.get(name):
            raise FormatError(f"{name} is missing")
    if not DATE.fullmatch(headers["warc-date"]):
        raise FormatError("warc-date is not a UTC time")
    block = rest.removesuffix(HEADER_TERMINATOR)
    if len(block) == len(rest) or (headers["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise FormatError("content-length does not match the frame")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_header, _, payload = block.partition(HEADER_TERMINATOR)
        _, http_headers, _ = _parse_header_fields(raw_http_header)
    has_full_payload = (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if has_full_payload and "transfer-encoding" not in (http_headers or ()):
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _parse_header_fields(raw_header: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the start line, the fields and whether all field lines are valid. Repeated fields are comma-joined."""
    start_line, *lines = (
        raw_header.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
        .split("\r\n")
    )
    fields, well_formed = {}, True
    for line in lines:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        well_formed = well_formed and bool(colon)
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields, well_formed


def _verify_digest(headers: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field_name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise FormatError(f"{field_name} does not match")
