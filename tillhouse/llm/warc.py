"""Write web pages to Zstandard-compressed WARC archives, and read those archives into a DataFrame of records."""

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import column, fits_broadcast, text_column
from tillhouse.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGICS,
    Record,
    read_records,
    serialize_record,
    build_skippable_frame,
)
from tillhouse.operators.skew import salted_join
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.task_files import open_in_task
from tillhouse.warehouse.files import FileSystem

Item = TypeVar("Item")

EXTENSION = ".warc.zst"
# The standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 2**16
DICTIONARY_SAMPLE_BYTES = 2**20
BUFFER_BYTES = 4 * 2**20
BATCH_BYTES = 8 * 2**20

HEADERS_TYPE = pa.map_(pa.string(), pa.string())
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": HEADERS_TYPE,
        "http_headers": HEADERS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read the records of all `.warc.zst` files under `path`, using one task per file or group of small files.

    Each file's dictionary is loaded from its leading skippable frame, if present, and each subsequent frame is decoded
    as one record. A row contains the file `path`, the frame's `offset` and `length`, `headers` and `http_headers` maps
    with lowercase keys, and the raw `payload`.

    The version, mandatory fields, date, content length and digests are validated. A failure produces a row with its
    location and an `error`, and reading continues, so no data is silently dropped. Empty files and directories produce
    no records.

    Spark loads files of up to `whole_file_bytes` in full. Larger files produce the same rows but are streamed through
    Arrow's file systems, so a task holds at most that many bytes plus one record.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    is_small = col("length") <= whole_file_bytes
    small_files_df = files_df.where(is_small).select(
        "path", "_metadata.file_path", "length", "content"
    )
    large_files_df = files_df.where(~is_small).select(
        "path", "_metadata.file_path", "length", lit(None).cast("binary")
    )
    return small_files_df.union(large_files_df).mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one record per page to a new directory, in archives of about `archive_bytes` that embed their dictionary.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the smallest key becomes a response record, and the others become revisit records that refer to it
    and have no payload. Keys are stored in the `Page-ID` and `Refers-To-Page-ID` fields.

    Every row produces a record: rows that repeat the smallest key or have a null key are responses. A null or empty
    URL is written as `about:blank`, and whitespace and control characters in URLs are percent-encoded. Other columns
    are not read, and empty input produces one empty archive.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(column(html).cast("string"), lit("")).cast("binary")
    payloads_df = pages_df.select(
        column(key).alias("key"),
        text_column(url).alias("url"),
        payload.alias("payload"),
    )
    payloads_df = payloads_df.withColumns(
        {"size": octet_length("payload"), "digest": sha2("payload", 256)}
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in _compress_archives(records, archive_bytes):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # Spark's text writer writes bytes unchanged and commits each task once, on any file system. Use an empty
    # skippable frame as the line separator so that readers ignore it.
    line_separator = build_skippable_frame(SKIPPABLE_MAGICS[0], b"").decode()
    archives_df = _deduplicate_payloads(payloads_df, min_revisit_bytes).mapInArrow(
        build_archives, "archive binary"
    )
    writer = archives_df.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=line_separator)

    fs = FileSystem(pages_df.sparkSession, output_dir)
    paths = [
        f"{output_dir}/{name}"
        for name in fs.names_in(output_dir)
        if name.endswith(".txt")
    ]
    run_concurrently(
        pages_df.sparkSession,
        lambda path: fs.rename(path, path.removesuffix(".txt") + EXTENSION),
        paths,
    )


def _deduplicate_payloads(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` key to revisit rows and clear their payloads. Only digests are aggregated, never payloads."""
    digest_groups = df.where(col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates_df = digest_groups.agg(
        F.min("key").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    originals_df = materialize(duplicates_df.drop("pages"))
    if fits_broadcast(originals_df):
        joined_df = df.join(broadcast(originals_df), "digest", "left")
    else:
        joined_df = salted_join(df, originals_df, "digest")
    flagged_df = joined_df.withColumn(
        "original", expr("if(key <> original, original, NULL)")
    )
    return flagged_df.withColumn("payload", expr("if(original IS NULL, payload, X'')"))


def _build_page_record(
    date: str,
    key: object,
    url: str | None,
    payload: bytes,
    size: int,
    digest: str,
    original: object,
) -> bytes:
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, key, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(date, original, digest) if is_revisit else None
        ),
        "Page-ID": _escape_header_value(key),
        "Refers-To-Page-ID": _escape_header_value(original),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return serialize_record(fields, http_header.encode() + payload)


def _make_record_id(date: str, key: object, digest: str) -> str:
    """Build a deterministic record ID that is stable across task retries and that revisits can derive independently."""
    hash_bytes = hashlib.sha1(f"{date} {key} {digest}".encode()).digest()
    return f"<{uuid.UUID(bytes=hash_bytes[:16], version=5).urn}>"


def _escape_header_value(value: object) -> str | None:
    return (
        None
        if value is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))
    )


def _compress_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield complete archives. The dictionary is trained on the first records, and omitted if there are too few."""
    sample = next(_batch_by_size(records, len, DICTIONARY_SAMPLE_BYTES), [])
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, sample, k=1024, d=8, level=COMPRESSION_LEVEL
        )
        dictionary_frame = build_skippable_frame(
            DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    for frames in _batch_by_size(
        map(compressor.compress, itertools.chain(sample, records)), len, archive_bytes
    ):
        yield b"".join([dictionary_frame, *frames])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, uri, size, content in zip(*batch.columns):
            file = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_in_task(uri.as_py())
            )
            with io.BufferedReader(file, BUFFER_BYTES) as archive:
                for records in _batch_by_size(
                    read_records(archive, size.as_py()),
                    _estimate_record_size,
                    BATCH_BYTES,
                ):
                    yield pa.record_batch(
                        [[path.as_py()] * len(records), *map(list, zip(*records))],
                        RECORD_SCHEMA,
                    )


def _estimate_record_size(record: Record) -> int:
    return 1024 + len(record.payload or b"")


def _batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
