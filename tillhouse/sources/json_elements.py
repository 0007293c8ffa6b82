"""Split JSON files of any size into their top-level array elements, buffering one element at a time.

This module only tracks string boundaries and nesting depth. JSON validation is left to Spark's parser.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

ELEMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "element": pa.binary(),
        "fault": pa.string(),
    }
)
WHITE_SPACE = b" \t\r\n"
# The largest value that Spark can parse. Larger elements are not buffered.
MAX_ELEMENT_BYTES = 128 * 2**20
BATCH_BYTES = 8 * 2**20

# An (element bytes, error code) pair. `too_long` applies to one element, `bad_json` to the whole file.
ElementResult = tuple[bytes | None, str | None]


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ordered file chunks to `ELEMENT_SCHEMA` rows. An empty array yields null `element` and `fault`."""
    rows, batch_bytes = [], 0
    for file_key, file_chunks in groupby(
        _concat_chunks_by_file(batches), itemgetter(0)
    ):
        for element, error in split_elements(map(itemgetter(1), file_chunks)):
            rows.append((*file_key, element, error))
            batch_bytes += len(file_key[0]) + len(element or b"")
            if batch_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), ELEMENT_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), ELEMENT_SCHEMA)


def split_elements(chunks: Iterable[bytes]) -> Iterator[ElementResult]:
    """Yield the array elements of one file. A non-array file is treated as a single element."""
    segments = _split_top_level(chunks)
    segment, delimiter = next(segments)
    if (segment, delimiter) != (b"", b"["):
        yield (None, "bad_json") if delimiter else _to_element_result(segment)
        return
    for index, (segment, delimiter) in enumerate(segments):
        if delimiter != b"," and (delimiter != b"]" or next(segments) != (b"", b"")):
            yield None, "bad_json"
            return
        yield (
            (None, None)
            if (index, segment, delimiter) == (0, b"", b"]")
            else _to_element_result(segment)
        )


def _to_element_result(segment: bytes | None) -> ElementResult:
    return segment, "too_long" if segment is None else None


def _split_top_level(chunks: Iterable[bytes]) -> Iterator[tuple[bytes | None, bytes]]:
    """Yield a (preceding segment, delimiter) pair at each top-level delimiter and at the end of the file.

    Segments are trimmed, or None if oversized. The delimiters of a top-level array are its brackets and commas.
    After a top-level object, any further bracket counts as a delimiter.
    """
    buffer, segment_bytes, depth, quote_count, is_array = [], 0, 0, 0, None

    def build_segment(tail: bytes) -> bytes | None:
        return (
            b"".join([*buffer, tail]).strip(WHITE_SPACE)
            if segment_bytes + len(tail) <= MAX_ELEMENT_BYTES
            else None
        )

    for chunk in chunks:
        masked = np.frombuffer(
            chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        offsets = np.flatnonzero(np.isin(masked, list(b'"[]{},'), kind="sort"))
        is_quote = masked[offsets] == ord('"')
        offsets = offsets[~is_quote & ((quote_count + np.cumsum(is_quote)) % 2 == 0)]
        depth_deltas = np.isin(masked[offsets], list(b"[{")).astype(np.int64) - np.isin(
            masked[offsets], list(b"]}")
        )
        depth_after = depth + np.cumsum(depth_deltas)
        is_delimiter = depth_after - depth_deltas <= 0
        if is_array is None and len(offsets):
            is_array = is_delimiter[0] = masked[offsets[0]] == ord("[")
        if is_array:
            is_delimiter |= (depth_after <= 0) | (
                (depth_after == 1) & (depth_deltas == 0)
            )

        start = 0
        for offset in offsets[is_delimiter].tolist():
            yield build_segment(chunk[start:offset]), chunk[offset : offset + 1]
            buffer, segment_bytes, start = [], 0, offset + 1
        segment_bytes, depth, quote_count = (
            segment_bytes + len(chunk) - start,
            depth + depth_deltas.sum(),
            quote_count + is_quote.sum(),
        )
        buffer = [*buffer, chunk[start:]] if segment_bytes <= MAX_ELEMENT_BYTES else []
    yield build_segment(b""), b""


def _concat_chunks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Concatenate each file's chunks within a batch, keyed by path and modification time."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            file_key = batch["path"][start].as_py(), batch["modified_at"][start].as_py()
            yield file_key, b"".join(
                batch["piece"][start:end].to_numpy(zero_copy_only=False)
            )


# Serialize this small module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
