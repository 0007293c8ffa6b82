r"""Split texts into the pre-tokens that byte-level BPE encodes independently.

Boundaries are computed for a whole batch from each byte's character class, and match the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tillhouse.llm.arrays import local_indices

LETTER, NUMBER, WHITE, OTHER = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", WHITE: r"\s"}

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pretoken_offsets(
    data: np.ndarray, text_offsets: np.ndarray, reserved_spans: np.ndarray
) -> np.ndarray:
    """Return the start offset of each pre-token in a batch's UTF-8 bytes, followed by the final end offset.

    Each (start, stop) row of `reserved_spans` is a single pre-token and acts as an end of text for the bytes before it.
    """
    hard_boundaries = np.zeros(len(data) + 3, bool)
    hard_boundaries[text_offsets] = hard_boundaries[reserved_spans] = hard_boundaries[
        len(data) :
    ] = True
    classes = _classify_bytes(data)
    is_whitespace = classes == WHITE

    boundaries = hard_boundaries[: len(data) + 1].copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next pre-token.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1]
        & ~is_whitespace[1:]
        & ~hard_boundaries[1 : max(len(data), 1)]
    )
    boundaries[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(3):
        last_whitespace -= _is_continuation_byte(data[last_whitespace])
    boundaries[last_whitespace] = True

    apostrophes = np.flatnonzero(boundaries[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True

    inner_lengths = reserved_spans[:, 1] - reserved_spans[:, 0] - 1
    boundaries[
        np.repeat(reserved_spans[:, 0] + 1, inner_lengths)
        + local_indices(inner_lengths)
    ] = False
    return np.flatnonzero(boundaries)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii_indices] = np.repeat(
        _classify_code_points(unique_code_points)[inverse], byte_widths
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizers library, since its Unicode version may differ from Python's."""
    characters = "".join(map(chr, code_points))
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(characters)
        classes[np.searchsorted(code_points, list(map(ord, matching_chars)))] = (
            char_class
        )
    return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
