"""Byte-level BPE encoding and decoding, using dynamic programming over prefixes instead of iterative merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes yields the same two tokens. A suffix automaton lists the candidate tokens that end a prefix,
and exactly one of them is compatible with the last token of the bytes before it. That token is stored for every prefix,
and backtracking from the end recovers the token ids. Encoding runs in linear time and requires no shuffle.
"""

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    binary_array,
    byte_lengths,
    flat_bytes,
    list_array,
    list_lengths,
    mixed,
    counts_to_offsets,
    slice_by_budget,
    struct_array,
    segment_sums,
)
from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.frames import column, map_texts, text_column, with_struct_fields
from tillhouse.llm.pretokens import pretoken_offsets

# Pre-tokens are deduplicated within each slice of this many bytes, so each distinct one is encoded once.
SLICE_BYTES = 4 * 2**20
# Pre-tokens are encoded in vectorized chunks of this many bytes. Very long ones are faster to encode individually.
CHUNK_BYTES = 2**19
LONG_PRETOKEN_BYTES = 256
PAIR_CACHE_SIZE = 2**19

# Tokenizer files store these bytes as their Latin-1 characters. The other bytes map to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(
    documents: DataFrame, tokenizer: "BytePairTokenizer", text: str = "text"
) -> DataFrame:
    """Add a `token_ids` column with the encoding of each full text, replacing any existing column of that name.

    Null or empty text produces no tokens. Special token strings are encoded as their special token ids. Rows are
    encoded independently, so duplicates are preserved and empty input produces empty output.
    """
    return documents.withColumn(
        "token_ids",
        map_texts(text_column(text), tokenizer.encode, "array<int>", SLICE_BYTES),
    )


def decode(
    documents: DataFrame, tokenizer: "BytePairTokenizer", token_ids: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the text of each token id array, replacing any existing column of that name.

    Special tokens are included. A null array decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return documents.withColumn("decoded", decode_udf(column(token_ids)))


def round_trip(
    documents: DataFrame, tokenizer: "BytePairTokenizer", text: str = "text"
) -> DataFrame:
    """Apply `encode` and `decode` in a single UDF to avoid serializing the token ids back to Python."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return struct_array(token_ids=ids, decoded=tokenizer.decode(ids))

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        documents, map_texts(text_column(text), encode_and_decode, schema, SLICE_BYTES)
    )


class BytePairTokenizer:
    """A BPE tokenizer with a fixed vocabulary, built from token bytes by id, merges by rank, and special tokens."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special: Mapping[str, int],
    ) -> None:
        self._pairs = _TokenPairValidator(tokens, merges)
        reachable_tokens = [
            token if self._pairs.can_arise(token_id) else b""
            for token_id, token in enumerate(tokens)
        ]
        self._automaton = SuffixAutomaton(reachable_tokens)
        self._special = {
            token.encode(): token_id for token, token_id in special.items()
        }
        vocab = dict(enumerate(tokens)) | {
            token_id: token for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [vocab.get(token_id, b"") for token_id in range(max(vocab) + 2)],
            pa.binary(),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a Hugging Face `tokenizers` JSON file. Raise `ValueError` unless it describes plain byte-level BPE."""
        config = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} does not describe plain byte-level BPE.")
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        to_latin1 = dict(enumerate(non_printable, 0x100))
        vocab = config["model"]["vocab"]
        tokens = [b""] * (max(vocab.values()) + 1)
        for token_text, token_id in vocab.items():
            tokens[token_id] = token_text.translate(to_latin1).encode("latin-1")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        return cls(
            tokens, [(vocab[left], vocab[right]) for left, right in pairs], special
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data = flat_bytes(texts)
        text_offsets = counts_to_offsets(byte_lengths(texts))
        special = self._find_special(data.tobytes(), text_offsets)
        offsets = pretoken_offsets(data, text_offsets, special[:, :2])
        pretokens = binary_array(data, offsets).dictionary_encode()
        distinct = pretokens.dictionary
        indices = pretokens.indices.to_numpy().copy()

        encodings = [
            self._encode_pretokens(distinct[span])
            for span in slice_by_budget(byte_lengths(distinct), CHUNK_BYTES)
        ]
        encodings.append(
            list_array(special[:, 2].astype(np.int32), np.ones(len(special), np.int64))
        )
        indices[np.searchsorted(offsets, special[:, 0])] = len(distinct) + np.arange(
            len(special)
        )
        ids = pa.concat_arrays(encodings).take(indices)
        return list_array(
            ids.flatten(),
            segment_sums(
                list_lengths(ids), np.diff(np.searchsorted(offsets, text_offsets))
            ),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        texts = binary_array(
            flat_bytes(tokens),
            counts_to_offsets(segment_sums(byte_lengths(tokens), list_lengths(ids))),
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _find_special(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return a (start, stop, token id) row for each occurrence of a special token."""
        matches = []
        if present := sorted(
            (token for token in self._special if token in data), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            for start, stop in zip(text_offsets, text_offsets[1:]):
                matches += [
                    (*match.span(), self._special[match[0]])
                    for match in pattern.finditer(data, start, stop)
                ]
        return np.array(matches, np.int64).reshape(-1, 3)

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        is_long = byte_lengths(pretokens) > LONG_PRETOKEN_BYTES
        if not is_long.any():
            return self._encode_side_by_side(pretokens)
        long_encodings = pa.array(
            map(self._encode_one, pretokens.filter(is_long).to_pylist()),
            pa.list_(pa.int32()),
        )
        encodings = pa.concat_arrays(
            [self._encode_side_by_side(pretokens.filter(~is_long)), long_encodings]
        )
        return encodings.take(np.argsort(np.argsort(is_long, kind="stable")))

    def _encode_one(self, pretoken: bytes) -> list[int]:
        lengths = memoryview(self._automaton.lengths)
        shorter = memoryview(self._automaton.shorter)
        last_token = []
        for token in self._automaton.scan_one(pretoken):
            while lengths[token] <= len(last_token) and not self._pairs.compatible(
                last_token[-lengths[token]], token
            ):
                token = shorter[token]
            last_token.append(token)
        ids, end = [], len(last_token)
        while end:
            ids.append(last_token[end - 1])
            end -= lengths[ids[-1]]
        return ids[::-1]

    def _encode_side_by_side(self, pretokens: pa.Array) -> pa.Array:
        """Encode a batch of pre-tokens, vectorizing each step of `_encode_one` across the batch."""
        data = flat_bytes(pretokens)
        sizes = byte_lengths(pretokens)
        lengths = self._automaton.lengths
        last_token = np.empty(len(data), np.int32)
        for bytes_read, positions, ids in self._automaton.scan(data, sizes):
            last_token[positions] = ids
            pending = np.flatnonzero(lengths.take(ids) < bytes_read)
            positions, ids = positions[pending], ids[pending]
            while len(positions):
                rejected = np.flatnonzero(
                    ~self._pairs.all_compatible(
                        last_token[positions - lengths.take(ids)], ids
                    )
                )
                positions = positions[rejected]
                ids = self._automaton.shorter.take(ids[rejected])
                last_token[positions] = ids

        is_token_end = np.zeros(len(data), bool)
        offsets = counts_to_offsets(sizes)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - lengths.take(last_token[positions])
            unfinished = np.flatnonzero(positions >= starts)
            starts = starts[unfinished]
            positions = positions[unfinished]
        return list_array(
            last_token[np.flatnonzero(is_token_end)], segment_sums(is_token_end, sizes)
        )


class _TokenPairValidator:
    """Checks whether two tokens can be adjacent in a valid BPE encoding."""

    def __init__(
        self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int]]
    ) -> None:
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._never = len(merges) + 1
        self._merge_ranks: dict[int, int] = {}
        # Maps each reachable token to the merge that produces it: (rank, left token, right token).
        self._origins = {
            token_id: (-1, token_id, token_id)
            for token, token_id in token_to_id.items()
            if len(token) == 1
        }
        self._remembered: np.ndarray | None = None
        for rank, (left, right) in enumerate(merges):
            if (
                self.can_arise(left)
                and self.can_arise(right)
                and self.compatible(left, right)
            ):
                self._origins[token_to_id[tokens[left] + tokens[right]]] = (
                    rank,
                    left,
                    right,
                )
                self._merge_ranks[left << 31 | right] = rank

    def can_arise(self, token: int) -> bool:
        """Return whether the token is the encoding of its own bytes. Only such tokens can appear in an encoding."""
        return token in self._origins

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the bytes of two adjacent tokens yields the same two tokens.

        Undoes the merges at their boundary, latest first, checking for a cross-boundary merge that would apply earlier.
        Among merges of equal rank, the leftmost applies first.
        """
        rank_limit = self._never
        while self._merge_ranks.get(left << 31 | right, self._never) >= rank_limit:
            (left_rank, _, left_inner), (right_rank, right_inner, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False

    def all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate `compatible` element-wise, memoizing the results in a fixed-size cache."""
        if self._remembered is None:
            self._remembered = np.full(PAIR_CACHE_SIZE, -1, np.int64)
        pairs = left.astype(np.int64) << 31 | right
        slots = mixed(pairs).view(np.int64) & (PAIR_CACHE_SIZE - 1)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            distinct, inverse = np.unique(pairs[misses], return_inverse=True)
            results = np.array(
                [self.compatible(*divmod(pair, 2**31)) for pair in distinct.tolist()]
            )
            entries[misses] = self._remembered[slots[misses]] = (
                distinct << 1 | results
            )[inverse]
        return entries & 1 == 1


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
