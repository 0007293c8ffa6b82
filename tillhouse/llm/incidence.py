"""Per-task kernels for blocks of the document-by-shingle incidence matrix. `jaccard` orchestrates the partitioning.

Matrix entries are shuffled in packed form: each row holds a `block` number and the `ids` and `columns` of many entries
as raw integer buffers.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    is_first_occurrence,
    list_array,
    mixed,
    counts_to_offsets,
    local_indices,
    run_offsets,
    slice_by_budget,
    stable_argsort,
    segment_sums,
    slice_by_bytes,
    factorize_rows,
)
from tillhouse.llm.words import TokenizedTexts, split_words

PACKED_ENTRIES_SCHEMA = "block long, ids binary, columns binary"
SLICE_BYTES = 2**18
PACKING_BYTES = 4 * 2**20

# Ranks sort columns from rare to frequent. Bit layout: 6 for the frequency class, 25 for the block, 32 for the hash.
CLASS_SHIFT = 57
MAX_BLOCKS = 2**25
HOT_CLASS = 63

# Approximate per-pair speedup of dense over sparse multiplication. Both operate on panels of bounded size.
DENSE_SPEEDUP = 256
PANEL_CELLS = 2**20


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, each stored as a text index and the ids of its words."""

    words: TokenizedTexts
    texts: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(cls, word_lists: pa.Array, width: int) -> Self:
        """Build shingles, deduplicated by exact words, not by hash. A text under `width` words yields one shingle."""
        words = TokenizedTexts.from_lists(word_lists).padded(width)
        text_indices, starts = words.windows(width)
        is_first = is_first_occurrence(
            factorize_rows([text_indices, *words.members(starts, width)])
        )
        return cls(
            words, text_indices[is_first], words.members(starts[is_first], width)
        )

    def sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        return np.bincount(self.texts, minlength=len(self.words.counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is consistent across tasks."""
        word_hashes = self.words.distinct_hashes()
        hashes = np.zeros(len(self.texts), np.uint64)
        for word_ids in self.members:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes.take(word_ids)
        return mixed(hashes).view(np.int64)


def lowercase_words(texts: pa.Array) -> pa.Array:
    """Split each text into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def spread(ids: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each document id, to partition rows evenly regardless of the id distribution."""
    return (mixed(ids) >> np.uint64(1)).view(np.int64)


def slice_text_batch(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices containing about `max_bytes` of `text` each."""
    return (batch[span] for span in slice_by_bytes(batch["text"], max_bytes))


def fingerprint_documents(documents: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Compute each document's shingle count and fingerprint. Identical word sequences have the same fingerprint."""
    words = lowercase_words(documents["text"])
    ids = documents["id"].to_numpy()
    sequences = (
        pc.binary_join(words, pa.scalar(" ", documents["text"].type))
        .fill_null("")
        .cast(pa.large_binary())
    )
    fingerprints = [
        hashlib.blake2b(sequence, digest_size=16).digest()
        for sequence in sequences.to_pylist()
    ]
    sizes = Shingles.of(words, width).sizes()
    return pa.record_batch(
        {"id": ids, "spread": spread(ids), "size": sizes, "fingerprint": fingerprints}
    )


def partition_entries_by_column(
    documents: pa.RecordBatch, width: int, num_blocks: int, hot_keys: np.ndarray
) -> pa.RecordBatch:
    """Partition the documents' matrix entries into blocks by column (shingle hash).

    Columns in `hot_keys` are salted to avoid skew: their entries are partitioned by document into blocks with negative
    numbers, and each such column is identified by its index in `hot_keys`.
    """
    ids, hashes = [], []
    for batch in slice_text_batch(documents):
        shingles = Shingles.of(lowercase_words(batch["text"]), width)
        ids.append(batch["id"].to_numpy().take(shingles.texts))
        hashes.append(shingles.hashes())
    ids = np.concatenate(ids)
    hashes = np.concatenate(hashes)
    block_ids = (hashes >> 32) % num_blocks
    columns = hashes.astype(np.uint32)
    if len(hot_keys):
        hot_indices = pc.index_in(hashes, pa.array(hot_keys)).fill_null(-1).to_numpy()
        salted = np.flatnonzero(hot_indices >= 0)
        block_ids[salted], columns[salted] = (
            -1 - spread(ids[salted]) % num_blocks,
            hot_indices[salted],
        )
    return _pack_entries(block_ids, ids, columns)


def partition_shared_entries_by_row(
    column_block: pa.Table, num_blocks: int
) -> pa.Table:
    """Repartition entries by row (document), replacing each column id with its rank.

    Non-hot columns with a single entry are dropped because they cannot contribute to any overlap.
    """
    block_id = column_block["block"][0].as_py()
    ids = _unpack_entries(column_block["ids"], np.int64)
    columns = _unpack_entries(column_block["columns"], np.uint32)
    if block_id < 0:
        ranks = HOT_CLASS << CLASS_SHIFT | columns.astype(np.int64)
    else:
        order = stable_argsort(columns)
        frequencies = np.empty(len(columns), np.int64)
        run_lengths = np.diff(run_offsets(columns[order]))
        frequencies[order] = np.repeat(run_lengths, run_lengths)
        shared = np.flatnonzero(frequencies > 1)
        frequency_classes = np.minimum(
            2 * np.log2(frequencies[shared]), HOT_CLASS - 1
        ).astype(np.int64)
        ids = ids[shared]
        ranks = frequency_classes << CLASS_SHIFT | block_id << 32 | columns[shared]
    return pa.table(_pack_entries(spread(ids) % num_blocks, ids, ranks))


def compute_prefixes(
    row_block: pa.Table, documents: pa.Table, threshold_pct: int
) -> pa.Table:
    """Compute the prefix-filter columns for each document with enough shared shingles to reach the threshold.

    A match must share `threshold_pct` percent of the document's shingles, so at least that many entries lie between
    the rarest common column and the end of the row. The columns that satisfy this form the `prefix`. The `family` is
    the column with the largest hash in the same frequency class as the last prefix column: near-duplicates usually
    have the same family, and boilerplate does not determine it.
    """
    sizes = documents["size"].to_numpy()
    rows = (
        pc.index_in(_unpack_entries(row_block["ids"], np.int64), documents["id"])
        .fill_null(len(sizes))
        .to_numpy()
    )
    num_shared = np.bincount(rows, minlength=len(sizes) + 1)[:-1]
    is_candidate = 100 * num_shared >= threshold_pct * sizes
    candidate_entries = np.flatnonzero(np.append(is_candidate, False)[rows])
    rows = rows[candidate_entries]
    ranks = _unpack_entries(row_block["columns"], np.int64)[candidate_entries]
    order = np.argsort(ranks)
    ranks = ranks[order[stable_argsort(rows[order])]]
    sizes = sizes[is_candidate]
    num_shared = num_shared[is_candidate]

    lengths = num_shared + 1 + threshold_pct * sizes // -100
    starts = counts_to_offsets(num_shared)[:-1]
    in_cutoff_class = ranks >> CLASS_SHIFT == np.repeat(
        ranks[starts + lengths - 1] >> CLASS_SHIFT, num_shared
    )
    return pa.table(
        {
            **{
                name: documents[name].filter(is_candidate)
                for name in ("id", "size", "copies")
            },
            "shared": num_shared,
            "family": np.maximum.reduceat(np.where(in_cutoff_class, ranks, 0), starts),
            "prefix": list_array(
                ranks[local_indices(num_shared) < np.repeat(lengths, num_shared)],
                lengths,
            ),
        }
    )


def find_similar_pairs(
    tile: pa.Table, width: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact Jaccard similarity of the pairs in a tile that meet the threshold.

    A tile of the matrix product holds documents from two row blocks, distinguished by `is_left`, or from a single block
    paired with itself.
    """
    shingles = Shingles.of(lowercase_words(tile["text"].combine_chunks()), width)
    columns = factorize_rows(shingles.members)
    sizes = shingles.sizes()
    is_left = tile["is_left"].to_numpy()
    on_diagonal = tile["left"][0] == tile["right"][0]
    side_masks = is_left, is_left if on_diagonal else ~is_left
    overlaps = _sparse_matmul(
        *((columns[mask[shingles.texts]], sizes[mask]) for mask in side_masks)
    )
    left, right = map(np.flatnonzero, side_masks)
    is_similar = (100 + threshold_pct) * overlaps >= threshold_pct * (
        sizes[left, None] + sizes[right]
    )
    matches = np.nonzero(np.triu(is_similar, 1) if on_diagonal else is_similar)
    src, dst = left[matches[0]], right[matches[1]]
    return src, dst, overlaps[matches] / (sizes[src] + sizes[dst] - overlaps[matches])


def summarise_links(tile: pa.Table, width: int, threshold_pct: int) -> pa.Table:
    """Return each matched document's component root (smallest reachable id) and match count within the tile."""
    tile = tile.sort_by("id")
    src, dst, _ = find_similar_pairs(tile, width, threshold_pct)
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    degrees = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = np.flatnonzero(roots[src] != roots[dst])
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    matched = np.flatnonzero(degrees)
    return pa.table(
        {"id": ids[matched], "root": ids[roots[matched]], "links": degrees[matched]}
    )


def _sparse_matmul(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute `left @ right.T` for binary matrices given as (column indices in row-major order, entries per row)."""
    shape = (len(left[1]), len(right[1]))
    num_cols = int(max(left[0].max(initial=0), right[0].max(initial=0))) + 1
    left_counts = np.bincount(left[0], minlength=num_cols)
    right_counts = np.bincount(right[0], minlength=num_cols)
    pair_counts = left_counts * right_counts
    overlaps = np.zeros(shape, np.int64)
    is_dense = pair_counts * DENSE_SPEEDUP > overlaps.size
    is_sparse = ~is_dense & (pair_counts > 0)

    lhs = _SparseColumnIndex(*left, is_dense, left_counts)
    rhs = _SparseColumnIndex(*right, is_dense, right_counts)
    for panel in slice_by_budget(np.full(is_dense.sum(), sum(shape)), PANEL_CELLS):
        overlaps += (lhs.dense(panel) @ rhs.dense(panel).T).astype(np.int64)
    lhs = _SparseColumnIndex(*left, is_sparse, left_counts)
    rhs = _SparseColumnIndex(*right, is_sparse, right_counts)
    for panel in slice_by_budget(pair_counts[is_sparse], PANEL_CELLS):
        match_counts = np.repeat(rhs.counts[panel], lhs.counts[panel])
        match_offsets = np.repeat(rhs.offsets[panel], lhs.counts[panel])
        right_rows = rhs.rows[
            np.repeat(match_offsets, match_counts) + local_indices(match_counts)
        ]
        np.add.at(
            overlaps.ravel(),
            np.repeat(lhs.rows_of(panel), match_counts) * shape[1] + right_rows,
            1,
        )
    return overlaps


class _SparseColumnIndex:
    """Selected columns of a sparse binary matrix, stored as row indices per column (CSC format)."""

    def __init__(
        self,
        columns: np.ndarray,
        sizes: np.ndarray,
        col_mask: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        mask = col_mask[columns]
        self.height = len(sizes)
        self.counts = counts[col_mask]
        self.offsets = counts_to_offsets(counts[col_mask])
        self.rows = np.repeat(np.arange(len(sizes)), segment_sums(mask, sizes))[
            stable_argsort(columns[mask])
        ]

    def rows_of(self, panel: slice) -> np.ndarray:
        return self.rows[self.offsets[panel.start] : self.offsets[panel.stop]]

    def dense(self, panel: slice) -> np.ndarray:
        counts = self.counts[panel]
        matrix = np.zeros((self.height, len(counts)), np.float32)
        matrix[self.rows_of(panel), np.repeat(np.arange(len(counts)), counts)] = 1
        return matrix


def _pack_entries(
    block_ids: np.ndarray, ids: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    order = stable_argsort(block_ids + MAX_BLOCKS)
    offsets = run_offsets(block_ids[order])
    packed = {
        "ids": binary_array(ids[order], offsets),
        "columns": binary_array(columns[order], offsets),
    }
    return pa.record_batch({"block": block_ids[order[offsets[:-1]]], **packed})


def _unpack_entries(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flat_bytes(packed.combine_chunks()).view(dtype)
