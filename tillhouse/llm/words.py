"""Whitespace tokenization for batches of texts. A word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import list_lengths, counts_to_offsets, parent_indices


def split_words(texts: pa.Array) -> pa.Array:
    """Split each text into a list of words. Texts with no words become null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def count_words(texts: pa.Array) -> pa.RecordBatch:
    """Return each distinct `word` in the texts with its `count`."""
    return pa.RecordBatch.from_arrays(
        split_words(texts).flatten().value_counts().flatten(), ["word", "count"]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. `ids` holds their indices into `distinct`, in text order."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize the texts. Null texts have no words."""
        return cls.from_lists(split_words(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> Self:
        """Dictionary-encode the word lists returned by `split_words`."""
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), list_lengths(word_lists)
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across tasks."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def padded(self, min_length: int) -> Self:
        """Return a copy with texts right-padded to `min_length` using empty words. Texts with no words stay empty."""
        pad_counts = np.where(
            self.counts > 0, np.maximum(min_length - self.counts, 0), 0
        )
        ids = np.insert(
            self.ids,
            np.repeat(counts_to_offsets(self.counts)[1:], pad_counts),
            len(self.distinct),
        )
        distinct = pa.concat_arrays([self.distinct, pa.array([""], self.distinct.type)])
        return type(self)(distinct, ids, self.counts + pad_counts)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in `ids` of every word n-gram. N-grams never span texts."""
        text_indices = parent_indices(self.counts)
        end_text_indices = text_indices[ngram_size - 1 :]
        starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )
        return text_indices[starts], starts

    def members(self, starts: np.ndarray, ngram_size: int) -> list[np.ndarray]:
        """Return the word ids of the n-grams at `starts`, as one array per n-gram position."""
        return [self.ids[position:][starts] for position in range(ngram_size)]
