"""Vectorised matching of the vocabulary pieces that end at each byte in a batch of strings."""

from collections.abc import Iterator, Sequence

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets, stable_argsort

NO_PIECE = -1


class SuffixAutomaton:
    """An Aho-Corasick automaton over the pieces of a byte-level vocabulary, stored in flat arrays.

    The state is the longest suffix of the input so far that is a prefix of some piece. `longest[state]` is the longest
    piece ending there, and following the `shorter[piece]` links gives the other matches. Empty pieces never match.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        if any(bytes([byte]) not in piece_ids for byte in range(256)):
            raise ValueError("The vocabulary must have a piece for every single byte.")
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}

        self.lengths = np.array([len(piece) for piece in pieces], np.int32)
        self.shorter = _longest_suffixes([piece[1:] for piece in pieces], piece_ids)
        self.longest = _longest_suffixes(prefixes, piece_ids)
        self._fallback = _longest_suffixes(
            [prefix[1:] for prefix in prefixes], state_ids
        )
        self._parent = np.array(
            [-1, *(state_ids[prefix[:-1]] for prefix in prefixes[1:])], np.int32
        )
        self._base, self._children = _build_transition_table(
            self._parent, np.array([prefix[-1] for prefix in prefixes[1:]])
        )

    def scan(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan all strings in lockstep, one byte position at a time.

        Each step yields the number of bytes read and, for every string at least that long, the position of the
        current byte in `data` and the longest piece ending there.
        """
        order = stable_argsort(lengths)
        starts = counts_to_offsets(lengths)[order]
        lengths = lengths[order]
        states = np.zeros(len(starts), np.int32)
        for bytes_read in range(1, int(lengths.max(initial=0)) + 1):
            positions = starts[np.searchsorted(lengths, bytes_read) :] + (
                bytes_read - 1
            )
            states = self._advance(states[-len(positions) :], data[positions])
            yield bytes_read, positions, self.longest.take(states)

    def scan_one(self, string: bytes) -> Iterator[int]:
        """Yield the ID of the longest piece ending at each byte of a single string."""
        tables = self._base, self._children, self._parent, self._fallback, self.longest
        base, children, parent, failure_links, longest = map(memoryview, tables)
        state = 0
        for byte in string:
            while parent[child := children[base[state] + byte]] != state:
                state = failure_links[state]
            state = child
            yield longest[state]

    def _advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        children = self._children.take(self._base.take(states) + data)
        unmatched = np.flatnonzero(self._parent.take(children) != states)
        if len(unmatched):
            children[unmatched] = self._advance(
                self._fallback.take(states[unmatched]), data[unmatched]
            )
        return children


def _longest_suffixes(
    strings: Sequence[bytes], id_lookup: dict[bytes, int]
) -> np.ndarray:
    suffix_ids = []
    for string in strings:
        while string and string not in id_lookup:
            string = string[1:]
        suffix_ids.append(id_lookup.get(string, NO_PIECE))
    return np.array(suffix_ids, np.int32)


def _build_transition_table(
    parent: np.ndarray, edge_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a compact transition table, indexed as `children[base[state] + byte]`.

    Each state is allocated slots only from its minimum to its maximum outgoing byte. An out-of-range byte reads
    another state's slot, which callers detect because the child stored there has a different parent.
    """
    min_byte = np.full(len(parent), 256)
    max_byte = np.zeros(len(parent), np.int64)
    np.minimum.at(min_byte, parent[1:], edge_labels)
    np.maximum.at(max_byte, parent[1:], edge_labels)
    offsets = 256 + counts_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
    base = (offsets[:-1] - min_byte).astype(np.int32)
    children = np.zeros(offsets[-1] + 256, np.int32)
    children[base[parent[1:]] + edge_labels] = np.arange(1, len(parent))
    return base, children
