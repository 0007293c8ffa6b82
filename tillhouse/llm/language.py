"""Language identification with one unigram model per language over a shared, fixed vocabulary of byte pieces.

No single tokenization is assumed. The forward algorithm sums a word's likelihood over all its segmentations, and piece
probabilities are learned by expectation maximisation (EM) over the same lattices. Each word is prefixed with a space,
and pieces never cross word boundaries. A run of more than 1,024 bytes without whitespace is split into several words.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    byte_lengths,
    flat_bytes,
    parent_indices,
    local_indices,
    slice_by_budget,
    struct_array,
    segment_sums,
    slice_by_bytes,
)
from tillhouse.llm.automaton import NO_PIECE, SuffixAutomaton
from tillhouse.llm.frames import column, map_texts, text_column, with_struct_fields
from tillhouse.llm.words import TokenizedTexts, count_words
from tillhouse.session import materialize

UNDETERMINED = "und"
LONGEST_WORD_BYTES = 1024
# Bytes of text per slice. Each distinct word is scored once per slice.
SLICE_BYTES = 4 * 2**20
# Cell budget for one forward table (word bytes times languages).
LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities, with one row per piece and one column per language.

    An extra final column holds a uniform background distribution that represents all languages not seen in training.
    """

    automaton: SuffixAutomaton
    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood of each text under each model column, marginalised over all segmentations."""
        words = TokenizedTexts.of(texts)
        num_columns = self.log_probabilities.shape[1]
        word_scores = np.empty((num_columns, len(words.distinct)), np.float32)
        for span in slice_by_budget(
            byte_lengths(words.distinct), LATTICE_CELLS // num_columns
        ):
            lattice = _Lattice(self.automaton, words.distinct[span])
            forward = lattice.forward(
                lambda _, pieces: self.log_probabilities.take(pieces, axis=0),
                num_columns,
            )
            word_scores[:, span] = lattice.word_totals(forward).T
        return np.column_stack(
            [
                segment_sums(row.take(words.ids), words.counts, np.float64)
                for row in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely trained language for each text and its posterior probability under a uniform prior."""
        if not self.languages:
            return struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        log_likelihoods = self.log_likelihoods(texts)
        best = log_likelihoods[:, :-1].argmax(axis=1)
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return struct_array(
            lang_pred=pc.if_else(
                has_letter, pa.array(self.languages).take(best), UNDETERMINED
            ),
            score=pc.if_else(
                has_letter, odds[np.arange(len(texts)), best] / odds.sum(axis=1), 0.0
            ),
        )

    def add_expected_uses(
        self,
        totals: np.ndarray,
        words: pa.Array,
        languages: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add the expected piece counts per language to `totals` in place, weighting `words` by `counts` (E-step)."""
        lattice = _Lattice(self.automaton, words)
        language_per_byte = lattice.per_byte(languages)
        log_probs = self.log_probabilities.ravel()

        def get_flat_indices(ends: np.ndarray, pieces: np.ndarray) -> np.ndarray:
            return pieces * totals.shape[1] + language_per_byte[ends]

        forward = lattice.forward(
            lambda ends, pieces: log_probs.take(get_flat_indices(ends, pieces))[
                :, None
            ],
            1,
        ).ravel()
        # Backward pass: propagate each word's count from its last byte, splitting it among the pieces that end at each
        # byte in proportion to their posterior probabilities.
        flow = np.zeros(len(forward))
        flow[lattice.run_ends] = np.repeat(counts, lattice.runs_per_word)
        for layers in reversed(lattice.steps):
            for _, prev_ends, ends, pieces in layers:
                indices = get_flat_indices(ends, pieces)
                edge_flow = flow[ends] * np.exp(
                    forward[prev_ends] + log_probs.take(indices) - forward[ends]
                )
                flow[prev_ends] += edge_flow
                np.add.at(totals.ravel(), indices, edge_flow)


def fit_language_model(
    documents: DataFrame,
    pieces: Sequence[bytes],
    text: str = "text",
    language: str = "lang",
    iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit piece probabilities on all words of the documents that have a language label.

    The texts are scanned once to materialize per-language word counts, which every iteration reuses. Only the model
    (at most `len(pieces)` times `max_languages` values) is collected to the driver. Raises `ValueError` if there are
    more than `max_languages` languages. Unlabelled and blank documents are ignored, and rows are not deduplicated.
    """
    labelled = documents.select(
        column(language).cast("string").alias("lang"), text_column(text).alias("text")
    )
    partial_counts = labelled.dropna().mapInArrow(
        _count_words_by_language, "word string, count long, lang string"
    )
    words = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in words.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"Column {language} holds more than max_languages={max_languages} languages."
        )

    def to_log_probs(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + smoothing) / (counts + smoothing).sum(axis=0)).astype(
            np.float32
        )

    model = LanguageModel(
        SuffixAutomaton(pieces),
        languages,
        to_log_probs(np.zeros((len(pieces), len(languages) + 1))),
    )
    for _ in range(iterations if languages else 0):
        model = replace(
            model, log_probabilities=to_log_probs(_expected_piece_counts(model, words))
        )
    return model


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `lang_pred` and `score` (0 to 1) columns, using only each document's full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Text
    unlike any trained language gets the closest one with a score near 0. Ties are broken alphabetically. All rows are
    preserved, including duplicates, and no shuffle is required.
    """
    return with_struct_fields(documents, _prediction_column(model, text))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.65,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to documents in a `wanted` language (default: any trained language) that score at least `min_score`."""
    prediction = _prediction_column(model, text)
    wanted = list(model.languages if wanted is None else wanted)
    return documents.where(
        prediction["lang_pred"].isin(wanted) & (prediction["score"] >= min_score)
    )


def _prediction_column(model: LanguageModel, text: str) -> Column:
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // 32)
    return map_texts(
        text_column(text), model.predict, "lang_pred string, score double", slice_bytes
    )


def _count_words_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for span in slice_by_bytes(texts, 2 * SLICE_BYTES):
                counts = count_words(texts[span])
                yield counts.append_column("lang", pa.repeat(language, len(counts)))


def _expected_piece_counts(model: LanguageModel, words: DataFrame) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.log_probabilities.shape)
        for batch in batches:
            languages = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            for span in slice_by_budget(
                byte_lengths(batch["word"]), LATTICE_CELLS // 4
            ):
                model.add_expected_uses(
                    counts,
                    batch["word"][span],
                    languages[span],
                    batch["count"][span].to_numpy(),
                )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "uses": counts.ravel()[indices]})

    totals = (
        words.mapInArrow(aggregate_partition, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


class _Lattice:
    """Segmentation lattice of all piece matches in a batch of words, ordered for the forward algorithm.

    Step n holds the pieces that end at the n-th byte of a word, grouped into layers: the longest match for each word,
    then the next longest, and so on. Each layer is a tuple of arrays: word indices into the first layer, the byte
    position before each piece, each piece's last byte position, and the piece ids. Position `size` is a sentinel for
    the start of a word.
    """

    def __init__(self, automaton: SuffixAutomaton, words: pa.Array) -> None:
        prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
        data = flat_bytes(prefixed_words)
        self.word_bytes = byte_lengths(prefixed_words)
        self.size, self.runs_per_word = len(data), -(
            -self.word_bytes // LONGEST_WORD_BYTES
        )
        bytes_left = (
            self.word_bytes[parent_indices(self.runs_per_word)]
            - local_indices(self.runs_per_word) * LONGEST_WORD_BYTES
        )
        run_bytes = np.minimum(bytes_left, LONGEST_WORD_BYTES)
        self.run_ends = np.cumsum(run_bytes) - 1
        self.steps = []
        for bytes_read, ends, pieces in automaton.scan(data, run_bytes):
            layers, indices = [], np.arange(len(ends))
            while len(indices):
                lengths = automaton.lengths.take(pieces)
                layers.append(
                    (
                        indices,
                        np.where(lengths < bytes_read, ends - lengths, self.size),
                        ends,
                        pieces,
                    )
                )
                pieces = automaton.shorter.take(pieces)
                active = np.flatnonzero(pieces != NO_PIECE)
                indices = indices[active]
                ends = ends[active]
                pieces = pieces[active]
            self.steps.append(layers)

    def forward(
        self,
        log_prob_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        num_columns: int,
    ) -> np.ndarray:
        """Compute the log likelihood of the word prefix ending at each byte, marginalised over all segmentations."""
        forward = np.zeros((self.size + 1, num_columns), np.float32)
        for (_, prev_ends, step_ends, pieces), *remaining_layers in self.steps:
            total = forward.take(prev_ends, axis=0) + log_prob_fn(step_ends, pieces)
            for indices, prev_ends, ends, pieces in remaining_layers:
                path_scores = forward.take(prev_ends, axis=0) + log_prob_fn(
                    ends, pieces
                )
                _put_rows(
                    total, indices, _logaddexp(total.take(indices, axis=0), path_scores)
                )
            _put_rows(forward, step_ends, total)
        return forward

    def word_totals(self, forward: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each complete word."""
        return segment_sums(
            forward.take(self.run_ends, axis=0), self.runs_per_word, np.float32
        )

    def per_byte(self, word_values: np.ndarray) -> np.ndarray:
        """Repeat each word's value once for each of its bytes."""
        return np.repeat(word_values, self.word_bytes)


def _logaddexp(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` with vectorised operations. Capping the difference at 30 loses no float32 precision."""
    larger = np.maximum(x, y)
    return larger + np.log(1 + np.exp(np.maximum(np.minimum(x, y) - larger, -30)))


def _put_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign `table[indices] = rows`, copying each row as one element, which is several times faster for short rows."""
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(indices, rows.view(row_dtype))
