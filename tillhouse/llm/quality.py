"""Score document quality with two heuristic rules and a calibrated classifier with a fixed threshold.

The classifier is a logistic regression on hashed word and character n-grams. Each feature is an n-gram's relative
frequency among the text's n-grams of the same type, so scoring is a table lookup and a mean, and is normalized for
text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from tillhouse.llm.arrays import (
    byte_lengths,
    flat_bytes,
    is_first_occurrence,
    list_lengths,
    parent_indices,
    slice_by_budget,
    struct_array,
    segment_sums,
    factorize_rows,
)
from tillhouse.llm.frames import (
    SLICE_BYTES,
    column,
    map_texts,
    text_column,
    with_struct_fields,
)
from tillhouse.llm.logistic import SparseRows, fit_logistic, sigmoid
from tillhouse.llm.words import TokenizedTexts
from tillhouse.session import materialize

# Heuristic rules: the minimum word count, and the maximum percentage of words inside repeated windows.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
BUCKET_BITS = 18
INTERCEPT_INDEX = 2**BUCKET_BITS
FOLDS = 3
ITERATIONS = 30

QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights (one per hash bucket, then the intercept) and Platt scaling parameters."""

    weights: np.ndarray
    slope: float
    shift: float

    def probabilities(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Return the calibrated probability that each text is labelled good."""
        margins = np.full(len(texts), self.weights[INTERCEPT_INDEX], np.float64)
        for buckets, counts in _ngram_buckets(texts, words):
            margins += segment_sums(
                self.weights.take(buckets), counts, np.float64
            ) / np.maximum(counts, 1)
        return sigmoid(self.slope * margins + self.shift)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 8_000,
    shard_bytes: int = 2 * 2**20,
    penalty: float = 1e-5,
) -> QualityModel:
    """Fit the classifier on the full text of at most `max_rows` labelled documents, sampled by key hash.

    The sample is partitioned into shards of about `shard_bytes`. Each shard is trained in its own task with 3-fold
    cross-validation, and all weights are averaged. Platt scaling on the held-out margins calibrates the probabilities.

    Labels are 1 (good) or 0 (bad). Other labels and null keys or texts are ignored. Rows are deduplicated by key, and
    conflicting labels resolve to 0. With no training examples, every probability is 0.5.
    """
    labels_df = labels.select(
        column(key_col).alias("key"),
        column(label_col).try_cast("double").alias("label"),
    )
    valid_df = (
        labels_df.where("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels_df = valid_df.orderBy(xxhash64("key"), "key").limit(max_rows)
    texts_df = documents.select(
        column(key_col).alias("key"), column(text_col).alias("text")
    ).dropna()
    grouped = texts_df.join(broadcast(sampled_labels_df), "key").groupBy("key", "label")
    train_df = materialize(grouped.agg(F.max(text_column("text")).alias("text")))

    n_shards = math.ceil(
        (train_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    sharded_df = train_df.withColumn(
        "shard", pmod(F.hash("key"), lit(n_shards))
    ).repartitionById(n_shards, "shard")

    def fit_shard(examples: pa.Table) -> pa.Table:
        return _cross_fit(
            examples.sort_by([("label", "ascending"), ("key", "ascending")]), penalty
        )

    schema = "buckets array<long>, weights array<double>, margins array<double>, labels array<double>"
    models_df = materialize(sharded_df.groupBy("shard").applyInArrow(fit_shard, schema))
    held_out = models_df.select(inline(arrays_zip("margins", "labels"))).toArrow()
    weights_df = models_df.select(
        inline(arrays_zip("buckets", "weights")), size("labels").alias("examples")
    )
    weighted_sums = (
        weights_df.groupBy("buckets")
        .agg(F.sum(col("weights") * col("examples")))
        .toArrow()
    )

    weights = np.zeros(INTERCEPT_INDEX + 1, np.float32)
    weights[weighted_sums[0].to_numpy()] = weighted_sums[1].to_numpy() / max(
        len(held_out), 1
    )
    return QualityModel(
        weights,
        *_fit_platt_scaling(
            held_out["margins"].to_numpy(), held_out["labels"].to_numpy()
        ),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_probability: float = 0.5,
) -> DataFrame:
    """Add quality metrics and flags computed on each full text, overwriting any columns with the same names.

    - `n_words`: number of words
    - `word_chars`: number of code points in those words
    - `n_symbols`: number of characters in `#*$%&|<>`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words inside any five-word window that occurs more than once in the text
    - `base_failed`: true if there are fewer than 10 words or more than 20% repeated words
    - `probability`: predicted probability that the text is good
    - `kept`: true if `base_failed` is false and `probability` is at least `min_probability`

    A null or empty text gets zero for all counts and is not marked as kept. All rows are preserved, including
    duplicates, and empty input produces empty output. No shuffle is required.
    """
    return with_struct_fields(
        documents, _quality_column(model, text_col, min_probability)
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the documents that `score_quality` marks as kept, with their columns unchanged."""
    return documents.where(_quality_column(model, text_col, min_probability)["kept"])


def _quality_column(
    model: QualityModel, text_col: str, min_probability: float
) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        n_words = words.counts.astype(np.int64)
        n_repeat_words = _count_repeated_words(words)
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
        )
        probability = model.probabilities(texts, words)
        symbol_counts = segment_sums(
            np.isin(flat_bytes(words.distinct), list(SYMBOLS)),
            byte_lengths(words.distinct),
        )
        return struct_array(
            n_words=n_words,
            word_chars=segment_sums(
                pc.utf8_length(words.distinct).to_numpy().take(words.ids), words.counts
            ),
            n_symbols=segment_sums(symbol_counts.take(words.ids), words.counts),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (probability >= min_probability),
            probability=probability,
        )

    return map_texts(text_column(text_col), score_batch, QUALITY_SCHEMA)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_indices, starts = words.windows(WINDOW_WORDS)
    window_ids = factorize_rows([text_indices, *words.members(starts, WINDOW_WORDS)])
    repeated_starts = starts[np.bincount(window_ids).take(window_ids) > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.counts)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    counts = list_lengths(lines_by_text)
    is_duplicate = ~is_first_occurrence(
        factorize_rows(
            [parent_indices(counts), lines.dictionary_encode().indices.to_numpy()]
        )
    )
    return segment_sums(
        is_duplicate & (byte_lengths(pc.ascii_trim_whitespace(lines)) > 0), counts
    )


def _ngram_buckets(
    texts: pa.Array, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every n-gram and the n-gram count of each text.

    One n-gram starts at each word or character. Those that extend past the end of their text are zero-padded.
    """
    word_hashes = words.distinct_hashes().astype(np.uint32).take(words.ids)
    code_points = np.frombuffer(
        flat_bytes(texts).tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    for units, counts, orders in (word_hashes, words.counts, WORD_ORDERS), (
        code_points,
        lengths,
        CHARACTER_ORDERS,
    ):
        hashes = np.ones(len(units), np.uint32)
        last_indices = np.cumsum(counts)[counts > 0] - 1
        for order in range(1, max(orders) + 1):
            hashes ^= hashes >> 15
            hashes += units
            hashes *= np.uint32(0x9E3779B1)
            if order in orders:
                yield hashes >> (32 - BUCKET_BITS), counts
            units = np.roll(units, -1)
            units[last_indices] = 0


def _extract_sparse_features(texts: pa.Array) -> SparseRows:
    columns, values, counts = [], [], []
    for span in slice_by_budget(byte_lengths(texts), SLICE_BYTES // 8):
        batch = texts[span]
        row_starts = np.arange(len(batch)) * (INTERCEPT_INDEX + 1)
        flat_indices = [row_starts + INTERCEPT_INDEX]
        frequencies = [np.ones(len(batch))]
        for buckets, ngram_counts in _ngram_buckets(batch, TokenizedTexts.of(batch)):
            flat_indices.append(np.repeat(row_starts, ngram_counts) + buckets)
            frequencies.append(np.repeat(1 / np.maximum(ngram_counts, 1), ngram_counts))
        unique_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        columns.append(unique_indices % (INTERCEPT_INDEX + 1))
        values.append(np.bincount(inverse, np.concatenate(frequencies)))
        counts.append(np.bincount(unique_indices // (INTERCEPT_INDEX + 1)))
    return SparseRows(*map(np.concatenate, (columns, values, counts)))


def _cross_fit(examples: pa.Table, penalty: float) -> pa.Table:
    """Fit one model per fold and return a single row with the mean weights and each example's out-of-fold margin."""
    features = _extract_sparse_features(examples["text"].combine_chunks())
    labels = examples["label"].to_numpy()
    mean_weights = np.zeros(INTERCEPT_INDEX + 1)
    margins = np.zeros(len(labels))
    fold_ids = np.arange(len(labels)) % FOLDS
    for fold in range(FOLDS):
        is_train = fold_ids != fold
        weights = fit_logistic(
            features.where(is_train),
            labels[is_train],
            np.zeros_like(mean_weights),
            penalty,
            ITERATIONS,
        )
        margins[~is_train] = features.where(~is_train).times(weights)
        mean_weights += weights / FOLDS
    buckets = np.flatnonzero(mean_weights)
    return pa.table(
        {
            "buckets": [buckets],
            "weights": [mean_weights[buckets]],
            "margins": [margins],
            "labels": [labels],
        }
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the log odds.

    Label smoothing and regularization towards the identity mapping prevent overfitting on small samples.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = SparseRows.from_dense(np.column_stack([margins, np.ones(len(margins))]))
    slope, intercept = fit_logistic(
        features, targets, np.array([1.0, 0.0]), 1 / max(len(labels), 1)
    )
    return float(slope), float(intercept)
