"""Sample a corpus to match target token shares across several dimensions, such as source, language and topic.

Tokens are aggregated per cell, where a cell is one combination of dimension values. Iterative proportional fitting
(raking) then rescales the cell weights to each dimension's target in turn until all targets are met. A cell's weight is
the sampling probability of its documents. The documents themselves are never shuffled.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, greatest, lit

from tillhouse.llm.arrays import parent_indices, struct_array
from tillhouse.llm.frames import (
    column,
    map_texts,
    text_column,
    uniform,
    unique_column_name,
    with_struct_fields,
)
from tillhouse.llm.words import TokenizedTexts

log = logging.getLogger(__name__)

# Maps each dimension to the target weight of each listed value. Weights need not sum to one.
Targets = Mapping[str, Mapping[object, float]]

MAX_CELLS = 2**21
MAX_SWEEPS = 2_000
TOLERANCE = 1e-6
# Minimum length of a content word. Shorter words are mostly stop words, which carry no topic signal.
CONTENT_WORD_CHARS = 6


def with_tokens_and_topic(
    documents: DataFrame, topics: int = 8, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens` (the word count) and a heuristic `topic`, for corpora that have neither.

    Words are hashed into `topics` buckets. A text's topic is the bucket with the most content words, with ties going
    to the lowest bucket. A null or empty text gets zero tokens and topic 0. Existing columns with these names are
    overwritten.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        is_content = pc.utf8_length(words.distinct).to_numpy() >= CONTENT_WORD_CHARS
        buckets = np.where(
            is_content, words.distinct_hashes() % np.uint64(topics), topics
        ).astype(np.int64)
        counts = np.zeros((len(texts), topics + 1), np.int64)
        np.add.at(
            counts.ravel(),
            parent_indices(words.counts) * np.int64(topics + 1)
            + buckets.take(words.ids),
            1,
        )
        topic = counts[:, :topics].argmax(axis=1).astype(np.int32)
        return struct_array(n_tokens=words.counts.astype(np.int64), topic=topic)

    return with_struct_fields(
        documents,
        map_texts(text_column(text_col), profile_batch, "n_tokens long, topic int"),
    )


def compute_tempered_targets(
    documents: DataFrame,
    exponents: Mapping[str, float],
    tokens_col: str = "n_tokens",
    max_values: int | None = None,
) -> Targets:
    """Compute temperature sampling targets by raising each value's token count to its dimension's exponent.

    An exponent of 1 preserves the distribution and 0 makes it uniform. By default the targets list every value that
    has tokens, and more than 2,097,152 values in one dimension raise `ValueError`. `max_values` limits the targets to
    the top values by token count. Unlisted values, like nulls, keep their existing share of the mix.
    """
    targets = {}
    for dimension, exponent in exponents.items():
        totals_df = documents.groupBy(column(dimension).alias("value")).agg(
            F.sum(_token_count_column(tokens_col)).alias("tokens")
        )
        values_df = totals_df.where("value IS NOT NULL AND tokens > 0")
        if max_values is not None:
            values_df = values_df.orderBy(desc("tokens"), "value").limit(max_values)
        totals = _collect_totals(values_df, f"values of {dimension}").sort_by("value")
        targets[dimension] = {
            row["value"]: row["tokens"] ** exponent for row in totals.to_pylist()
        }
    return targets


@dataclass(frozen=True)
class SamplingMix:
    """The targets and the fitted sampling probability of each non-empty cell."""

    targets: Targets
    cells: np.ndarray
    probabilities: np.ndarray


def fit_mix(
    documents: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    tokens_col: str = "n_tokens",
) -> SamplingMix:
    """Fit probabilities that sample `token_share` of all tokens while matching `targets` in every dimension.

    - Values not listed in a target, including null, keep their combined share.
    - Sampling is without replacement. A value with too few tokens is included in full, and the shortfall is
      redistributed to the other listed values. If targets conflict, a warning is logged and the first dimension
      takes priority.
    - Null and negative token counts are treated as zero. Rows are not deduplicated.

    Only non-empty cells are collected to the driver. More than 2,097,152 cells or listed values raise `ValueError`.
    """
    shape = [len(target) + 1 for target in targets.values()]
    if (
        not targets
        or sum(map(len, targets.values())) > MAX_CELLS
        or math.prod(shape) >= 2**63
    ):
        raise ValueError(
            f"The targets need a dimension, at most {MAX_CELLS} values, and fewer than 2^63 combinations."
        )
    if not 0 <= token_share <= 1 or any(
        weight < 0 for target in targets.values() for weight in target.values()
    ):
        raise ValueError(
            "token_share must be from 0 to 1, and no weight may be negative."
        )
    cell_col = unique_column_name(documents, "cell")
    totals_df = (
        _with_cell_id(documents, targets, cell_col)
        .groupBy(cell_col)
        .agg(F.sum(_token_count_column(tokens_col)))
    )
    totals = _collect_totals(totals_df, "cells").sort_by(cell_col)
    cells = totals[0].to_numpy()
    weights = [np.array(list(target.values()), float) for target in targets.values()]
    return SamplingMix(
        targets,
        cells,
        rake(
            np.unravel_index(cells, shape), totals[1].to_numpy(), weights, token_share
        ),
    )


def mark_sampled(
    documents: DataFrame, mix: SamplingMix, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each document's sampling `probability` and a `kept` flag, overwriting any columns with these names.

    The random draw depends only on the key and seed, so it is deterministic, and rows in the same cell with the same
    key (including null) are kept or dropped together. Cells that had no tokens during fitting get probability 0.
    Empty input produces empty output.
    """
    cell_col = unique_column_name(documents, "cell")
    lookup = pa.table({"cell": mix.cells, "probability": mix.probabilities})
    lookup_df = broadcast(
        documents.sparkSession.createDataFrame(lookup).withColumnRenamed(
            "cell", cell_col
        )
    )
    indexed_df = _with_cell_id(documents, mix.targets, cell_col).drop("probability")
    probability = coalesce("probability", lit(0.0))
    output_cols = {
        "probability": probability,
        "kept": uniform(lit(seed), column(key_col)) < probability,
    }
    return (
        indexed_df.join(lookup_df, cell_col, "left")
        .drop(cell_col)
        .withColumns(output_cols)
    )


def rake(
    value_indices: Sequence[np.ndarray],
    token_counts: np.ndarray,
    weights: Sequence[np.ndarray],
    token_share: float,
) -> np.ndarray:
    """Compute each cell's sampling probability as the product of one factor per dimension, capped at 1.

    `value_indices` holds each cell's index into each dimension's `weights`. The index one past the end represents
    unlisted values.
    """
    token_budget = token_share * token_counts.sum()
    target_marginals = [
        _target_token_counts(
            dim_weights,
            np.bincount(indices, token_counts, len(dim_weights) + 1),
            token_share,
        )
        for indices, dim_weights in zip(value_indices, weights)
    ]
    factors = np.where(token_counts > 0, token_share, 0.0)
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for indices, target in reversed(list(zip(value_indices, target_marginals))):
            marginal = np.bincount(
                indices, token_counts * np.minimum(factors, 1), len(target)
            )
            max_error = max(max_error, np.abs(marginal - target).max())
            scale = np.divide(
                target, marginal, out=np.zeros(len(target)), where=marginal > 1e-100
            )
            factors = np.minimum(factors * scale[indices], 1e100)
        if max_error <= TOLERANCE * token_budget:
            break
    if max_error > 1000 * TOLERANCE * token_budget:
        log.warning(
            "The targets cannot all be met: one share is off by %.1f points.",
            100 * max_error / token_budget,
        )
    return np.minimum(factors, 1)


def _target_token_counts(
    weights: np.ndarray, token_counts: np.ndarray, token_share: float
) -> np.ndarray:
    """Allocate tokens to listed values by weight, capped at what is available. The last entry is for unlisted values."""
    available = token_counts[:-1]
    is_capped = np.zeros(len(weights), bool)
    while True:
        remaining_budget = token_share * available.sum() - available[is_capped].sum()
        target_counts = np.where(
            is_capped,
            available,
            remaining_budget * weights / (weights[~is_capped].sum() or 1),
        )
        if (target_counts <= available).all():
            return np.append(target_counts, token_share * token_counts[-1])
        is_capped |= target_counts > available


def _with_cell_id(documents: DataFrame, targets: Targets, cell_col: str) -> DataFrame:
    """Add each document's cell ID, a mixed-radix encoding of the indices of its values in the targets."""
    indexed_df = documents.withColumn(cell_col, lit(0).cast("long"))
    value_col = unique_column_name(indexed_df, "value")
    index_col = unique_column_name(indexed_df, "position")
    for dimension, target in targets.items():
        if target:
            lookup = pa.table(
                {value_col: list(target), index_col: np.arange(len(target))}
            )
            lookup_df = broadcast(documents.sparkSession.createDataFrame(lookup))
            cell_id = col(cell_col) * (len(target) + 1) + coalesce(
                index_col, lit(len(target))
            )
            joined_df = indexed_df.join(
                lookup_df, column(dimension) == col(value_col), "left"
            )
            indexed_df = joined_df.withColumn(cell_col, cell_id).drop(
                value_col, index_col
            )
    return indexed_df


def _collect_totals(totals_df: DataFrame, description: str) -> pa.Table:
    totals = totals_df.limit(MAX_CELLS + 1).toArrow()
    if len(totals) > MAX_CELLS:
        raise ValueError(
            f"There are more than {MAX_CELLS} {description}. Name fewer values, for instance with max_values."
        )
    return totals


def _token_count_column(name: str) -> Column:
    return greatest(column(name).cast("long"), lit(0))
