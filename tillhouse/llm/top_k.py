"""Exact top-k search by integer inner product, using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vector components are split round-robin into `lists` groups. Each query has one list of partial scores per group, and
a candidate's score is the sum of its partial scores.

1. Each task scores the top candidates of its local lists. The k-th best score across all tasks is a safe cutoff: a
   lower bound on the score of every result.
2. The cutoffs are broadcast. A candidate that meets a cutoff scores at least `cutoff / lists` in some list, so only
   partial scores that meet this uniform threshold are collected. They give an upper bound for each candidate.
3. For candidates whose upper bound meets the cutoff, the remaining partial scores are looked up to get exact scores.

All lists for a batch of candidates are local to the task that reads it. As a result, candidates are never shuffled,
the last two phases run in a single pass, and tasks only emit scores that meet the cutoff.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    list_lengths,
    parent_indices,
    local_indices,
    run_offsets,
)
from tillhouse.llm.frames import column, deduplicate_by_key
from tillhouse.session import materialize, make_scratch_path

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
# Number of queries and candidates whose partial scores a task holds in memory at once.
QUERY_TILE_SIZE = 128
CANDIDATE_TILE_SIZE = 4096
SCORE_LIMIT = 2**62

# Rows of (query index, candidate id, score).
Hits = np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    key_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
    lists: int = 2,
    block_components: int = 2**22,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an integer `key_col` and an integer array `vector_col`; other columns are not read. Ties go to the
    smaller key, and `skip_own` excludes self-matches. Rows with a null key, vector or component are dropped, and rows
    are deduplicated by key, keeping the greatest vector. Shorter vectors are zero-padded. Partial scores are clipped
    to 2^62 / `lists` in magnitude to prevent overflow. Empty inputs produce an empty result.

    Queries are broadcast in blocks of about `block_components` values, and each block's result is materialized.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be at least 1.")
    spark = queries.sparkSession
    candidates = _get_valid_vectors(candidates, key_col, vector_col)
    queries = materialize(_get_valid_vectors(queries, key_col, vector_col))
    results_path = make_scratch_path(spark, "top-k")
    num_blocks = math.ceil(
        (queries.agg(F.sum(size("vector") + 1)).first()[0] or 1) / block_components
    )
    for block_index in range(num_blocks):
        query_table = queries.where(
            pmod(xxhash64("id"), lit(num_blocks)) == block_index
        ).toArrow()
        vectors = _to_matrix(query_table["vector"].combine_chunks())
        cutoffs = np.full(len(query_table), -SCORE_LIMIT)
        query_batch = _QueryBatch(
            query_table["id"].to_numpy(), vectors, cutoffs, k, lists, skip_own
        )

        kth_best = (
            _rank_candidates(candidates, query_batch, _select_top_per_list)
            .where(col("rank") == k)
            .toArrow()
        )
        cutoffs[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
        _rank_candidates(candidates, query_batch, _select_above_threshold).drop(
            "query"
        ).write.mode("append").parquet(results_path)
    return spark.read.schema(RESULT_SCHEMA).parquet(results_path)


@dataclass(frozen=True)
class _QueryBatch:
    ids: np.ndarray
    vectors: np.ndarray
    cutoffs: np.ndarray
    k: int
    lists: int
    skip_own: bool

    def __getitem__(self, rows: slice) -> Self:
        return replace(
            self,
            ids=self.ids[rows],
            vectors=self.vectors[rows],
            cutoffs=self.cutoffs[rows],
        )


# Maps a tile's partial scores, indexed by (list, query, candidate), to a mask of the pairs to score exactly.
CandidateSelector = Callable[[np.ndarray, _QueryBatch], np.ndarray]


def _select_top_per_list(partial: np.ndarray, queries: _QueryBatch) -> np.ndarray:
    top_n = min(queries.k + queries.skip_own, partial.shape[2])
    mask = np.zeros(partial.shape[1:], bool)
    for scores in partial:
        np.put_along_axis(
            mask, np.argpartition(scores, -top_n)[:, -top_n:], True, axis=1
        )
    return mask


def _select_above_threshold(partial: np.ndarray, queries: _QueryBatch) -> np.ndarray:
    thresholds = -(-queries.cutoffs // queries.lists)
    mask = (partial >= thresholds[:, None]).any(axis=0)
    query_idx, candidate_idx = np.nonzero(mask)
    upper_bounds = np.maximum(
        partial[:, query_idx, candidate_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    mask[query_idx, candidate_idx] = upper_bounds >= queries.cutoffs[query_idx]
    return mask


def _rank_candidates(
    candidates: DataFrame, queries: _QueryBatch, selector: CandidateSelector
) -> DataFrame:
    """Rank the query-candidate pairs chosen by `selector`. Each task emits at most k hits per query."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits_by_tile = {
            query_start: np.empty((0, 3), np.int64)
            for query_start in range(0, len(queries.ids), QUERY_TILE_SIZE)
        }
        for batch in batches:
            for candidate_start in range(0, len(batch), CANDIDATE_TILE_SIZE):
                candidate_tile = batch.slice(candidate_start, CANDIDATE_TILE_SIZE)
                ids = candidate_tile["id"].to_numpy()
                vectors = _to_matrix(candidate_tile["vector"])
                for query_start, current_hits in hits_by_tile.items():
                    new_hits = _score_candidates(
                        queries[query_start : query_start + QUERY_TILE_SIZE],
                        ids,
                        vectors,
                        selector,
                    ) + (query_start, 0, 0)
                    hits_by_tile[query_start] = _take_top_k(
                        np.concatenate([current_hits, new_hits]), queries.k
                    )
        for hits in hits_by_tile.values():
            query_idx, candidate_ids, scores = hits.T
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "query_id": queries.ids[query_idx],
                    "vec_id": candidate_ids,
                    "score": scores,
                }
            )

    hits_df = candidates.mapInArrow(
        search_partition, "query long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).where(col("rank") <= queries.k)


def _score_candidates(
    queries: _QueryBatch,
    ids: np.ndarray,
    vectors: np.ndarray,
    selector: CandidateSelector,
) -> Hits:
    partial = _compute_partial_scores(queries.vectors, vectors, queries.lists)
    query_idx, candidate_idx = np.nonzero(selector(partial, queries))
    scores = partial[:, query_idx, candidate_idx].sum(axis=0)
    is_self_match = queries.skip_own & (queries.ids[query_idx] == ids[candidate_idx])
    return np.column_stack([query_idx, ids[candidate_idx], scores])[
        (scores >= queries.cutoffs[query_idx]) & ~is_self_match
    ]


def _compute_partial_scores(
    queries: np.ndarray, candidates: np.ndarray, lists: int
) -> np.ndarray:
    """Compute per-list inner products using the narrowest dtype that keeps every sum exact."""
    num_dims = min(queries.shape[1], candidates.shape[1])
    limit = SCORE_LIMIT // lists
    max_magnitudes = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (queries, candidates)
    ]
    dtype_limits = (
        (2**24, np.float32),
        (2**53, np.float64),
        (limit, np.int64),
        (math.inf, object),
    )
    dtype = next(
        dtype
        for max_exact, dtype in dtype_limits
        if num_dims * math.prod(max_magnitudes) <= max_exact
    )
    groups = [slice(start, num_dims, lists) for start in range(lists)]
    partial = np.stack(
        [
            queries[:, group].astype(dtype) @ candidates[:, group].astype(dtype).T
            for group in groups
        ]
    )
    return (partial.clip(-limit, limit) if dtype is object else partial).astype(
        np.int64
    )


def _take_top_k(hits: Hits, k: int) -> Hits:
    hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
    return hits[local_indices(np.diff(run_offsets(hits[:, 0]))) < k]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[parent_indices(lengths), local_indices(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _get_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        column(key_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    return deduplicate_by_key(
        vectors_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"),
        "id",
        col("vector"),
    )
