"""Tests that the three-phase top-k search matches a brute-force search."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.building import frame
from tests.comparison import assert_rows
from tillhouse.llm.top_k import quantize, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, skip_own=True):
    for query_id, query in queries.items():
        eligible = {
            vec_id: vector
            for vec_id, vector in candidates.items()
            if vec_id != query_id or not skip_own
        }
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible.items()
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("largest", "lists"), [(1, 2), (200, 3), (10**6, 1), (5 * 10**8, 4)]
)
def test_matches_brute_force_across_numeric_ranges(spark, largest, lists):
    rng = random.Random(largest)
    candidates = {
        vec_id: [rng.randint(-largest, largest) for _ in range(7)]
        for vec_id in range(400)
    }
    queries = {vec_id: candidates[vec_id] for vec_id in range(0, 400, 2)}
    input_dfs = (
        frame(spark, VECTOR_SCHEMA, *vectors.items()).repartition(3)
        for vectors in (queries, candidates)
    )
    actual_df = top_k(
        *input_dfs, lists=lists, block_components=1500 if lists == 3 else 9999
    )
    assert_rows(actual_df, brute_force_top_k(queries, candidates, 5))


def test_handles_hot_vectors_and_best_match_not_ranked_first_in_any_list(spark):
    candidates = dict(enumerate([[10, -9], [-9, 10]] * 3000 + [[4, 4], [3, 3]]))
    queries = {6000: [1, 1], 1: [-1, -1]}
    input_dfs = (
        frame(spark, VECTOR_SCHEMA, *vectors.items()).coalesce(1)
        for vectors in (queries, candidates)
    )
    assert_rows(
        top_k(*input_dfs, k=3, skip_own=False),
        brute_force_top_k(queries, candidates, 3, skip_own=False),
    )


def test_handles_malformed_vectors_duplicate_ids_and_conflicting_columns(spark):
    valid_vectors = {1: [1, 2], 2: [-3], 3: [], 4: [-1, -1, 9]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (2, [-4]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = frame(spark, VECTOR_SCHEMA, *rows).withColumns(
        {"score": lit("own"), "id": lit(0)}
    )
    assert_rows(
        top_k(vectors_df, vectors_df),
        brute_force_top_k(valid_vectors, valid_vectors, 5),
    )


def test_scores_are_clamped_on_long_overflow(spark):
    vectors_df = frame(
        spark,
        VECTOR_SCHEMA,
        (1, [2**62, 2**62]),
        (2, [2**62, 2**62]),
        (3, [-(2**63), -(2**63)]),
    )
    assert_rows(
        top_k(vectors_df.where("vec_id = 1"), vectors_df),
        [(1, 1, 2, 2**62), (1, 2, 3, -(2**62))],
    )


def test_empty_tables(spark):
    vectors_df = frame(spark, VECTOR_SCHEMA, (1, [1]))
    empty_df = frame(spark, VECTOR_SCHEMA)
    assert (
        top_k(empty_df, vectors_df).collect()
        == top_k(vectors_df, empty_df).collect()
        == []
    )


def test_quantize_rounds_down(spark):
    vectors_df = frame(
        spark,
        "v array<float>",
        *zip([[0.999, -0.001, 0.0], [math.nan], [-math.inf], [None], None])
    )
    assert [row[0] for row in vectors_df.select(quantize(col("v"))).collect()] == [
        [255, -1, 0],
        None,
        None,
        None,
        None,
    ]
