"""Tests that sliced windows, medians and paired moments match naive reference implementations."""

import random
from decimal import Decimal
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import frame
from tests.comparison import assert_rows
from tillhouse.operators.median import with_median_deviation
from tillhouse.operators.moments import correlation, compute_paired_moments
from tillhouse.operators.running import (
    SLICE_COLUMN,
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_quantile_slices,
    with_running_aggregates,
)


def test_sliced_running_aggregates_match_single_window(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("ab"), position, rng.choice([None, *range(-5, 9)]))
        for position in range(300)
    ]
    df = frame(spark, "k string, position int, v int", *rows)
    aggregates = {
        "a": max_before("v"),
        "b": min_after("v"),
        "c": sum_before("v"),
        "d": sum_after("v"),
    }
    sliced_df = with_running_aggregates(
        with_quantile_slices(df, "position"), ["k"], ["position"], **aggregates
    )
    assert_rows(
        sliced_df.drop(SLICE_COLUMN),
        with_running_aggregates(df, ["k"], ["position"], **aggregates).collect(),
    )


def test_quantile_slices_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(6400).selectExpr("if(id < 6000, id, id * 1000000) AS v")
    max_slice_size = (
        with_quantile_slices(skewed_df, "v")
        .groupBy(SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size <= 200


def test_medians_match_median_low_exactly(spark, any_key_size):
    rng = random.Random(4)
    groups = {
        key: [Decimal(rng.randrange(-40, 40)) / 4 for _ in range(key)]
        for key in (1, 2, 7, 10, 61, 200)
    }
    groups[3] = [
        Decimal("9999999999999999.99"),
        Decimal("9999999999999999.98"),
        Decimal("-9999999999999999.99"),
    ]
    rows = [(key, value) for key, values in groups.items() for value in values]
    expected = []
    for key, value in rows:
        median = median_low(groups[key])
        expected.append(
            (
                key,
                value,
                median,
                abs(value - median),
                median_low(abs(v - median) for v in groups[key]),
            )
        )
    result_df = with_median_deviation(
        frame(spark, "k int, v decimal(18,2)", *rows, (7, None), (None, 1)), ["k"], "v"
    )
    assert_rows(result_df, expected)


def test_paired_moments_match_brute_force_join(spark):
    rng = random.Random(5)
    outcomes = [
        (rng.randrange(8), rng.choice("ab"), rng.uniform(0, 100)) for _ in range(80)
    ]
    factors = [
        (rng.randrange(9), rng.choice([None, 1e6 + rng.random()])) for _ in range(40)
    ]
    input_dfs = frame(spark, "k int, g string, y double", *outcomes), frame(
        spark, "k int, x double", *factors
    )
    moments_df = compute_paired_moments(*input_dfs, ["k"], ["g"], "y", ["x"])
    for group, n_rows, actual in moments_df.select(
        "g", "n_rows", correlation("x")
    ).collect():
        pairs = [
            (x, y)
            for key, g, y in outcomes
            for factor_key, x in factors
            if key == factor_key and g == group
        ]
        assert n_rows == len(pairs)
        assert actual == pytest.approx(
            np.corrcoef([pair for pair in pairs if pair[0]], rowvar=False)[0, 1],
            abs=1e-7,
        )


@pytest.mark.parametrize(
    ("xs", "ys"), [([0.1] * 7, range(7)), (range(7), [0.1] * 7), ([None] * 7, range(7))]
)
def test_correlation_with_a_constant_is_null_despite_rounding_error(spark, xs, ys):
    outcomes_df = frame(
        spark, "k int, g int, y double", *((key, 0, y) for key, y in enumerate(ys))
    )
    factors_df = frame(
        spark,
        "k int, x double",
        *((key, x) for key, x in enumerate(xs) for _ in range(1 + key % 3))
    )
    assert_rows(
        compute_paired_moments(
            outcomes_df, factors_df, ["k"], ["g"], "y", ["x"]
        ).select(correlation("x")),
        [(None,)],
    )
