"""Test that raked probabilities match all target marginals and that sampling follows those probabilities."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.building import frame
from tests.llm.prose import generate_text
from tillhouse.llm.mixing import (
    mark_sampled,
    fit_mix,
    rake,
    compute_tempered_targets,
    with_tokens_and_topic,
)

PROFILE_SCHEMA = "doc_id long, source string, n_tokens long"


def test_rake_matches_hand_computed_2x2_table():
    """Raking preserves the table's odds ratio of 4, so uniform marginals require cells of 2/6, 1/6, 1/6 and 2/6."""
    tokens = np.array([400, 100, 100, 100])
    probabilities = rake(
        [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], tokens, [np.ones(2)] * 2, 0.3
    )
    assert probabilities * tokens == pytest.approx([70, 35, 35, 70], rel=1e-4)


def test_sampled_tokens_match_targets_in_three_dimensions(spark):
    documents = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "if(id % 7 < 5 - id % 10 DIV 4, 'en', 'de') AS lang",
        "int(id % 11 % 3) AS topic",
        "20 + id % 13 * (1 + id % 10) AS n_tokens",
    )
    targets = {
        "source": {"web": 0.5, "books": 0.3, "code": 0.2},
        "lang": {"en": 0.7, "de": 0.3},
        "topic": {0: 0.2, 1: 0.4, 2: 0.4},
    }
    result = mark_sampled(documents, fit_mix(documents, targets, 0.3)).toPandas()
    token_budget = 0.3 * result.n_tokens.sum()
    for dimension, target in targets.items():
        expected_tokens = (
            (result.n_tokens * result.probability).groupby(result[dimension]).sum()
        )
        sampled_tokens = (
            (result.n_tokens * result.kept).groupby(result[dimension]).sum()
        )
        assert (expected_tokens / token_budget).to_dict() == pytest.approx(
            target, abs=1e-4
        )
        assert (sampled_tokens / token_budget).to_dict() == pytest.approx(
            target, abs=0.015
        )


def test_handles_undersized_untargeted_missing_and_excluded_sources(spark):
    profiles = [
        ("big", 700),
        ("small", 20),
        ("out", 80),
        ("unnamed", 100),
        (None, 100),
        ("big", None),
        ("big", -5),
    ]
    documents = frame(
        spark,
        PROFILE_SCHEMA,
        *((doc_id, *profile) for doc_id, profile in enumerate(profiles)),
    )
    mix = fit_mix(documents, {"source": {"big": 1, "small": 1, "out": 0, "absent": 5}})
    actual = {
        row.source: row.probability for row in mark_sampled(documents, mix).collect()
    }
    assert actual == pytest.approx(
        {"big": 380 / 700, "small": 1, "out": 0, "unnamed": 0.5, None: 0.5}
    )


def test_conflicting_targets_warn_and_prioritize_first_dimension(caplog):
    category_codes = np.array([0, 1])
    weights = [np.array([3.0, 1.0]), np.array([1.0, 3.0])]
    with caplog.at_level(logging.WARNING):
        assert rake(
            [category_codes, category_codes], np.array([100, 100]), weights, 0.2
        ) == pytest.approx([0.3, 0.1])
    assert "cannot all be met" in caplog.text


def test_tempered_targets_keep_top_values_by_token_count(spark):
    documents = frame(
        spark,
        PROFILE_SCHEMA,
        (1, "a", 60),
        (2, "a", 40),
        (3, "c", 25),
        (4, "b", 25),
        (5, None, 900),
    )
    assert compute_tempered_targets(documents, {"source": 0.5}, max_values=2) == {
        "source": {"a": 10, "b": 5}
    }


def test_high_cardinality_sources_match_targets(spark):
    documents = spark.range(15_000).selectExpr(
        "id AS doc_id",
        "string(id % 5000) AS source",
        "id % 1000 AS value",
        "10 + id % 5000 % 7 AS n_tokens",
    )
    targets = compute_tempered_targets(documents, {"source": 0.0, "value": 0.0})
    result = mark_sampled(documents, fit_mix(documents, targets)).toPandas()
    expected_tokens = (
        (result.n_tokens * result.probability).groupby(result.source).sum()
    )
    assert list(expected_tokens) == pytest.approx(
        [result.n_tokens.sum() / 2 / 5000] * 5000
    )


def test_rejects_too_many_values_or_cells_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.mixing.MAX_CELLS", 10)
    documents = spark.range(20).selectExpr(
        "id AS doc_id", "id % 4 AS source", "id % 5 AS lang", "1 AS n_tokens"
    )
    with pytest.raises(ValueError, match="10 values of doc_id"):
        compute_tempered_targets(documents, {"doc_id": 0.5})
    with pytest.raises(ValueError, match="10 cells"):
        fit_mix(
            documents, compute_tempered_targets(documents, {"source": 0.5, "lang": 0.5})
        )


def test_sampling_is_deterministic_with_duplicates_and_column_collisions(spark):
    rows = [(doc_id, "a", 1) for doc_id in [*range(100), None]] * 2
    documents = frame(spark, PROFILE_SCHEMA, *rows).withColumns(
        dict.fromkeys(["cell", "probability", "kept"], lit("own"))
    )
    mix = fit_mix(documents, {"source": {"a": 1}})
    baseline, repartitioned = (
        mark_sampled(df, mix).collect() for df in (documents, documents.repartition(5))
    )
    assert (
        len(baseline) == 202
        and len(set(baseline)) == 101
        and set(baseline) == set(repartitioned)
    )
    assert {(row.cell, row.probability, row.kept) for row in baseline} == {
        ("own", 0.5, True),
        ("own", 0.5, False),
    }
    assert set(mark_sampled(documents, mix, seed=1).collect()) != set(baseline)


def test_texts_with_similar_vocabulary_share_topic(spark):
    texts = [
        None,
        "",
        "astronomy " * 400_000,
        f"{generate_text(0, 20)} {'astronomy ' * 30}",
        "cooking of the cooking",
    ]
    profiles = (
        with_tokens_and_topic(frame(spark, "text string", *zip(texts)), topics=64)
        .drop("text")
        .collect()
    )
    assert [row.n_tokens for row in profiles] == [0, 0, 400_000, 50, 4]
    assert (
        profiles[0].topic == 0
        and profiles[2].topic == profiles[3].topic != profiles[4].topic
    )


def test_empty_table(spark):
    empty_df = frame(spark, PROFILE_SCHEMA)
    assert (
        mark_sampled(
            empty_df,
            fit_mix(empty_df, compute_tempered_targets(empty_df, {"source": 0.5})),
        ).collect()
        == []
    )
