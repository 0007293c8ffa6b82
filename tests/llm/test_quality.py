"""Tests for quality metrics against hand-computed values and for the classifier on held-out documents."""

import random

import numpy as np
import pytest

from tests.building import frame
from tests.llm.prose import generate_text
from tillhouse.llm.logistic import SparseRows, fit_logistic, sigmoid
from tillhouse.llm.quality import fit_quality_model, score_quality, filter_by_quality

DOCUMENTS = "doc_id long, text string"
LABELS = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_document(doc_id):
    """Generate document text, deliberately corrupting it for every third ID."""
    text = generate_text(doc_id, 40)
    return (
        text
        if doc_id % 3
        else text.replace(" ", " | " if doc_id % 2 else "!! ").upper()
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df = frame(
        spark,
        DOCUMENTS,
        *((n, generate_document(n)) for n in range(240)),
        (240, None),
        (1, generate_document(1)),
    )
    labels = [(n, int(n % 3 > 0)) for n in range(241)] + [
        (None, 1),
        (4, None),
        (5, 7),
        (1, 1),
        (999, 0),
    ]
    return fit_quality_model(
        documents_df, frame(spark, LABELS, *labels), shard_bytes=30_000
    )


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        (None, (0, 0, 0, 0, 0, True)),
        (" \n\n\t", (0, 0, 0, 0, 0, True)),
        ("é😀\x0ba\xa0b <#>", (3, 8, 3, 0, 0, True)),
        ("a\n\n \na\n \na \nA\na", (5, 5, 0, 2, 0, True)),
        ("a a a a a a b c d e", (10, 10, 0, 0, 6, True)),
        (
            "a b c d e " + " ".join(map(str, range(10, 50))) + " a b c d e",
            (50, 90, 0, 0, 10, False),
        ),
        (
            "a b c d e " + " ".join(map(str, range(10, 49))) + "\na b c d e",
            (49, 88, 0, 0, 10, True),
        ),
        ("a b c d e A b c d e", (10, 10, 0, 0, 0, False)),
    ],
)
def test_counts_are_independent_for_adjacent_duplicate_rows(spark, model, text, counts):
    scored_rows = score_quality(
        frame(spark, "text string", (text,), (text,)).coalesce(1), model
    ).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in scored_rows] == [
        counts,
        counts,
    ]
    assert not any(row.kept and row.base_failed for row in scored_rows)


def test_held_out_documents(spark, model):
    documents_df = frame(
        spark, DOCUMENTS, *((n, generate_document(n)) for n in range(1000, 1090))
    )
    assert [row.doc_id for row in filter_by_quality(documents_df, model).collect()] == [
        n for n in range(1000, 1090) if n % 3
    ]


def test_long_text_is_scored_without_truncation(spark, model):
    clean_text = generate_text("long", 300_000)
    documents_df = frame(
        spark,
        "text string",
        (clean_text,),
        (clean_text[:50_000] + clean_text.replace(" ", "!! ").upper(),),
    )
    scored_rows = (
        score_quality(documents_df, model)
        .select("base_failed", "kept", "n_words")
        .collect()
    )
    assert scored_rows[0] == (False, True, 300_000) and scored_rows[1][:2] == (
        False,
        False,
    )


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = random.Random(0)
    documents_df = frame(
        spark, DOCUMENTS, *((n, generate_document(n)) for n in range(1800))
    )
    labels_df = frame(
        spark,
        LABELS,
        *((n, int(rng.random() < (0.8 if n % 3 else 0.3))) for n in range(1500)),
    )
    scored_df = score_quality(
        documents_df.where("doc_id >= 1500"),
        fit_quality_model(documents_df, labels_df, penalty=1e-3),
    )
    means = dict(
        scored_df.groupBy(scored_df.doc_id % 3 > 0).avg("probability").collect()
    )
    assert means == {
        True: pytest.approx(0.8, abs=0.05),
        False: pytest.approx(0.3, abs=0.05),
    }


def test_conflicting_column_names(spark, model):
    documents_df = frame(
        spark, "text string, KEPT string, fields int", (generate_document(1), "old", 7)
    )
    scored_row = score_quality(documents_df, model).first()
    assert (scored_row.kept, scored_row.fields) == (True, 7)
    assert filter_by_quality(documents_df, model).collect() == documents_df.collect()


def test_untrained_model_rejects_by_rules_only(spark):
    untrained_model = fit_quality_model(frame(spark, DOCUMENTS), frame(spark, LABELS))
    scored_rows = score_quality(
        frame(spark, "text string", (generate_document(3),), ("short",)),
        untrained_model,
    ).collect()
    assert [(row.kept, row.probability) for row in scored_rows] == [
        (True, 0.5),
        (False, 0.5),
    ]
    assert score_quality(frame(spark, DOCUMENTS), untrained_model).collect() == []


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(500, 3))
    true_weights = np.array([2.0, -1.0, 0.5])
    fitted_weights = fit_logistic(
        SparseRows.from_dense(features),
        sigmoid(features @ true_weights),
        np.zeros(3),
        1e-9,
    )
    assert fitted_weights == pytest.approx(true_weights, abs=1e-3)
