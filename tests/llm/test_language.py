"""Test that the forward algorithm sums over all segmentations and that trained models identify languages."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.building import frame
from tests.llm.prose import SYLLABLES, generate_text
from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language,
)

BYTES = [bytes([byte]) for byte in range(256)]
PIECES = [
    *BYTES,
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b" ab",
    b"bb",
    b"abab",
    b"ka",
    b"sch",
    b"eau",
]


def segmentations(data):
    if not data:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(data[len(PIECES[piece_id]) :])
    ]


@pytest.fixture(scope="module")
def random_model():
    probabilities = np.random.default_rng(0).uniform(0.05, 1, (len(PIECES), 3))
    return LanguageModel(
        SuffixAutomaton(PIECES), ["x", "y"], np.log(probabilities).astype(np.float32)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(seed, 600, language))
        for language in SYLLABLES
        for seed in range(10)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("dd", None),
        ("ee", " "),
        rows[0],
        ("aa", "ka" * 5000),
    ]
    return fit_language_model(
        frame(spark, "lang string, text string", *rows, *edge_case_rows), PIECES
    )


def test_likelihood_sums_over_all_segmentations(random_model):
    texts = ["ababab", "b abba\n\taba aba", "é", ""]
    log_probs = random_model.log_probabilities.astype(float)

    def compute_word_log_likelihood(word):
        return np.log(
            sum(
                np.exp(log_probs[pieces].sum(axis=0))
                for pieces in segmentations(f" {word}".encode())
            )
        )

    expected = [
        sum(map(compute_word_log_likelihood, text.split()), np.zeros(3))
        for text in texts
    ]
    assert random_model.log_likelihoods(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_expected_counts_are_weighted_over_all_segmentations(random_model):
    words = ["ababab", "abba", "ab"]
    languages = [0, 1, 0]
    counts = [2, 3, 5]
    actual = np.zeros((len(PIECES), 3))
    expected = np.zeros((len(PIECES), 3))
    random_model.add_expected_uses(
        actual, pa.array(words), np.array(languages), np.array(counts)
    )
    for word, language, count in zip(words, languages, counts):
        word_segmentations = segmentations(f" {word}".encode())
        weights = [
            math.exp(random_model.log_probabilities[pieces, language].sum())
            for pieces in word_segmentations
        ]
        for pieces, weight in zip(word_segmentations, weights):
            np.add.at(expected[:, language], pieces, count * weight / sum(weights))
    assert actual == pytest.approx(expected, abs=1e-4)


def test_identifies_held_out_five_word_texts(spark, model):
    rows = [
        (language, generate_text(f"new {i}", 5, language))
        for language in SYLLABLES
        for i in range(50)
    ]
    predicted = identify_language(
        frame(spark, "lang string, text string", *rows), model
    ).collect()
    assert model.languages == list(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predicted)


def test_handles_non_alphabetic_texts_duplicates_and_column_collisions(spark, model):
    texts = [None, "", " \n", "12 + 3 😀", "12 + 3 😀"]
    documents = frame(
        spark,
        "text string, score string, fields int",
        *((text, "old", 7) for text in texts),
    )
    assert [tuple(row) for row in identify_language(documents, model).collect()] == [
        (t, 0, 7, "und") for t in texts
    ]


def test_long_texts_are_not_truncated(spark, model):
    texts = [
        f"{generate_text(0, 20_000, 'aa')} {generate_text(0, 200_000, 'bb')}",
        generate_text(0, 100_000, "cc").replace(" ", ""),
    ]
    predicted = identify_language(frame(spark, "text string", *zip(texts)), model)
    assert [row.lang_pred for row in predicted.select("lang_pred").collect()] == [
        "bb",
        "cc",
    ]


def test_drops_unknown_and_excluded_languages(spark, model):
    texts = [
        generate_text(1, 30, "aa"),
        generate_text(1, 30, "bb"),
        "Это совсем другой язык",
        None,
    ]
    documents = frame(spark, "number int, text string", *enumerate(texts))
    assert [row.number for row in filter_by_language(documents, model).collect()] == [
        0,
        1,
    ]
    assert [
        row.number
        for row in filter_by_language(documents, model, wanted=["bb"]).collect()
    ] == [1]


def test_ties_resolve_to_first_language(spark):
    documents = frame(
        spark,
        "lang string, text string",
        ("y", "abab abab abab"),
        ("x", "abab abab abab"),
    )
    predicted = identify_language(
        documents, fit_language_model(documents, PIECES, iterations=1)
    ).first()
    assert (predicted.lang_pred, predicted.score) == ("x", pytest.approx(0.5))


def test_empty_training_data(spark):
    empty_df = frame(spark, "lang string, text string")
    untrained_model = fit_language_model(empty_df, PIECES)
    assert identify_language(empty_df, untrained_model).collect() == []
    assert identify_language(
        frame(spark, "text string", ("word",)), untrained_model
    ).first()[1:] == ("und", 0)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            frame(spark, "lang string, text string", ("x", "a"), ("y", "b")),
            PIECES,
            max_languages=1,
        )
