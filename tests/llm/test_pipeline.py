"""Tests that each corpus pipeline stage filters the expected rows and leaves the rest unchanged."""

import pytest
from pyspark.sql.functions import lit, sha2

import corpus_pipeline
from tests.building import frame
from tests.comparison import sample_data_dir
from tests.llm.prose import replace_words
from tillhouse.llm.queries import read_table
from tillhouse.session import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "component_id",
    "topic",
    "n_tokens",
    "probability",
    "document",
    "fields",
    "token_ids",
)


@pytest.fixture(scope="module")
def sample():
    return sample_data_dir("sf0.01")


def test_injected_documents_are_dropped_at_expected_stage(spark, sample):
    documents_df = read_table(spark, sample, "documents")
    high_quality_df = documents_df.join(
        read_table(spark, sample, "labels"), "doc_id"
    ).where("quality = 1 AND n_chars > 3000")
    clean_text, other_text = (
        " ".join(row.text.split()[::-1])
        for row in high_quality_df.orderBy("doc_id").take(2)
    )
    # Synthetic low-quality, foreign-language and duplicate documents.
    injected_texts = {
        -1: None,
        -2: "",
        -3: clean_text.replace(" ", "$$$ "),
        -4: clean_text.translate(
            dict(zip(range(ord("a"), ord("z") + 1), range(ord("а"), ord("я"))))
        ),
        -5: replace_words(clean_text, 0, 2),
        -6: clean_text,
        -7: clean_text,
        -8: other_text,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *injected_texts.items(),
            (-8, other_text),
            (None, other_text),
        ]
    ]
    df = documents_df.union(frame(spark, DOCUMENT_SCHEMA, *rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )

    remaining_ids, row_counts = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, df = df, materialize(stage(spark, df, sample))
        assert name == "tokens" or (
            df.columns == input_df.columns and df.exceptAll(input_df).isEmpty()
        )
        remaining_ids[name], row_counts[name] = (
            sorted(row.doc_id for row in df.where("doc_id < 0").collect()),
            df.count(),
        )
    assert remaining_ids["quality"] == [-8, -8, -7, -6, -5, -4]
    assert remaining_ids["language"] == [-8, -8, -7, -6, -5]
    assert remaining_ids["near_duplicates"] == [-8, -7]
    assert row_counts["language"] == row_counts["quality"] - 1
    assert (
        row_counts["tokens"]
        == row_counts["mixing"]
        == pytest.approx(row_counts["near_duplicates"] / 2, rel=0.2)
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input(spark, stage):
    assert (
        stage(
            spark, frame(spark, DOCUMENT_SCHEMA), sample_data_dir("sf0.001")
        ).collect()
        == []
    )


def test_stages_handle_null_blank_and_long_text(spark):
    data_dir = sample_data_dir("sf0.001")
    long_text = " ".join(f"{word}{i}" for i in range(100_000) for word in ("of", "the"))
    rows = [
        (None,) * 5,
        (1, None, "en", "web", 0),
        (2, " ", "en", None, 1),
        (3, long_text, "en", "web", len(long_text)),
    ]
    df = frame(spark, DOCUMENT_SCHEMA, *rows)
    remaining_ids = {
        name: {row[0] for row in stage(spark, df, data_dir).collect()}
        for name, stage in corpus_pipeline.STAGES
    }
    assert remaining_ids["quality"] <= {3} and remaining_ids["language"] == {3}
    assert (
        remaining_ids["mixing"]
        <= remaining_ids["near_duplicates"]
        == remaining_ids["tokens"]
        == {None, 1, 2, 3}
    )


def test_pipeline_output_decodes_to_source_documents(spark):
    data_dir = sample_data_dir("sf0.001")
    hashes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", sha2("text", 256).alias("decoded_sha256")
    )
    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert (
        50
        < tokens_df.count()
        == tokens_df.join(hashes_df, hashes_df.columns)
        .select("decoded_sha256")
        .distinct()
        .count()
    )
