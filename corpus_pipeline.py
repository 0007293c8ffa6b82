"""Turn raw documents into training tokens: filter by quality and language, deduplicate, mix, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
return a subset of their input rows with every column unchanged, regardless of column names. All stages return an
empty result for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language import filter_by_language
from tillhouse.llm.mixing import mark_sampled, with_tokens_and_topic
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import (
    fit_balanced_mix,
    train_language_model,
    build_mix_profiles,
    train_quality_model,
    read_table,
    compute_token_digests,
)
from tillhouse.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or rated low quality by a classifier trained on `labels`.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or do not confidently match one of the corpus's labelled languages.

    Prediction uses only the text, so a document's own `lang` may be null or wrong. Duplicate rows are either all kept
    or all dropped. If no document has a language label, there is no training data and all rows are kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of exact and near duplicates. Keep rows with no id or no words."""
    return JaccardJoin().drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens so that sources, languages and topics match their target proportions.

    A null source or language keeps its original proportion. Duplicate rows are either all kept or all dropped.
    """
    nested_df = docs.select(
        struct("*").alias("document"), "doc_id", "source", "lang", "text"
    )
    return (
        mark_sampled(
            with_tokens_and_topic(nested_df), fit_balanced_mix(build_mix_profiles(docs))
        )
        .where("kept")
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded text. Null text has no tokens."""
    return compute_token_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
