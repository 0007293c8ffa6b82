"""Predefined corpus jobs with production settings. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm import bpe
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language import LanguageModel, fit_language_model, identify_language
from tillhouse.llm.main_text import extract_main_text, fit_block_classifier
from tillhouse.llm.mixing import (
    SamplingMix,
    mark_sampled,
    fit_mix,
    compute_tempered_targets,
    with_tokens_and_topic,
)
from tillhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tillhouse.llm.sharding import assign_shards, get_shard_id
from tillhouse.llm.top_k import quantize, top_k
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_WORDS,
    UrlRule,
    fit_url_classifier,
    fit_word_model,
    classify_urls,
    segment_urls,
    get_word_initial_tokens,
)
from tillhouse.llm.vocabularies import read_ranked_pieces, get_vocabulary_path
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.session import materialize, make_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# The mix samples half of the tokens, downweights large sources and languages, and weights topics equally.
MIX_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.0}
MIX_TOKEN_SHARE = 0.5
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
# Each task holds about four copies of a batch off-heap, which uses too much memory at Spark's default of 64 MiB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "12m"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a classifier on the words in the URL."""
    pages = read_table(spark, data_dir, "pages")
    lexicon = get_word_initial_tokens(
        read_ranked_pieces(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    )
    word_model = fit_word_model(pages, [*lexicon, *BLOCKLIST_WORDS])
    segmented_df = segment_urls(
        pages.select("page_id", "url"), word_model, keep_whole=BLOCKLIST_WORDS
    )
    classified_df = classify_urls(
        segmented_df, URL_RULES, fit_url_classifier(segmented_df)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "tokens", "block_probability"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the data and holding out the rest for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions_df = identify_language(
        documents, train_language_model(documents.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing menus, notices, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_classifier(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and `kept` flag in a mix balanced by source, language and topic."""
    profiles = build_mix_profiles(read_table(spark, data_dir, "documents"))
    return mark_sampled(profiles, fit_balanced_mix(profiles))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and read the records back. A corrupt record fails the job."""
    pages = read_table(spark, data_dir, "pages")
    warc_dir = make_scratch_path(spark, "warc")
    write_warc(pages, warc_dir)
    key_type = pages.schema["page_id"].dataType.simpleString()
    is_revisit = "headers['warc-type'] = 'revisit'"
    return read_warc(spark, warc_dir).selectExpr(
        f"CAST(if(error IS NULL, headers['page-id'], raise_error(path || ': ' || error)) AS {key_type}) AS page_id",
        f"if({is_revisit}, bigint(http_headers['content-length']), bigint(octet_length(payload))) AS payload_bytes",
        f"if({is_revisit}, split_part(headers['warc-payload-digest'], ':', 2), sha2(payload, 256)) AS payload_digest",
        "headers['warc-type'] AS record_type",
        f"CAST(headers['refers-to-page-id'] AS {key_type}) AS refers_to",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repetitions in each document, and flag whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents, train_quality_model(spark, data_dir)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by quantized inner product for each embedding whose ID is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return compute_token_digests(documents).drop("token_ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, and report its shard if one more were added."""
    text = coalesce("text", lit(""))
    size_bytes = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    metadata_cols = (
        "doc_id",
        size_bytes.alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select(*metadata_cols),
        "doc_id",
        SHARDS,
    )
    return sharded_df.withColumn("grown_shard", get_shard_id(col("doc_id"), SHARDS + 1))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, setting an Arrow batch size limit suited to text if the session has none."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the `documents` and `labels` tables in `data_dir`."""
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents, using a public multilingual vocabulary."""
    return fit_language_model(
        documents,
        read_ranked_pieces(get_vocabulary_path("byte_bpe_multi_50k.tiktoken")),
    )


def build_mix_profiles(documents: DataFrame) -> DataFrame:
    """Materialize the per-document metadata needed for mixing, without the text."""
    return materialize(
        with_tokens_and_topic(
            documents.select("doc_id", "source", "lang", "text")
        ).drop("text")
    )


def fit_balanced_mix(profiles: DataFrame) -> SamplingMix:
    """Fit a sampling mix to the document profiles using `MIX_EXPONENTS`."""
    return fit_mix(
        profiles, compute_tempered_targets(profiles, MIX_EXPONENTS), MIX_TOKEN_SHARE
    )


def compute_token_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token count, token IDs, and SHA-256 digests of the comma-joined IDs and decoded text."""
    tokenizer = bpe.BytePairTokenizer.from_file(
        get_vocabulary_path("byte_bpe_50k.json")
    )
    return bpe.round_trip(documents, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
