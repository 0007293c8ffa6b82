"""The ready-made corpus jobs, on the sample tables and on small tables of odd rows."""

import hashlib
import html
import math
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, assert_rows, sample_data_dir
from tests.llm.prose import generate_text
from tests.llm.test_sharding import assert_contiguous_slots
from tillhouse.llm import queries
from tillhouse.llm.vocabularies import get_vocabulary_path
from tillhouse.sql_files import read_sql


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        " ",
        "é",
        "É",
        "a b",
        "A  b",
        "<|endoftext|>",
        *[generate_text(0, 40)] * 3,
        "x\nx\n" * 9,
    ]
    urls = [
        None,
        "",
        "a.net/",
        "x://NET/",
        "x://a.example.net/en/?",
        "x://example.com/de",
        "x://org/fr/#",
    ]
    vectors = [
        None,
        [],
        [math.nan],
        [None, 1.0],
        *([i % 3 - 1.001, 0.5] for i in range(8)),
    ]
    keys = [25 * i for i in range(len(texts))]
    tables = {
        "documents": {
            "doc_id": keys,
            "text": texts,
            "lang": ["aa", None] * 6,
            "source": [None, "web"] * 6,
        },
        "labels": {"doc_id": keys, "quality": [None, 0, 1] * 4},
        "pages": {"page_id": keys, "url": (urls * 2)[: len(keys)], "html": texts},
        "embeddings": {
            "vec_id": keys,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def sample():
    return sample_data_dir("sf0.01")


@pytest.fixture(params=["sample", "odd_corpus"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_column_by_key(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_classes,
        queries.archived_pages,
        queries.nearest_embeddings,
    ],
)
def test_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), read_sql(f"llm/{job.__name__}"), data_dir)


def test_url_rules_take_precedence_over_classifier(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir).drop(
        "tokens", "block_probability"
    )
    assert_matches_sql(
        verdicts_df.where("rule IS NOT NULL"), read_sql("llm/ruled_urls"), data_dir
    )
    for row in verdicts_df.where("rule IS NULL").collect():
        assert (row.verdict == "block") == bool(
            re.search("ads-|adult|bets|casino|pills|spam", row.host)
        )


def test_hostname_is_segmented_despite_repeated_mentions(spark, tmp_path):
    # Both sites are fictional.
    casino_page = "http://bestonlinecasino.example/", "<h1>BestOnlineCasino</h1>"
    library_page = (
        "http://citylibrary.example/",
        "<p>Avoid bestonlinecasino.example and read a book.</p>",
    )
    urls, htmls = zip(*[casino_page, library_page] * 20)
    pq.write_table(
        pa.table({"page_id": range(40), "url": urls, "html": htmls}),
        tmp_path / "pages.parquet",
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path)).selectExpr(
        "array_join(tokens, ' ')", "verdict"
    )
    assert_rows(
        verdicts_df,
        [("best online casino example", "block"), ("city library example", "allow")]
        * 20,
    )


def test_quality_counts_match_reference_sql(spark, data_dir):
    counts_df = queries.document_quality(spark, data_dir).drop("kept", "probability")
    assert_matches_sql(counts_df, read_sql("llm/quality_counts"), data_dir)


def test_quality_model_generalizes_to_another_sample(spark, sample):
    eval_dir = sample_data_dir("sf0.1")
    labelled_df = queries.read_table(spark, eval_dir, "documents").join(
        queries.read_table(spark, eval_dir, "labels"), "doc_id"
    )
    scored_df = queries.score_quality(
        labelled_df, queries.train_quality_model(spark, sample)
    ).where("NOT base_failed")
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.05


def test_language_detection_on_held_out_documents(spark, sample):
    languages = read_column_by_key(sample, "documents", "lang")
    rows = queries.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_main_text_matches_article_content(spark, sample):
    expected = {}
    for page_id, page_html in read_column_by_key(sample, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    actual_df = queries.page_main_texts(spark, sample).drop("url")
    assert_rows(
        actual_df, [(page_id, text, len(text)) for page_id, text in expected.items()]
    )


def test_training_mix_samples_half_of_tokens_with_temperature_scaling(spark, sample):
    mix_pdf = queries.training_mix(spark, sample).toPandas()
    for dimension, exponent in queries.MIX_EXPONENTS.items():
        weights = mix_pdf.n_tokens.groupby(mix_pdf[dimension]).sum() ** exponent
        expected_tokens = (
            (mix_pdf.n_tokens * mix_pdf.probability).groupby(mix_pdf[dimension]).sum()
        )
        assert list(expected_tokens) == pytest.approx(
            list(weights / weights.sum() * mix_pdf.n_tokens.sum() / 2), rel=1e-3
        )


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    expected = []
    for doc_id, text in read_column_by_key(data_dir, "documents", "text").items():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_rows(queries.document_tokens(spark, data_dir), expected)


def test_shards_are_assigned_without_python_udfs(spark, data_dir, monkeypatch):
    sharded_df = queries.document_shards(spark, data_dir)
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_column_by_key(data_dir, "documents", "text").items()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_contiguous_slots(rows := sharded_df.collect())
    assert all(
        row.grown_shard in (row.shard, 40) and 0 <= row.shard < 40 for row in rows
    )
    # Disable materialization so that a single physical plan covers every step.
    monkeypatch.setattr("tillhouse.llm.sharding.materialize", lambda df: df)
    plan = (
        queries.document_shards(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "crc32" in plan and not re.search("Python|Pandas|Arrow", plan)
