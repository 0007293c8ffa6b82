"""Tests for URL parsing, rule precedence, word segmentation and naive Bayes. All hosts are fictional."""

import itertools
import math
import random

import pytest

from tests.building import frame
from tillhouse.llm.frames import BROADCAST_BYTES_SETTING
from tillhouse.llm.url_filter import (
    UrlRule,
    UrlClassifier,
    fit_url_classifier,
    fit_word_model,
    classify_urls,
    segment_urls,
    viterbi,
    get_word_initial_tokens,
)
from tillhouse.llm.vocabularies import read_ranked_pieces, get_vocabulary_path
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING

BAD_WORDS = ("casino", "poker", "bonus", "lucky", "spin")
GOOD_WORDS = ("garden", "city", "library", "school", "roads")
PAGE_SCHEMA = "url string, html string"


@pytest.fixture(scope="module")
def words(spark):
    lexicon = get_word_initial_tokens(
        read_ranked_pieces(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    )
    corpus_df = frame(
        spark,
        PAGE_SCHEMA,
        (None, "<p class=hiddenword>Zorblat, zorblat!</p>"),
        (None, None),
    )
    return fit_word_model(corpus_df, lexicon)


def build_segmented_urls(spark, word_model, urls):
    return segment_urls(frame(spark, "url string", *zip(urls)), word_model)


def test_viterbi_matches_brute_force():
    rng = random.Random(0)
    vocabulary = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in itertools.product("ab", repeat=length)
    ]
    log_probs = {word: -rng.uniform(1, 9) for word in vocabulary}

    def score_split(split):
        return sum(log_probs.get(word, -9 - len(word) * math.log(10)) for word in split)

    def enumerate_splits(text):
        return [
            [text[:end], *rest]
            for end in range(1, len(text) + 1)
            for rest in enumerate_splits(text[end:])
        ] or [[]]

    for text in ("".join(rng.choices("abc", [5, 5, 1], k=9)) for _ in range(30)):
        assert "".join(viterbi(text, log_probs, -9.0)) == text
        assert score_split(viterbi(text, log_probs, -9.0)) == pytest.approx(
            max(map(score_split, enumerate_splits(text)))
        )


def test_segments_urls_using_lexicon_and_corpus_words(spark, words):
    expected = {
        "x://bestonlinecasino": ["best", "online", "casino"],
        "x://zorblatroads/City%2Fschool_7?garden": [
            "zorblat",
            "roads",
            "city",
            "school",
        ],
        "x://127.0.0.1/": [],
        None: [],
    }
    assert (
        dict(
            build_segmented_urls(spark, words, expected)
            .select("url", "tokens")
            .collect()
        )
        == expected
    )
    assert words.words.where("word = 'hiddenword'").isEmpty()


def test_keep_whole_applies_only_to_standalone_words(spark):
    # The page and hosts are fictional.
    model = fit_word_model(
        frame(spark, PAGE_SCHEMA, (None, "alphabet bet s " * 100 + "alpha bets"))
    )
    urls_df = frame(spark, "url string", ("x://bets.alphabets",))
    assert segment_urls(urls_df, model).first().tokens == ["bet", "s", "alphabet", "s"]
    assert segment_urls(urls_df, model, keep_whole=["bets"]).first().tokens == [
        "bets",
        "alphabet",
        "s",
    ]


def test_word_model_excludes_page_hostname_and_dotted_names(spark):
    pages = (
        ("x://ab.cd/ef", "AB ab cd ef été"),
        ("x://ef", "ab ef www.gh.ij. " + "k" * 25),
        ("x://kl", None),
    )
    model = fit_word_model(frame(spark, PAGE_SCHEMA, *pages).coalesce(1))
    assert dict(model.words.collect()) == pytest.approx(
        dict.fromkeys(["ab", "ef", "été"], math.log(1 / 6))
    )


def test_large_vocabulary_retains_rarest_word(spark):
    frequent_words = " ".join(map("".join, itertools.product("abcdefghijkl", repeat=5)))
    model = fit_word_model(
        frame(
            spark,
            PAGE_SCHEMA,
            (None, frequent_words),
            (None, frequent_words),
            (None, "zorblat"),
        )
    )
    assert model.words.count() == 12**5 + 1
    assert build_segmented_urls(
        spark, model, ["x://zorblatzorblat"]
    ).first().tokens == ["zorblat", "zorblat"]


def test_shuffle_and_salted_joins_match_in_memory_models(spark, words, configure):
    configure(
        {
            HOT_KEY_ROWS_SETTING: "20",
            BROADCAST_BYTES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(0)
    hosts = [
        "".join(rng.choices([*BAD_WORDS, *GOOD_WORDS, "q", "é", "𐐨"], k=4))
        for _ in range(100)
    ]
    urls_df = build_segmented_urls(
        spark, words, [f"x://{host}" for host in hosts + hosts[:1] * 50]
    )
    model = fit_url_classifier(urls_df)
    log_probs = dict(words.words.collect())
    log_odds = dict(model.evidence.collect())
    classified_rows = classify_urls(urls_df, [], model).collect()
    assert len(classified_rows) == 150
    for row in classified_rows:
        assert row.tokens == viterbi(row.host, log_probs, words.log_unknown)
        odds = math.exp(model.prior + sum(map(log_odds.get, row.tokens)))
        assert row.block_probability == pytest.approx(odds / (1 + odds))


def test_parses_urls_and_applies_longest_matching_rule(spark, words):
    rules = [
        UrlRule("block", "net"),
        UrlRule("allow", "a.net", "/en/"),
        UrlRule("block", "net", "/en/xy"),
    ]
    rules += [
        UrlRule("allow", "org"),
        UrlRule("block", "org"),
        UrlRule("block", "net", "/en/xyz"),
    ]
    expected = {
        "HTTP://WWW.A.Net/en/Page?q=/x#y": (
            "www.a.net",
            "/en/Page",
            "a.net/en/",
            "allow",
        ),
        "http://a.net/en/xy": ("a.net", "/en/xy", "a.net/en/", "allow"),
        "http://a.net/en/xyz": ("a.net", "/en/xyz", "net/en/xyz", "block"),
        "http://aa.net/en/": ("aa.net", "/en/", "net/", "block"),
        "http://a.net/EN/\n": ("a.net", "/EN/\n", "net/", "block"),
        "x://org/://y": ("org", "/://y", "org/", "block"),
        "http://a.net#/en/": ("a.net", "", None, "allow"),
        "http://É.planet:80/": ("É.planet:80", "/", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    schema = "url string, host int, tokens int, verdict int, fields int, evidence int, list int"
    urls_df = frame(
        spark, schema, *((url, 1, 1, 1, 2, 3, 4) for url in [*expected, None])
    )
    allow_all_model = UrlClassifier(-1.0, frame(spark, "token string, log_odds double"))
    classified_rows = classify_urls(
        segment_urls(urls_df, words), rules, allow_all_model
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected
    assert [(row.fields, row.evidence, row.list) for row in classified_rows] == [
        (2, 3, 4)
    ] * (len(expected) + 1)


def test_naive_bayes_matches_hand_computed_odds(spark, words):
    rows = [
        ("x://luckycasino/casino", True),
        ("x://luckygarden", False),
        ("x://garden", False),
        ("x://city", None),
    ]
    labelled_df = segment_urls(frame(spark, "url string, bad boolean", *rows), words)
    model = fit_url_classifier(labelled_df, blocked="bad", smoothing=1)
    odds = {token: math.exp(log_odds) for token, log_odds in model.evidence.collect()}
    assert odds == pytest.approx({"casino": 3, "lucky": 1, "garden": 1 / 3})
    assert math.exp(model.prior) == pytest.approx(2 / 3)


def test_classifier_generalizes_to_held_out_hosts_without_seed_words(spark, words):
    names = [
        "".join(pair)
        for group in (BAD_WORDS, GOOD_WORDS)
        for pair in itertools.product(group[:2], group)
    ]
    model = fit_url_classifier(
        build_segmented_urls(
            spark, words, [f"http://{name}.example/" for name in names]
        )
    )
    held_out = {
        "http://luckyspinbonus.example/": "block",
        "http://blog.example/2024/luckybonus.html": "block",
        "http://schoolroads.example/": "allow",
        "http://library.example/" + "cityschool" * 10_000: "allow",
    }
    classified_df = classify_urls(
        build_segmented_urls(spark, words, held_out), [], model
    )
    assert dict(classified_df.select("url", "verdict").collect()) == held_out
    overridden_df = classify_urls(classified_df, [UrlRule("allow", "example")], model)
    assert {row.verdict for row in overridden_df.collect()} == {"allow"}


def test_empty_table(spark):
    empty_word_model = fit_word_model(frame(spark, PAGE_SCHEMA))
    empty_df = build_segmented_urls(spark, empty_word_model, [])
    untrained_model = fit_url_classifier(empty_df)
    assert classify_urls(empty_df, [], untrained_model).collect() == []
    assert (
        classify_urls(
            build_segmented_urls(spark, empty_word_model, ["x://casino"]),
            [],
            untrained_model,
        )
        .first()
        .verdict
        == "allow"
    )
