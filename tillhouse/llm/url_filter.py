"""Allow or block URLs using explicit rules, falling back to a classifier over the words in the host and path.

Names such as `bestonlinecasino` are segmented into their most likely words under a unigram model (Viterbi), which
avoids the false positives of substring matching. Multinomial naive Bayes then scores the words.

Both models are materialized tables accessed only through joins, so they retain the full vocabulary at any corpus size.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    flatten,
    lit,
    log,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tillhouse.llm.arrays import (
    binary_array,
    byte_lengths,
    flat_bytes,
    counts_to_offsets,
    parent_indices,
    struct_array,
    slice_by_bytes,
)
from tillhouse.llm.frames import (
    broadcast_if_small,
    column,
    digest,
    map_texts,
    text_column,
    unique_column_name,
    with_struct_fields,
    with_lookups,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.skew import salted_join
from tillhouse.session import materialize, create_summary_df

ALLOW, BLOCK = "allow", "block"

# Keywords for gambling, adult, drug, advertising and fraud sites, used when a crawl has no labelled URLs.
BLOCKLIST_WORDS = (
    *("casino", "casinos", "poker", "bets", "betting", "gambling", "jackpot"),
    *("adult", "porn", "xxx", "escorts"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "spam"),
    *("phishing", "malware", "warez"),
)

MAX_WORD_LENGTH = 24
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Lowercases ASCII letters, preserves non-ASCII bytes and maps every other byte to a space.
LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
# Matches non-prose content: HTML tags and dotted names such as hostnames and filenames.
NON_PROSE_PATTERN = r"<[^<>]*>|[\w-]+(?:\.[a-z][\w-]*)+"
WORD_COUNT_CHUNK_BYTES = 8 * 2**20


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class WordModel:
    """A unigram model: a table of `word` and `log_probability`. Unknown words get a tenfold penalty per letter."""

    words: DataFrame
    log_unknown: float


@dataclass(frozen=True)
class UrlClassifier:
    """A multinomial naive Bayes model: the prior log odds of blocking and a table of per-token log-likelihood ratios."""

    prior: float
    evidence: DataFrame


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first `://` up to `/`, `?`, `#` or the end. Empty without `://`."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?`, `#` or the end. Empty without `://`."""
    return _extract_url_part(url, 2)


def fit_word_model(
    pages_df: DataFrame,
    ranked_words: Sequence[str] = (),
    html_col: str = "html",
    url_col: str = "url",
) -> WordModel:
    """Fit a unigram model by counting runs of up to 24 letters in the text of all pages.

    Dotted names and the letter runs of a page's own host are excluded. Otherwise, a site name that is often repeated
    or linked to would become a word and never be segmented. `ranked_words`, most frequent first, adds words that the
    corpus may lack. They share half the probability mass according to Zipf's law. Null HTML and tags are ignored.
    """
    texts_df = pages_df.select(
        text_column(html_col).alias("text"),
        extract_host(text_column(url_col)).alias("host"),
    )
    counts_df = texts_df.mapInArrow(
        _count_letter_runs, "word string, count long"
    ).withColumn("weight", lit(0.0))
    ranks = enumerate(dict.fromkeys(ranked_words), 1)
    zipf_rows = [{"word": word, "count": 0, "weight": 1 / rank} for rank, word in ranks]
    combined_df = counts_df.union(
        create_summary_df(
            pages_df.sparkSession, zipf_rows, "word string, count long, weight double"
        )
    )
    sum_exprs = F.sum("count").alias("count"), F.sum("weight").alias("weight")
    vocab_df = materialize(combined_df.groupBy("word").agg(*sum_exprs))

    total_count, total_weight = vocab_df.agg(*sum_exprs).first()
    probability = (
        col("count") / (total_count or 1) + col("weight") / (total_weight or 1)
    ) / 2
    words_df = vocab_df.select("word", log(probability).alias("log_probability"))
    return WordModel(
        words_df, words_df.agg(F.min("log_probability")).first()[0] or -1.0
    )


def get_word_initial_tokens(tokens: Sequence[bytes]) -> list[str]:
    """Return the word-initial tokens of a tokenizer vocabulary, for use as `ranked_words`."""
    return [
        token[1:].decode().lower()
        for token in tokens
        if token.startswith(b" ") and token[1:].isalpha()
    ]


def viterbi(
    text: str, log_probabilities: Mapping[str, float], log_unknown: float
) -> list[str]:
    """Return the most likely word segmentation of `text`. Ties go to the segmentation with the longer last word."""

    def score_word(word: str) -> float:
        return log_probabilities.get(word, log_unknown - len(word) * math.log(10))

    scores, backpointers = [0.0], [0]
    for end in range(1, len(text) + 1):
        path_scores = {
            start: scores[start] + score_word(text[start:end])
            for start in range(end)[-MAX_WORD_LENGTH:]
        }
        backpointers.append(max(path_scores, key=path_scores.get))
        scores.append(path_scores[backpointers[-1]])
    words, end = [], len(text)
    while end:
        words.append(text[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def segment_urls(
    df: DataFrame,
    model: WordModel,
    url_col: str = "url",
    keep_whole: Collection[str] = (),
) -> DataFrame:
    """Add or replace the `host`, `path` and `tokens` columns. `tokens` holds the host and path words in order.

    Digits, punctuation and percent escapes act only as separators. A null or malformed URL gets an empty host and path
    and no tokens. All rows are preserved, including duplicates, and empty input produces empty output. Each distinct
    letter run is segmented once. Rows may be shuffled and the result is materialized, so drop large columns such as
    the HTML first.

    A run that exactly matches a word in `keep_whole` is never split, even if its parts are more likely (`bet` + `s`).
    """
    parsed_df = df.withColumns(
        {
            "host": extract_host(text_column(url_col)),
            "path": extract_path(text_column(url_col)),
        }
    )
    runs = array_remove(
        regexp_extract_all(
            _ascii_lower(concat("host", "path")), lit(r"%[0-9a-f]{2}|(\pL+)")
        ),
        "",
    )
    segmentations_df = _segment_letter_runs(
        parsed_df.select(explode(runs).alias("run")), model, frozenset(keep_whole)
    )
    segmented_df = with_lookups(parsed_df, "tokens", runs, segmentations_df)
    return materialize(segmented_df.withColumn("tokens", flatten("tokens")))


def fit_url_classifier(
    segmented_df: DataFrame,
    blocked: str | None = None,
    blocklist: Collection[str] = BLOCKLIST_WORDS,
    smoothing: float = 0.1,
) -> UrlClassifier:
    """Fit a naive Bayes classifier from per-class token counts in the output of `segment_urls`.

    `blocked` names a boolean label column; rows with a null label are ignored. Without labels, URLs that contain a
    `blocklist` word are the positive examples, and the classifier learns which other words co-occur with them.
    Duplicate rows are counted each time. With no positive examples, nothing is blocked.
    """
    label = (
        column(blocked)
        if blocked
        else arrays_overlap("tokens", lit(list(blocklist)).cast("array<string>"))
    )
    # Append an empty sentinel token to each URL so that the same aggregation also counts URLs.
    examples_df = segmented_df.select(
        array_append("tokens", "").alias("tokens"), label.alias("blocked")
    )
    tokens_df = examples_df.where("blocked IS NOT NULL").select(
        explode("tokens").alias("token"), "blocked"
    )
    class_count_exprs = count_if("blocked").alias("bad"), count_if(
        ~col("blocked")
    ).alias("good")
    counts_df = materialize(tokens_df.groupBy("token").agg(*class_count_exprs))

    summary_rows = (
        counts_df.groupBy(col("token") == "")
        .agg(F.sum("bad"), F.sum("good"), count("*"))
        .collect()
    )
    totals = {is_url: counts for is_url, *counts in summary_rows}
    (blocked_urls, allowed_urls, _), (blocked_tokens, allowed_tokens, vocab_size) = (
        totals.get(True, (0, 0, 0)),
        totals.get(False, (0, 0, 1)),
    )
    blocked_likelihood = (col("bad") + smoothing) / (
        blocked_tokens + smoothing * vocab_size
    )
    allowed_likelihood = (col("good") + smoothing) / (
        allowed_tokens + smoothing * vocab_size
    )
    prior = (
        math.log((blocked_urls + smoothing) / (allowed_urls + smoothing))
        if blocked_urls
        else -math.inf
    )
    return UrlClassifier(
        prior,
        counts_df.where("token <> ''").select(
            "token", log(blocked_likelihood / allowed_likelihood).alias("log_odds")
        ),
    )


def classify_urls(
    segmented_df: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Add or replace the `rule`, `verdict` and `block_probability` columns in the output of `segment_urls`.

    The longest matching rule sets the verdict, and `rule` holds its host and path. Ties go to the longer host, then to
    `block`. If no rule matches, a URL is blocked when its block probability exceeds 0.5. Out-of-vocabulary tokens are
    ignored, and a URL without tokens is classified by the prior alone. All rows are preserved, including duplicates,
    and empty input produces empty output.
    """
    best_rule = _match_longest_rule(rules)
    evidence_col = unique_column_name(segmented_df, "evidence")
    annotated_df = with_struct_fields(
        with_lookups(segmented_df, evidence_col, col("tokens"), classifier.evidence),
        best_rule,
    )
    log_odds = aggregate(
        array_compact(evidence_col),
        lit(float(classifier.prior)),
        lambda acc, x: acc + x,
    )
    verdict = coalesce("verdict", when(log_odds > 0, BLOCK).otherwise(ALLOW))
    return annotated_df.withColumns(
        {"verdict": verdict, "block_probability": 1 / (1 + exp(-log_odds))}
    ).drop(evidence_col)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest `rule` matching a row's host and path, and its `verdict`. Both are null if none matches."""
    rules_by_host: dict[str, list[UrlRule]] = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
            raise ValueError(
                f"{rule} needs a host, and {ALLOW} or {BLOCK} as its verdict."
            )
        rules_by_host.setdefault(rule.host.lower(), []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)

    def find_best_rule(url: str) -> UrlRule | None:
        host, slash, rest = url.partition("/")
        labels = host.rsplit(".", max_labels)
        host_rules = (
            rule
            for start in range(len(labels))
            for rule in rules_by_host.get(".".join(labels[start:]), ())
        )
        matching_rules = (
            rule for rule in host_rules if (slash + rest).startswith(rule.path)
        )
        return max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )

    def match_batch(urls: pa.Array) -> pa.Array:
        best_rules = list(map(find_best_rule, urls.to_pylist()))
        return struct_array(
            rule=pa.array(
                [rule and rule.host + rule.path for rule in best_rules], pa.string()
            ),
            verdict=pa.array(
                [rule and rule.verdict for rule in best_rules], pa.string()
            ),
        )

    return map_texts(concat("host", "path"), match_batch, "rule string, verdict string")


def _segment_letter_runs(
    runs_df: DataFrame, model: WordModel, keep_whole: frozenset[str]
) -> DataFrame:
    """Segment each distinct `run` into `words` and materialize the result.

    Tasks receive each run with only the vocabulary entries that are substrings of it.
    """
    log_unknown = model.log_unknown
    runs_df = materialize(runs_df.distinct().withColumn("id", digest(col("run"))))
    # A regex lookahead extracts the window at every position in one pass. Each `substr` would rescan from the start.
    windows_df = runs_df.selectExpr(
        "id",
        f"explode(regexp_extract_all(run, '(?=(.{{1,{MAX_WORD_LENGTH}}})).')) AS letters",
    )
    prefix_lengths_df = windows_df.selectExpr(
        "*", "explode(sequence(1, length(letters))) AS size"
    )
    substrings_df = prefix_lengths_df.selectExpr("id", "left(letters, size) AS word")
    lookup_keys_df = materialize(substrings_df.select("word").distinct())
    words_df = materialize(
        model.words.join(broadcast_if_small(lookup_keys_df), "word", "left_semi")
    )
    entry = when(col("log_probability").isNotNull(), struct("word", "log_probability"))
    log_probability_map = map_from_entries(collect_set(entry)).alias("known")
    run_vocab_df = (
        salted_join(substrings_df, words_df, "word")
        .groupBy("id")
        .agg(log_probability_map)
    )

    def segment_run(run: str, log_probabilities: Mapping[str, float]) -> list[str]:
        return (
            [run] if run in keep_whole else viterbi(run, log_probabilities, log_unknown)
        )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segmentations = [
                segment_run(run.as_py(), dict(log_probabilities.as_py()))
                for run, log_probabilities in zip(*batch.columns)
            ]
            yield pa.record_batch(
                {
                    "run": batch["run"],
                    "words": pa.array(segmentations, pa.list_(pa.string())),
                }
            )

    joined_df = runs_df.join(run_vocab_df, "id").select("run", "known")
    return materialize(
        joined_df.mapInArrow(segment_batches, "run string, words array<string>")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, UPPER, LOWER)


def _count_letter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slice_by_bytes(batch["text"], WORD_COUNT_CHUNK_BYTES):
            runs = _extract_letter_runs(
                pc.replace_substring_regex(batch["text"][span], NON_PROSE_PATTERN, " ")
            )
            host_runs = _extract_letter_runs(batch["host"][span])
            host_word_ids = (
                pc.index_in(host_runs.distinct, runs.distinct)
                .fill_null(len(runs.distinct))
                .to_numpy()
            )
            is_host_word = pc.is_in(
                _encode_page_word_keys(runs.counts, runs.ids),
                _encode_page_word_keys(
                    host_runs.counts, host_word_ids.take(host_runs.ids)
                ),
            )
            word_counts = np.bincount(
                runs.ids[~is_host_word.to_numpy(zero_copy_only=False)],
                minlength=len(runs.distinct),
            )
            is_word = (word_counts > 0) & (
                pc.utf8_length(runs.distinct).to_numpy() <= MAX_WORD_LENGTH
            )
            yield pa.record_batch({"word": runs.distinct, "count": word_counts}).filter(
                is_word
            )


def _extract_letter_runs(texts: pa.Array) -> TokenizedTexts:
    letters = np.frombuffer(
        flat_bytes(texts).tobytes().translate(LETTER_TRANSLATION_TABLE), np.uint8
    )
    return TokenizedTexts.of(
        binary_array(letters, counts_to_offsets(byte_lengths(texts))).cast(pa.string())
    )


def _encode_page_word_keys(counts: np.ndarray, word_ids: np.ndarray) -> pa.Array:
    """Pack the page index and word id of each word occurrence into a single 64-bit key."""
    return pa.array(parent_indices(counts).astype(np.int64) << 32 | word_ids)
