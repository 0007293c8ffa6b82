"""Test BPE token ids against the tokenizers library and, for arbitrary vocabularies, a naive merge implementation."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import frame
from tests.llm.prose import generate_text
from tillhouse.llm.bpe import BytePairTokenizer, decode, encode, round_trip
from tillhouse.llm.vocabularies import get_vocabulary_path

VOCABULARY_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"'stdmSaé1²!=\n\t \x00\x1c\x85\xa0\u200b\u3000日😀",
    *("re", "ve", "ll", "  ", " the", "<|", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file(get_vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_vocabulary_path(VOCABULARY_FILE)))


def assert_matches_library(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=12)
)
def test_arbitrary_text_batches_match_library(tokenizer, library, texts):
    assert_matches_library(tokenizer, library, texts)


def test_unicode_pretokenization_matches_library(tokenizer, library):
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{c}'s {c}1" for c in characters[start : start + 5000])
        for start in range(0, 0x32400, 5000)
    ]
    assert_matches_library(tokenizer, library, texts)


def test_mixed_long_and_short_pretokens_match_library(tokenizer, library):
    letters = "".join(random.Random(0).choices("abcdefgh", k=20_000))
    assert_matches_library(
        tokenizer,
        library,
        ["one b" + "a" * 300_000 + " two", " " * 999 + "x", letters, "=" * 257],
    )


@pytest.mark.parametrize("seed", range(8))
def test_random_vocabulary_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([*b"ab", *range(256, len(tokens))], k=2)
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 7:
            tokens.append(merged)
            merges.append((left, right))

    def apply_merges(ids):
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(itertools.pairwise(ids))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            ids[pos : pos + 2] = [256 + rank]
        return ids

    texts = [
        "".join(rng.choices("ab", k=rng.choice([3, 9, 20, 300]))) for _ in range(60)
    ]
    encoded = BytePairTokenizer(tokens, merges, {}).encode(pa.array(texts))
    assert encoded.to_pylist() == [apply_merges(list(text.encode())) for text in texts]


def test_round_trip_handles_nulls_duplicates_long_texts_and_column_collisions(
    spark, tokenizer, library
):
    texts = [None, "", "Hello world", "Hello world", generate_text(1, 700_000)]
    documents = frame(
        spark,
        "text string, token_ids int, fields int, `a.b` int",
        *((text, 1, 2, 3) for text in texts),
    )
    expected = [(library.encode(text or "").ids, text or "", 2, 3) for text in texts]
    for result in round_trip(documents, tokenizer), decode(
        encode(documents, tokenizer), tokenizer
    ):
        assert [
            (row.token_ids, row.decoded, row.fields, row["a.b"])
            for row in result.collect()
        ] == expected


def test_decode_handles_nulls_invalid_ids_and_partial_characters(
    spark, tokenizer, library
):
    partial_char_ids = library.encode("😀").ids[:1]
    ids = frame(
        spark,
        "token_ids array<int>",
        (None,),
        ([15496, None, -3, 99_999, 50256],),
        (partial_char_ids,),
    )
    assert [row.decoded for row in decode(ids, tokenizer).collect()] == [
        "",
        "Hello<|endoftext|>",
        "\ufffd",
    ]


def test_empty_table(spark, tokenizer):
    assert round_trip(frame(spark, "text string"), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
