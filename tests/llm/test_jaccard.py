"""Test that the blocked Jaccard join matches a brute-force all-pairs comparison for any block and tile size."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from tests.building import frame
from tests.comparison import assert_rows
from tests.llm.prose import generate_text, replace_words
from tillhouse.llm import jaccard
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import BROADCAST_BYTES_SETTING
from tillhouse.llm.incidence import find_similar_pairs
from tillhouse.llm.jaccard import JaccardJoin

DOCUMENT_SCHEMA = "doc_id long, text string"


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(texts, width=5, threshold_pct=80):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= threshold_pct * union
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def expected_classes(texts, width=5, threshold_pct=80, count_links=False):
    edges = brute_force_similar_pairs(texts, width, threshold_pct)
    roots = find_component_roots(texts, edges)
    endpoints = [node for edge in edges for node in edge]
    rows = [
        (doc_id, len(shingles(text, width)), roots[doc_id], endpoints.count(doc_id))
        for doc_id, text in texts.items()
    ]
    return rows if count_links else [row[:-1] for row in rows]


@pytest.fixture(scope="module")
def corpus():
    """Build duplicates, near duplicates above and below the threshold, a chain, a shared passage and edge cases."""
    passage = generate_text("passage", 25)
    base = generate_text("base", 90)
    chain = generate_text("chain", 200).split()
    texts = [f"{generate_text(i, 3 * i)} {passage}" for i in range(30)]
    texts += [f"{replace_words(base, i, i % 4)} {passage}" for i in range(80)]
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 120, 6)]
    texts += [generate_text("copy", 30)] * 40 + [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "É",
        "é",
        "a a a a a a a",
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_entries=400, tile_entries=1500),
        JaccardJoin(2, 45, tile_entries=3000),
    ],
    ids=["whole", "hot columns and salted families", "loose"],
)
def test_classes_match_brute_force(spark, corpus, join):
    actual = join.classes(frame(spark, DOCUMENT_SCHEMA, *corpus.items()))
    assert_rows(actual, expected_classes(corpus, join.width, join.percent))


def test_counts_edges_across_tiles_and_duplicates(spark, corpus):
    actual = JaccardJoin(tile_entries=1500).classes(
        frame(spark, DOCUMENT_SCHEMA, *corpus.items()), count_links=True
    )
    assert_rows(actual, expected_classes(corpus, count_links=True))


def test_second_pass_finds_edges_in_sparse_candidate_group(spark):
    """Most pairs are below the similarity threshold, so the few tiles compared in the first pass miss some edges."""
    base = generate_text("loose", 100)
    texts = {i: replace_words(base, i, 1 if i < 25 else 3) for i in range(120)}
    texts |= {200 + i: replace_words(texts[i], -i, 1) for i in range(60, 120)}
    actual = JaccardJoin(tile_entries=400).classes(
        frame(spark, DOCUMENT_SCHEMA, *texts.items())
    )
    assert_rows(actual, expected_classes(texts))


def test_large_near_duplicate_cluster_uses_few_tiles(spark, monkeypatch):
    route_counts, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda texts, routes: route_counts.append(routes.count())
        or original_tiles(texts, routes),
    )
    base = generate_text("hot", 150)
    documents = frame(
        spark,
        DOCUMENT_SCHEMA,
        *((i, f"{replace_words(base, i, 1)} {i}") for i in range(2000)),
    )
    actual = JaccardJoin(tile_entries=3000).classes(documents)
    assert_rows(actual.groupBy("component_id").count(), [(0, 2000)])
    assert sum(route_counts) < 5 * 2000


def test_pairs_and_membership_cover_all_edges(spark, corpus, configure):
    configure(
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    pairs, membership = JaccardJoin(tile_entries=2000).pairs(
        frame(spark, DOCUMENT_SCHEMA, *corpus.items())
    )
    canonical_ids = dict(membership.collect())
    edges = {
        (*sorted((canonical_ids[a], canonical_ids[b])), similarity)
        for (a, b), similarity in brute_force_similar_pairs(corpus).items()
    }
    assert_rows(pairs, [edge for edge in edges if edge[0] != edge[1]])


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text("edge", 14).split()
    documents = frame(
        spark,
        DOCUMENT_SCHEMA,
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
    )
    assert_rows(JaccardJoin().classes(documents), [(1, 10, 1), (2, 8, 1), (3, 7, 3)])


def test_tile_with_sparse_and_dense_columns_matches_brute_force():
    texts = {
        i: f"{replace_words(generate_text(i // 3, 70), i, 1)} {generate_text('all', 10)}"
        for i in range(150)
    }
    tile = pa.table(
        {
            "text": list(texts.values()),
            "left": [0] * 150,
            "right": [0] * 150,
            "is_left": [True] * 150,
        }
    )
    left_indices, right_indices, similarity = find_similar_pairs(tile, 5, 80)
    assert dict(
        zip(zip(left_indices, right_indices), similarity)
    ) == brute_force_similar_pairs(texts)


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text("start", 100_000)
    suffix = generate_text("end", 100_000)
    texts = {
        1: f"{prefix} {suffix}",
        2: f"{prefix} {generate_text('other', 100_000)}",
        3: replace_words(f"{prefix} {suffix}", 0, 500),
    }
    assert_rows(
        JaccardJoin().classes(frame(spark, DOCUMENT_SCHEMA, *texts.items())),
        expected_classes(texts),
    )


def test_drop_duplicates_handles_duplicate_and_null_keys_and_column_collisions(spark):
    text = generate_text(0, 50)
    rows = [
        (2, text, 7),
        (2, text, 7),
        (3, text, 1),
        (4, "a", 1),
        (4, "b", 1),
        (None, text, 1),
        (5, None, None),
    ]
    documents = frame(
        spark, "doc_id long, text string, component_id int", *rows
    ).selectExpr("0 AS place", "*")
    expected = [(0, 2, text, 7), (0, 4, "b", 1), (0, None, text, 1), (0, 5, None, None)]
    assert_rows(JaccardJoin().drop_duplicates(documents), expected)


def test_empty_table(spark):
    assert JaccardJoin().classes(frame(spark, DOCUMENT_SCHEMA)).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    actual = connected_components(
        frame(spark, "a long, b long", *edges, (None, 1), (400, 400))
    )
    assert_rows(
        actual,
        [
            pair
            for pair in find_component_roots(range(300), edges).items()
            if pair[0] != pair[1]
        ],
    )
