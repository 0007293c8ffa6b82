"""Main text extraction from web pages by minimum-cut labelling of their text blocks.

A logistic classifier predicts the log odds that each block is content. Positive log odds become capacity from the
source, and negative log odds become capacity to the sink. Smoothness edges connect consecutive blocks and DOM siblings,
with higher weights for blocks that are closer in the tree. Maximum flow then finds the labelling that minimises the
cost of overriding the classifier plus the cost of separating neighbours, so low-confidence blocks take the label of
their neighbours.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, posexplode, xxhash64

from tillhouse.llm.frames import column, map_texts, text_column
from tillhouse.llm.html_blocks import HEADING_TAGS, Block, Element, Page, Role
from tillhouse.llm.logistic import SparseRows, fit_logistic
from tillhouse.llm.min_cut import find_source_side
from tillhouse.llm.page_layout import SENTENCE_ENDS, Layout


class Features(NamedTuple):
    """A block's feature vector, or the corresponding classifier weights. The last four are based on markup roles."""

    bias: float
    log_words: float
    link_share: float
    ends_sentence: float
    is_heading: float
    is_notice: float
    in_story: float
    in_content: float = 0
    in_article: float = 0
    less_marked_than_densest: float = 0
    in_furniture: float = 0


PRIOR_WEIGHTS = Features(
    bias=-2.5,
    log_words=0.35,
    link_share=-6.0,
    ends_sentence=0.5,
    is_heading=1.5,
    is_notice=-3.0,
    in_story=3.5,
    in_content=1.5,
    in_article=3.0,
    less_marked_than_densest=-3.5,
    in_furniture=-15.0,
)

# SMOOTHNESS is the cost, in log odds, of labelling adjacent siblings differently.
# RESOLUTION scales log odds to integer capacities.
SMOOTHNESS = 1.2
RESOLUTION = 100

# Phrases that identify short legal and cookie notices.
LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)",
    re.IGNORECASE,
)
MAX_NOTICE_CHARS = 300


def extract_main_text(
    pages: DataFrame, weights: Features = PRIOR_WEIGHTS, html: str = "html"
) -> DataFrame:
    """Add or replace the `text` column with the content blocks of each full page, in document order.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space.
    Scripts, styles, controls and hidden elements are always excluded, as are blocks whose two labels tie in cost.
    Null HTML and pages without content produce an empty string. All rows are preserved, including duplicates, empty
    input produces empty output, and no shuffle is required.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(document or "", weights)
                for document in documents.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(text_column(html), extract_batch, "string")
    )


def fit_block_classifier(
    pages: DataFrame,
    key: str = "page_id",
    html: str = "html",
    max_pages: int = 2_000,
    max_blocks: int = 50_000,
    penalty: float = 0.2,
) -> Features:
    """Fit the classifier to a crawl, on a hash-based sample of up to `max_blocks` blocks from up to `max_pages` pages.

    Uses weak supervision: blocks in article markup are positive examples and blocks in boilerplate markup are negative.
    Their role features are masked so that the model generalises to pages without such markup. `penalty` regularises
    the weights towards `PRIOR_WEIGHTS` to avoid overfitting to a few frequent templates. Returns `PRIOR_WEIGHTS` if
    there are no examples.
    """

    def extract_examples(documents: pa.Array) -> pa.Array:
        examples = [
            list(_weakly_labelled_examples(Page(document)))
            for document in documents.to_pylist()
        ]
        return pa.array(examples, pa.list_(pa.list_(pa.float64())))

    keyed_pages = pages.select(column(key).alias("key"), column(html).alias("html"))
    sampled_keys = keyed_pages.select("key").orderBy(xxhash64("key")).limit(max_pages)
    sample = keyed_pages.join(broadcast(sampled_keys), "key", "left_semi").dropna()
    example_cols = posexplode(
        map_texts(text_column("html"), extract_examples, "array<array<double>>")
    ).alias("place", "example")
    blocks = (
        sample.select("key", example_cols)
        .orderBy(xxhash64("key", "place"))
        .limit(max_blocks)
        .toArrow()
    )
    matrix = (
        blocks["example"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(PRIOR_WEIGHTS))
    )
    weights = fit_logistic(
        SparseRows.from_dense(matrix[:, 1:]),
        matrix[:, 0],
        np.array(PRIOR_WEIGHTS),
        penalty,
    )
    return Features(*weights.tolist())


def extract_page_text(
    html: str, weights: Features = PRIOR_WEIGHTS, smoothness: float = SMOOTHNESS
) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    if not page.blocks:
        return ""
    scores = (
        np.rint(np.array(_extract_features(page), float) @ weights * RESOLUTION)
        .astype(int)
        .tolist()
    )
    edges = [
        (u, v, int(affinity * smoothness * RESOLUTION))
        for u, v, affinity in _neighbour_edges(page.blocks)
    ]
    return " ".join(
        block.text
        for block, is_content in zip(page.blocks, find_source_side(scores, edges))
        if is_content
    )


def _weakly_labelled_examples(page: Page) -> Iterator[list[float]]:
    for features in _extract_features(page):
        if features.in_article or features.in_furniture:
            yield list(
                map(
                    float,
                    [
                        features.in_article,
                        *features._replace(**Features._field_defaults),
                    ],
                )
            )


def _extract_features(page: Page) -> list[Features]:
    layout = Layout(page)
    regions = layout.regions
    return [
        Features(
            bias=1,
            log_words=math.log(min(text.count(" "), 100) + 2),
            link_share=min(link_chars / len(text), 1),
            ends_sentence=text.endswith(SENTENCE_ENDS),
            is_heading=element.tag in HEADING_TAGS,
            is_notice=len(text) <= MAX_NOTICE_CHARS
            and LEGAL_NOTICE_PATTERN.search(text) is not None,
            in_story=index in layout.story,
            in_content=regions[element] is Role.CONTENT,
            in_article=regions[element] is Role.ARTICLE,
            less_marked_than_densest=regions[element]
            < regions.get(layout.densest, Role.UNMARKED),
            in_furniture=regions[element] is Role.FURNITURE,
        )
        for index, (text, element, link_chars) in enumerate(page.blocks)
    ]


def _neighbour_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield index pairs of blocks that are likely to share a label, each with an affinity of at most 1."""
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        yield index, index + 1, 1 / max(
            _tree_distance(block.element, next_block.element) - 1, 1
        )
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        sibling_key = block.element.parent, block.element.tag, block.element.role
        if last_index_by_key.get(sibling_key, index) < index - 1:
            yield last_index_by_key[sibling_key], index, 0.5
        last_index_by_key[sibling_key] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
