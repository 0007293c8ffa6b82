"""Test min-cut optimality and the separation of article text from boilerplate. All test pages are synthetic."""

import itertools
import random

import pytest

from tests.building import frame
from tests.llm.prose import generate_text
from tillhouse.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from tillhouse.llm.min_cut import find_source_side

ONE, TWO, NOISE = (
    f"{generate_text(seed, num_words)}."
    for seed, num_words in (("one", 60), ("two", 45), ("noise", 50))
)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sports", "About us")
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.<ul><li>first<li>second</ul><p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Yes. first second {TWO}"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1><p>{NOISE}</p></header><nav><ul>{NAV_LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2>{f"<article><p>{NOISE}</p></article>" * 30}</section></main>
        <aside><p>{NOISE}</p></aside><form><label>Mail</label><input></form><footer>{NOISE}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-notice">{NOISE}</div><div id=topMenu>{NAV_LINKS}</div>
        <div class="post-content">{ARTICLE_HTML}<div class="share-bar">Share this</div></div>
        <div class='comment-list'><div class="content"><p>{NOISE}</div></div><div class="sidebar"><p>{NOISE}</div>""",
    "bare": f"""<div><ul>{NAV_LINKS}</ul></div><div>We use cookies. <button>Fine</button></div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{NAV_LINKS}</ul></div><div>© 2024 Example. All rights reserved.</div>""",
    "meaningless classes": f"""<div class=a1>{NAV_LINKS}</div><div class=b2>{ARTICLE_HTML}</div>
        <div class=c3>{f"<div class=d4><b>Someone</b><p>{NOISE}</p></div>" * 15}</div><div class=e5>Imprint""",
    "in parts": f"""<div class=x><h1>Title</h1><p>{ONE}<p>Yes.</div><div class=y>Buy now</div>
        <div class=x><ul><li>first<li>second</ul><p>{TWO}</div><div class=z>Imprint</div>""",
    "line breaks": f"<div>Menu</div><div><b>Title</b><br>{ONE}<br>Yes.<br>first<br>second<br>{TWO}</div><div>Imprint",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Contact | Jobs<td><a href=/>Top</a></table>",
    "wrapped in a form": f'<form><div class="layout-sidebar"><div>{NAV_LINKS}</div><div>{ARTICLE_HTML}</div></div></form>',
    "furniture inside": f"""<article><header><h1>Title</h1><p class="byline">By someone</p></header><p>{ONE}</p>
        <div class="ad">{NOISE}</div><p>Yes.<span class="sponsored">Buy</span><span hidden>no</span></p>
        <ul><li>first<li>second</ul><p style="display: none">{NOISE}<p>{TWO}</p><ul>{NAV_LINKS}</ul>
        <article>{NOISE}</article><footer>Filed under news</footer></article><div><p>{NOISE}</p></div>""",
}

# Fragments combined into test pages, varying paragraph markup, headline placement and trailing sections.
PARAGRAPHS = ONE, "Yes.", f"{generate_text('long', 300)}.", TWO
BODY_TEMPLATES = {
    "paragraphs": "<p>{}</p><p>{}</p><p>{}</p><p>{}</p>",
    "containers": "<div>{}</div><div>{}</div><div>{}</div><div>{}</div>",
    "wrapped": "<div><p>{}</p></div><div><p>{}</p></div><div><p>{}</p></div><div><p>{}</p></div>",
    "around an advert": "<div><p>{}<p>{}</div><div class=ad>Buy now.</div><div><p>{}<p>{}</div>",
}
PAGE_TEMPLATES = {
    "bare": "<div><h1>Title</h1>{}</div>",
    "headline apart": "<div class=q><div class=r><h1>Title</h1></div><div class=s>{}</div></div>",
    "blog": "<div class=post><div class=entry-header><h1>Title</h1></div><div class=entry-content>{}</div></div>",
    "main": "<main><header><h1>Title</h1></header>{}</main>",
    "article": "<article><h1>Title</h1>{}</article>",
}
COMMENTS = "".join(
    f"<div id=k{i}><b>Someone</b><p>{generate_text(i, 900)}.</p></div>"
    for i in range(4)
)
TRAILING_SECTIONS = {
    "long comments": f"<div class=u>{COMMENTS}</div>",
    "one announced comment": f"<div class=u><h3>1 Comment</h3><p>{generate_text('reply', 5000)}.</p></div>",
    "teasers": f"<div class=u>{f'<article><h3><a href=/>Next</a></h3><p>{NOISE}</p></article>' * 3}</div>",
}


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    scores = [rng.randint(-6, 6) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 4)) for _ in range(12)]

    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(find_source_side(scores, edges)) == min(
        itertools.product([False, True], repeat=9), key=compute_cost
    )


@pytest.fixture(scope="module")
def fitted(spark):
    page = f"<nav>{NAV_LINKS}</nav><div class=ad>{NOISE}</div><article><p>{ONE}<p>{TWO}</article>"
    return fit_block_classifier(
        frame(spark, "page_id long, html string", (1, page), (2, None), (None, page))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    assert (
        extract_page_text(LAYOUTS[layout])
        == extract_page_text(LAYOUTS[layout], fitted)
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("outer", "body", "appendix"),
    list(itertools.product(PAGE_TEMPLATES, BODY_TEMPLATES, TRAILING_SECTIONS)),
)
def test_extracts_article_from_combined_layouts(fitted, outer, body, appendix):
    article = PAGE_TEMPLATES[outer].format(BODY_TEMPLATES[body].format(*PARAGRAPHS))
    page = f"<div><ul>{NAV_LINKS}</ul></div>{article}{TRAILING_SECTIONS[appendix]}<div>© Example</div>"
    assert (
        extract_page_text(page)
        == extract_page_text(page, fitted)
        == " ".join(["Title", *PARAGRAPHS])
    )


@pytest.mark.parametrize("tag", ["div", "article"])
def test_heading_starts_comment_section_unless_followed_by_plain_paragraph(tag):
    assert (
        extract_page_text(
            f"<{tag}>{ARTICLE_HTML}<h2>Kommentare (4)</h2>{COMMENTS}</{tag}>"
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(f"<{tag}>{ARTICLE_HTML}<h2>Comments</h2><p>{NOISE}</{tag}>")
        == f"{ARTICLE_TEXT} Comments {NOISE}"
    )


def test_site_title_does_not_mark_sidebar_as_article():
    page = f"<header><h1>Site</h1></header><div><p>{NOISE}</div><div>{ARTICLE_HTML.replace('h1>', 'h2>')}</div>"
    assert extract_page_text(page) == ARTICLE_TEXT


def test_keeps_labelled_entries_within_article():
    page = f"<div><ul>{NAV_LINKS}</ul></div><div>{ARTICLE_HTML}{f'<div class=e><b>Tip</b><p>{NOISE}</div>' * 3}</div>"
    assert extract_page_text(page) == ARTICLE_TEXT + f" Tip {NOISE}" * 3


def test_training_uses_roles_as_labels_not_features(fitted):
    assert fitted.in_story > PRIOR_WEIGHTS.in_story
    assert fitted.in_furniture == PRIOR_WEIGHTS.in_furniture


def test_smoothing_assigns_neighbour_label_to_ambiguous_block():
    page = f'<article><p>{ONE}<p><a href="/study">The whole study</a><p>{TWO}</article>'
    assert extract_page_text(page) == f"{ONE} The whole study {TWO}"
    assert extract_page_text(page, smoothness=0) == f"{ONE} {TWO}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "a&amp;b &lt;i&gt; &#233;&#xE9;&eacute; &amp;amp; &unknown; &#0000065;",
            "a&b <i> ééé &amp; &unknown; A",
        ),
        (
            " in<b>line</b>\n\t<i>words<br>apart&nbsp;&nbsp;here ",
            "inline words apart here",
        ),
        (
            '1 < 2 <a title="x > y" href=/>and</a> 3 > 2<!-- <p>no --><img alt=">">',
            "1 < 2 and 3 > 2",
        ),
        (
            'a<script>"</p>"</SCRIPT ><svg><path/><text>no</text></svg><select><option>no</select>b',
            "ab",
        ),
        ("<h2>stray</h3></span></div>end<p>cut <b", "stray end cut"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_strips_markup_and_decodes_html_entities(markup, text):
    assert extract_page_text(f"<nav>{NAV_LINKS}</nav><article>{markup}") == text


def test_handles_edge_case_pages_duplicates_and_column_collisions(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS}</nav><article> </article><footer>{NOISE}</footer>": "",
        "plain text": "plain text",
        "<div>" * 50_000 + "deep": "deep",
        "<article>"
        + "<p>Many words.</p><div class=ad>Buy.</div>"
        * 30_000: " ".join(["Many words."] * 30_000),
    }
    rows = [(html, 1) for html in expected_by_html] * 2
    extracted = extract_main_text(frame(spark, "html string, text int", *rows))
    assert [row.text for row in extracted.select("text").collect()] == [
        *expected_by_html.values()
    ] * 2


def test_empty_table(spark):
    empty_df = frame(spark, "page_id long, html string")
    assert fit_block_classifier(empty_df) == PRIOR_WEIGHTS
    assert extract_main_text(empty_df).collect() == []
