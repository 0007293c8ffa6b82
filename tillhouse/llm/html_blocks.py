"""Parse possibly malformed HTML into blocks of visible text, each with its containing element."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML tag categories: void (no end tag), raw text (content is not markup), non-text (never shown), and block-level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open <p> or <head>.
IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or ARIA role, that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr legal login masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond responses search share sharing "
    "side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# A class name starting with one of these words describes the element's state or topic rather than its role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
# Capture at most eight digits: that already exceeds any code point, and int() rejects strings with thousands of digits.
NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8}+)[0-9]*+")


class Role(IntEnum):
    """An element's role, inferred from its markup. Among the first three, higher means more likely main content."""

    UNMARKED = 0
    CONTENT = 1
    ARTICLE = 2
    HEADER = 3
    FURNITURE = 4
    UNSEEN = 5


class Element:
    """An HTML element. `box` is its block container: the nearest ancestor-or-self that forms its own text blocks."""

    __slots__ = (
        "tag",
        "attributes",
        "parent",
        "depth",
        "role",
        "box",
        "in_link",
        "in_code",
        "unseen",
    )

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", role: Role
    ) -> None:
        self.tag, self.attributes, self.parent, self.role, self.box = (
            tag,
            attributes,
            parent,
            role,
            self,
        )
        self.depth = 0
        self.in_link = False
        self.in_code = False
        self.unseen = False
        if parent:
            self.depth = parent.depth + 1
            self.in_link = parent.in_link or (
                tag == "a" and "href" in attributes.lower()
            )
            self.in_code = parent.in_code or tag in ("code", "pre")
            self.unseen = parent.unseen or role is Role.UNSEEN
            if self.unseen or (tag not in BLOCK_TAGS and role is not Role.FURNITURE):
                self.box = parent.box


class Block(NamedTuple):
    """Visible text between two block boundaries, with the number of characters inside links."""

    text: str
    element: Element
    link_chars: int


class Page:
    """A parsed page with its `elements` and `blocks` in document order. Parsing is iterative and takes linear time."""

    def __init__(self, html: str) -> None:
        self._open = Element("", "", None, Role.UNMARKED)
        self.elements: list[Element] = [self._open]
        self.blocks: list[Block] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        position = int(html.startswith("\ufeff"))
        while match := MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            (slash, name, attributes), position = match.groups(), match.end()
            if name is None:
                continue
            tag = name.lower()
            if tag in VOID_TAGS:
                self._add_text(" " if tag in ("br", "hr") else "")
            elif slash:
                self._end(tag)
            elif tag in RAW_TAGS and not attributes.endswith("/"):
                position = RAW_END_PATTERNS[tag].search(html, position).end()
            elif tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open.unseen:
            if "&" in text:
                text = unescape(NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self._pieces.append(text)
            if self._open.in_link:
                self._link_chars += len(" ".join(text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and not self._open.unseen:
            while (container := self._open.box).tag in (
                "p",
                "head",
            ) or container.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(container.tag)
        elif tag == "a" or (
            tag == self._open.tag and (tag == "p" or tag in IMPLIED_END_TAGS)
        ):
            self._end(tag)
        role = Role.UNMARKED if self._open.in_code else _classify_role(tag, attributes)
        element = Element(tag, attributes, self._open, role)
        if element.box is element:
            self._end_block()
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._open = element

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open.unseen:
            self._end_block()
            if tag in HEADING_TAGS and self._open.box.tag in HEADING_TAGS:
                tag = self._open.box.tag
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open.box is self._open:
                self._end_block()
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._open.box, self._link_chars))
            self._pieces, self._link_chars = [], 0


def _classify_role(tag: str, attributes: str) -> Role:
    words = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and INVISIBLE_STYLE.search(value)):
            return Role.UNSEEN
        if name in ("class", "id", "role", "itemprop") and tag not in ("html", "body"):
            # Skip heading ids, which are usually generated from the heading text.
            for label in () if name == "id" and tag in HEADING_TAGS else value.split():
                parts = [part.lower() for part in NAME_WORD.findall(label)]
                words.update(parts if MODIFIER_WORDS.isdisjoint(parts[:1]) else ())
    if tag in NON_TEXT_TAGS:
        return Role.UNSEEN
    if tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words):
        return Role.FURNITURE
    if tag == "header" or "header" in words:
        return Role.HEADER
    if tag == "article":
        return Role.ARTICLE
    return (
        Role.CONTENT
        if tag == "main" or not CONTENT_WORDS.isdisjoint(words)
        else Role.UNMARKED
    )
