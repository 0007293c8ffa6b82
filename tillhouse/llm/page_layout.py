"""Analyze a page's DOM structure to identify boilerplate regions and locate the main content."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

from tillhouse.llm.html_blocks import HEADING_TAGS, Element, Page, Role

# Text density multipliers for text that is marked as content, follows a headline, or is inside a repeated entry.
DENSITY_FACTORS = {Role.UNMARKED: 1, Role.CONTENT: 3, Role.ARTICLE: 10}
HEADLINE_FACTOR = 5
ENTRY_FACTOR = 0.002
# Thresholds for repeated entries such as comments and teasers: minimum sibling count and maximum leading label length.
MIN_ENTRIES = 3
MAX_LABEL_CHARS = 80

CONTAINER_TAGS = ("div", "section", "td")
WRAPPER_TAGS = ("article", "div", "form", "main", "section")
ENTRY_TAGS = ("article", "div", "li")
PAGE_TAGS = ("", "html", "body")
SENTENCE_ENDS = tuple(".!?:\"'”’»)。！？")
# Comment section headings in English, German, French and Spanish, with an optional comment count.
COMMENT_HEADINGS = "(?:reader |user )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
COMMENT_HEADING_PATTERN = re.compile(
    rf"[\d\W]*(?:{COMMENT_HEADINGS})[\d\W]*", re.IGNORECASE
)


class Layout:
    """A page's layout: each element's region, the `densest` element, and the main content block indices (`story`)."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self._places = _block_ranges_by_element(page)
        self._has_headline: set[Element] = set()
        for element in reversed(page.elements):
            if element.tag in ("h1", "main") or element in self._has_headline:
                self._has_headline.update((element, element.parent))
        self._in_entries = self._entries()
        self.regions = self._regions()
        self.densest = self._densest_element()
        self.story = self._story() if self.densest else set()

    def _regions(self) -> dict[Element, Role]:
        """Classify each element's region as boilerplate, article, other marked content, or unmarked.

        A header is part of its enclosing article, or of other enclosing content if it contains the only headline. An
        article is treated as a comment or teaser if it is nested in another, or lacks a headline when another has one.
        Content markers inside repeated entries are ignored. A container with the headline and most of the text is
        treated as a page wrapper, even if it is marked as boilerplate.
        """
        elements = self._page.elements
        has_headline = self._has_headline
        comment_elements = self._discussion()
        has_single_h1 = sum(element.tag == "h1" for element in elements) == 1
        has_main_article = any(
            element.role is Role.ARTICLE and element in has_headline
            for element in elements
        )
        char_counts = Counter()
        for text, element, link_chars in self._page.blocks:
            char_counts[element] += len(text) - link_chars
        for element in reversed(elements):
            char_counts[element.parent] += char_counts[element]

        regions = {}
        for element in elements:
            role = element.role
            parent_role = regions.get(element.parent, Role.UNMARKED)
            if element in comment_elements:
                role = Role.FURNITURE
            elif role is Role.HEADER:
                is_content_header = (
                    parent_role is Role.CONTENT
                    and has_single_h1
                    and element in has_headline
                )
                role = (
                    Role.UNMARKED
                    if parent_role is Role.ARTICLE or is_content_header
                    else Role.FURNITURE
                )
            elif role is Role.ARTICLE and (
                parent_role is role or has_main_article and element not in has_headline
            ):
                role = Role.FURNITURE
            elif role in (Role.CONTENT, Role.ARTICLE) and element in self._in_entries:
                role = Role.UNMARKED
            if (
                role is Role.FURNITURE
                and element in has_headline
                and element.tag in WRAPPER_TAGS
            ):
                role = (
                    Role.UNMARKED
                    if 2 * char_counts[element] > char_counts[None]
                    else role
                )
            regions[element] = role if role > parent_role else parent_role
        return regions

    def _discussion(self) -> set[Element]:
        """Return comment section headings and their following siblings up to the next heading.

        A matching heading among the main content's own paragraphs is treated as a regular subheading.
        """
        has_headline = self._has_headline
        comment_headings = {
            heading
            for (text, heading, _), (_, following, _) in pairwise(self._page.blocks)
            if heading.tag in HEADING_TAGS
            and heading.tag != "h1"
            and COMMENT_HEADING_PATTERN.fullmatch(text)
            if following.tag != "p"
            or following.parent is not heading.parent
            or heading.parent not in has_headline
        }
        comment_elements, in_comment_section = set(), {}
        for element in self._page.elements if comment_headings else ():
            if element.tag in HEADING_TAGS:
                in_comment_section[element.parent] = element in comment_headings
            if in_comment_section.get(element.parent):
                comment_elements.add(element)
        return comment_elements

    def _entries(self) -> set[Element]:
        """Return repeated entries and their descendants.

        Entries are siblings with the same structure that each start with a name or link followed by more text.
        """
        by_signature = defaultdict(list)
        for element, indices in self._places.items():
            if (
                element.tag in ENTRY_TAGS
                and len(indices) > 1
                and element not in self._has_headline
            ):
                (text, first_element, link_chars), last_block = (
                    self._page.blocks[indices[0]],
                    self._page.blocks[indices[-1]],
                )
                is_prose = first_element.tag in HEADING_TAGS or text.endswith(
                    (".", "!", "?")
                )
                if len(text) <= MAX_LABEL_CHARS and (link_chars or not is_prose):
                    start_tag = element.tag, re.sub(r"\d+", "", element.attributes)
                    by_signature[
                        element.parent,
                        start_tag,
                        first_element.tag,
                        last_block.element.tag,
                    ].append(element)
        entries = {
            element
            for group in by_signature.values()
            if len(group) >= MIN_ENTRIES
            for element in group
        }
        for element in self._page.elements if entries else ():
            if element.parent in entries:
                entries.add(element)
        return entries

    def _densest_element(self) -> Element | None:
        """Return the container with the highest text density score, ignoring links and boilerplate.

        A container's own paragraphs count in full, and those one level down count at half weight.
        """
        regions, entries = self.regions, self._in_entries
        density = Counter()
        headline_container = None
        after_headline = False
        for text, element, link_chars in self._page.blocks:
            region = regions[element]
            if score := (len(text) - link_chars) * DENSITY_FACTORS.get(region, 0):
                score *= ENTRY_FACTOR if element in entries else 1
                is_paragraph = (
                    element.tag not in CONTAINER_TAGS
                    and regions.get(element.parent) is region
                )
                container = element.parent if is_paragraph else element
                if after_headline and text.endswith(SENTENCE_ENDS):
                    headline_container = container if is_paragraph else None
                    after_headline = False
                density[container] += score * (
                    HEADLINE_FACTOR if container is headline_container else 1
                )
                if regions.get(container.parent) is region:
                    density[container.parent] += score / 2
                after_headline |= element.tag == "h1"
        return max(density, key=density.get, default=None)

    def _story(self) -> set[int]:
        """Return the main content block indices: the lead, the densest element and any siblings that continue it.

        A sibling is a continuation if it has the same start tag. If that tag is too generic to be informative, the
        sibling must also follow the headline within a container other than the page root.
        """
        densest = self.densest
        parent = self.densest.parent
        lead = self._lead()
        signature = parent, densest.tag, densest.attributes
        siblings = [
            node
            for node in self._places
            if (node.parent, node.tag, node.attributes) == signature
        ]
        if densest.tag != "section" and not densest.attributes.strip():
            follows_headline = bool(lead) and parent.tag not in PAGE_TAGS
            siblings = (
                [node for node in siblings if self._places[node][0] > lead[0]]
                if follows_headline
                else [densest]
            )
        return set(lead).union(*(self._places[node] for node in siblings))

    def _lead(self) -> range:
        """Return the block range from the headline up to the densest element.

        The range is empty if the element contains a headline or is inside an article. The headline must immediately
        precede the element, or be inside its parent unless that is the page root. An element without attributes is
        treated as part of its parent, so the headline may then also immediately precede the parent.
        """
        densest = self.densest
        start = self._places[self.densest][0]
        if (
            densest in self._has_headline
            or self.regions[densest] is Role.ARTICLE
            or densest.parent is None
        ):
            return range(0)
        parent_start = (
            start
            if densest.parent.tag in PAGE_TAGS
            else self._places[densest.parent][0]
        )
        min_index = (
            min(parent_start, start - 1)
            if densest.attributes.strip()
            else parent_start - 1
        )
        for index in reversed(range(max(min_index, 0), start)):
            element = self._page.blocks[index].element
            if element.tag == "h1" and self.regions[element] is not Role.FURNITURE:
                return range(index, start)
        return range(0)


def _block_ranges_by_element(page: Page) -> dict[Element, range]:
    """Map each element that contains blocks to the range of their indices."""
    block_ranges = {}
    for index, block in enumerate(page.blocks):
        block_ranges[block.element] = range(
            block_ranges.get(block.element, [index])[0], index + 1
        )
    for element in reversed(page.elements):
        if element.parent and (span := block_ranges.get(element)):
            parent_span = block_ranges.get(element.parent, span)
            block_ranges[element.parent] = range(
                min(span.start, parent_span.start), max(span.stop, parent_span.stop)
            )
    return block_ranges
