"""Remove a site's template from a page without relying on text length heuristics.

Removal is based on site-wide frequencies: a subtree is dropped if its text recurs, or if it is
outside the main content region and its structure recurs. Markup heuristics are the fallback for
boilerplate that is too rare to detect by frequency and for sites with too few pages.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from tallyhouse.llm.outline import BREAK, PROSE_TAGS, Element, Outline


class Template(NamedTuple):
    """The hashes that recur across a site's pages.

    Attributes:
        unmarked: hashes frequent enough to be removed outside the main content.
        in_articles: hashes frequent enough to be removed even inside articles.
    """

    unmarked: Collection[int]
    in_articles: Collection[int]


class _Region:
    """The text fragments of a page covered by the given elements, which must be in closing-tag order."""

    def __init__(self, page: Outline, elements: Iterable[Element]):
        self.outermost: list[Element] = []
        self.covers = bytearray(len(page.pieces))
        for element in reversed(list(elements)):
            if not self.outermost or element.first < self.outermost[-1].first:
                self.covers[element.first : element.end] = b"\1" * (
                    element.end - element.first
                )
                self.outermost.append(element)
        self._before = [0, *accumulate(self.covers)]

    def holds(self, element: Element) -> bool:
        return (
            self._before[element.end] - self._before[element.first]
            == element.end - element.first
        )

    def touches(self, element: Element) -> bool:
        return self._before[element.end] > self._before[element.first]


def get_main_text(page: Outline, template: Template | None = None) -> str:
    """Return the page's text blocks, newline-separated, without the site ``template`` or boilerplate."""
    boilerplate = _find_boilerplate(page)
    visible = [element for element in page.elements if not boilerplate.holds(element)]
    content_roots = _find_content_roots(page, visible)
    content = _Region(
        page, content_roots or [element for element in visible if element.is_story][:1]
    )
    if template:
        drop_mask = _Region(
            page,
            _find_template_elements(visible, content, bool(content_roots), template),
        ).covers
    else:
        drop_mask = [
            bool(content_roots) and not in_content for in_content in content.covers
        ]
    fragments = zip(page.pieces, boilerplate.covers, drop_mask)
    text = "".join(
        fragment
        for fragment, *drop_flags in fragments
        if fragment == BREAK or not any(drop_flags)
    )
    return "\n".join(
        filter(None, (" ".join(block.split()) for block in text.split(BREAK)))
    )


def _find_template_elements(
    elements: list[Element],
    content: _Region,
    has_content_markup: bool,
    template: Template,
) -> Iterator[Element]:
    lead_element = next(filter(content.holds, elements), None)
    for element in elements:
        if not content.touches(element):
            # If the content region is only inferred, paragraphs outside it may belong to the article.
            match_by_shape = content.outermost and (
                has_content_markup or not element.prose
            )
            text_recurs = element.signature in template.unmarked
            if text_recurs or match_by_shape and element.shape in template.unmarked:
                yield element
        # Keep a repeated lead paragraph: pages that share it are versions of the same article.
        elif element.signature in template.in_articles:
            if not (lead_element.tag in PROSE_TAGS and element.holds(lead_element)):
                yield element


def _find_content_roots(page: Outline, visible: list[Element]) -> list[Element]:
    """Return the articles in the main region, or the region itself if it has its own paragraphs."""
    articles = [element for element in visible if element.tag == "article"]
    if not (main_elements := [element for element in visible if element.main]):
        return articles
    main_region = _Region(page, main_elements)
    article_region = _Region(page, filter(main_region.holds, articles))
    prose_outside_articles = (
        e.tag in PROSE_TAGS and main_region.holds(e) and not article_region.holds(e)
        for e in visible
    )
    return (
        article_region.outermost[::-1]
        if article_region.outermost and not any(prose_outside_articles)
        else main_elements
    )


def _find_boilerplate(page: Outline) -> _Region:
    """Detect boilerplate from markup, excluding article headings and whole-page wrappers."""
    content = _Region(page, (e for e in page.elements if e.main or e.tag == "article"))

    def is_boilerplate(element: Element) -> bool:
        if element.tag == "form" and not content.holds(element):
            return not (content.touches(element) or element.is_story)
        return not (
            content.holds(element) and (element.titles or element.tag == "header")
        )

    candidates = [
        e for e in page.elements if e.hidden or e.furniture and is_boilerplate(e)
    ]
    boilerplate = _Region(page, candidates)
    if any(
        fragment.strip() and not covered
        for fragment, covered in zip(page.pieces, boilerplate.covers)
    ):
        return boilerplate

    def is_page_wrapper(element: Element) -> bool:
        return (
            content.touches(element)
            or element.is_story
            or element.tag == "form"
            and element.parts
        )

    return _Region(page, (e for e in candidates if e.hidden or not is_page_wrapper(e)))
