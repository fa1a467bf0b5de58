"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The best container is
kept, along with siblings that appear to continue the article. Pages are processed independently,
so no shuffle is needed.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fraudsieve.llm.html_comments import remove_comments
from fraudsieve.llm.html_furniture import ContentMarkers, is_advert
from fraudsieve.llm.html_tree import HEADING_TAGS, Block, Element, parse_page

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "figcaption",
    "caption",
    "address",
}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"blockquote", "ul", "ol", "dl", "figure"}
_COMMAS = ",،、，"
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS, _HEADLINE_BONUS = 1.5, 4
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PROSE_LINK_SHARE = 0.25
_MENU_LINK_SHARE = 0.7
_MENU_LINKS = 3


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from each full page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and
    reader comments are removed. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined by ``\\n`` in document order; ``<br>`` also ends a block.

    Null pages, empty pages and pages with no article produce an empty string. Markup may be
    malformed and of any length or depth. Ties go to the first container. Pages are processed
    independently, so duplicate rows get identical results and nulls in other columns have no effect.
    """

    @arrow_udf("string")
    def extract_text_udf(markup: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py() or "") for page in markup), pa.string()
        )

    return pages.withColumn("text", extract_text_udf(html_col))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html, skips_inline=is_advert)
    markers = ContentMarkers(page)
    blocks = remove_comments(page.elements, markers.unmarked_blocks(), markers.headline)
    scores = _ElementScores(page.elements, blocks, markers)
    top_candidate = max(page.elements, key=scores.with_bonuses)
    if not scores.of(top_candidate):
        return ""

    container = scores.with_wrappers(top_candidate.article or top_candidate)
    selected = {container}
    for element in page.elements:
        if element.parent in selected:
            if (
                element.tag in _PARAGRAPH_TAGS
                or scores.link_share(element) < _MENU_LINK_SHARE
            ):
                selected.add(element)
        elif element.parent is container.parent and _is_article_continuation(
            element, container, top_candidate, scores
        ):
            selected.add(element)

    first_block = next((block for block in blocks if block.element in selected), None)
    if first_block and not first_block.is_heading:
        selected.add(markers.headline)
    article_blocks = (
        block for block in blocks if block.element in selected and not _is_menu(block)
    )
    return "\n".join(block.text for block in article_blocks)


class _ElementScores:
    """Content score, text length and link text length per element, aggregated from descendants."""

    def __init__(
        self, elements: list[Element], blocks: list[Block], markers: ContentMarkers
    ) -> None:
        self._points = Counter()
        self._chars = Counter()
        self._link_chars = Counter()
        self._content = markers.content
        self._headed = _find_headline_containers(blocks, markers.headline)
        self._first_tags: dict[Element, str] = {}
        for block in blocks:
            self._add(block)
        for element in reversed(elements[1:]):
            self._chars[element.parent] += self._chars[element]
            self._link_chars[element.parent] += self._link_chars[element]
        for element in reversed(elements[1:]):
            if self._is_wrapped(element):
                parent = element.parent
                self._points[parent] = max(self._points[parent], self._points[element])

    def of(self, element: Element) -> float:
        """Return the score discounted by link density. Wrappers inherit their child's score."""
        return self._points[element] * (1 - self.link_share(element))

    def with_bonuses(self, element: Element) -> float:
        """Return the score from ``of``, boosted for marked content and headline containers."""
        has_headline = element in self._headed and element.tag not in ("", "body")
        score = self.of(element) * (_HEADLINE_BONUS if has_headline else 1)
        return score * (_CONTENT_BONUS if element in self._content else 1)

    def link_share(self, element: Element) -> float:
        """Return the link density: the fraction of the subtree's text that is inside links."""
        return self._link_chars[element] / max(self._chars[element], 1)

    def first_tag(self, element: Element) -> str | None:
        """Return the tag enclosing the first text block in the element's subtree."""
        return self._first_tags.get(element)

    def with_wrappers(self, element: Element) -> Element:
        """Return the outermost ancestor that adds no text, or the element itself if none exists."""
        return next(
            ancestor for ancestor in element.lineage() if not self._is_wrapped(ancestor)
        )

    def _is_wrapped(self, element: Element) -> bool:
        return (
            bool(element.parent) and self._chars[element.parent] == self._chars[element]
        )

    def _add(self, block: Block) -> None:
        element, text = block.element, block.text
        self._chars[element] += len(text)
        self._link_chars[element] += len(text) * block.link_share
        for ancestor in element.lineage():
            if ancestor in self._first_tags:
                break
            self._first_tags[ancestor] = element.tag

        score = 1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)
        score *= min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
        container = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight, ancestor in zip(
            _ANCESTOR_SCORE_WEIGHTS, container.lineage(), strict=False
        ):
            self._points[ancestor] += weight * score


def _find_headline_containers(
    blocks: list[Block], headline: Element | None
) -> set[Element]:
    """Return articles that contain a headline, and parents of both a headline and a paragraph."""
    text_elements = [block.element for block in blocks]
    headlines = [
        element
        for element in text_elements
        if element.tag == "h1" or element is headline
    ]
    paragraph_parents = {
        element.parent for element in text_elements if element.tag == "p"
    }
    articles = {element.article for element in headlines if element.article}
    return articles | ({element.parent for element in headlines} & paragraph_parents)


def _is_article_continuation(
    sibling: Element, container: Element, top_candidate: Element, scores: _ElementScores
) -> bool:
    """Return whether a sibling of the top candidate's container continues the article.

    An explicit ``<article>`` or ``<main>`` is treated as complete unless it has a sibling with the
    same tag and class.
    """
    has_same_style = sibling.style == container.style
    if top_candidate.article or "main" in (top_candidate.tag, container.tag):
        min_score = max(
            _SIBLING_SHARE * scores.with_bonuses(top_candidate), _SIBLING_POINTS
        )
        return (
            has_same_style
            and container is (top_candidate.article or top_candidate)
            and scores.with_bonuses(sibling) >= min_score
        )

    first_tag = scores.first_tag(sibling)
    is_section = first_tag in HEADING_TAGS and first_tag == scores.first_tag(container)
    has_same_template = has_same_style and (
        is_section or "class" in container.attributes or container.tag == "section"
    )
    is_likely_content = has_same_template or sibling.tag in _PROSE_TAGS
    if is_likely_content and scores.link_share(sibling) < _PROSE_LINK_SHARE:
        return True
    return scores.of(sibling) >= max(
        _SIBLING_SHARE * scores.of(top_candidate), _SIBLING_POINTS
    )


def _is_menu(block: Block) -> bool:
    """Return whether the block is a list of links rather than a heading or prose."""
    is_link_heavy = block.links >= _MENU_LINKS and block.link_share >= _MENU_LINK_SHARE
    return is_link_heavy and not block.is_heading
