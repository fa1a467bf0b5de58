"""Detect page boilerplate from element tags, classes, IDs and roles."""

import re

from fraudsieve.llm.html_tree import Block, Element, Page

# Tags, and keywords in class names, IDs and roles, that indicate boilerplate.
SIDE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_TAGS = SIDE_TAGS | {"form", "header"}
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice notices pager pagination popup related replies reply search share
    sharing sidebar signup social subscribe toolbar widget""".split()
)
# Tags and keywords that indicate the main content.
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Names such as "has-sidebar" or "tag-social" describe the page, not the element itself.
_MODIFIER = re.compile(r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ContentMarkers:
    """Classify a page's elements as ``content`` or boilerplate and identify its ``headline``."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self.content: set[Element] = set()
        self._furniture: set[Element] = set()
        self._headers: set[Element] = set()
        for element in page.elements:
            self._classify(element)
        self.headline = self._find_headline()

    def unmarked_blocks(self) -> list[Block]:
        """Return the text blocks outside boilerplate and headers.

        Markers are ignored on elements containing ``<main>`` or the headline, since some sites wrap
        the whole page in a form or a "sidebar-layout". An article's header keeps only its headings.
        """
        protected = {self.headline}
        for element in reversed(self._page.elements):
            if element in protected or element.tag in ("main", "body"):
                protected.update((element, element.parent))

        dropped, article_headers = set(), set()
        for element in self._page.elements:
            if element.parent in dropped or (
                element in self._furniture and element not in protected
            ):
                dropped.add(element)
            elif element.parent in article_headers:
                article_headers.add(element)
            elif element in self._headers:
                (
                    article_headers
                    if element in protected or element.article
                    else dropped
                ).add(element)
            if element in protected and element.tag in ("article", "main", "body"):
                article_headers.discard(element)
        return [
            block
            for block in self._page.blocks
            if block.element not in dropped
            and (block.is_heading or block.element not in article_headers)
        ]

    def _classify(self, element: Element) -> None:
        """Record whether the element is marked as content, a header or other boilerplate.

        Both "post comment" and "post-footer" are boilerplate, but "post comments-open" is not.
        """
        token_sets = _tokenize_attributes(element.attributes)
        boilerplate_sets = [
            tokens for tokens in token_sets if tokens & BOILERPLATE_WORDS
        ]
        has_content_name = any(
            tokens & CONTENT_WORDS
            for tokens in token_sets
            if tokens not in boilerplate_sets
        )
        if has_content_name:
            boilerplate_sets = [
                tokens for tokens in boilerplate_sets if tokens <= BOILERPLATE_WORDS
            ]
        if has_content_name or element.tag in CONTENT_WORDS:
            self.content.add(element)
        markers = (set().union(*boilerplate_sets) & BOILERPLATE_WORDS) | (
            {element.tag} & BOILERPLATE_TAGS
        )
        if markers:
            (self._headers if markers == {"header"} else self._furniture).add(element)

    def _find_headline(self) -> Element | None:
        """Find an ``<h1>`` in marked content, or else a heading that matches most of the title."""
        excluded, in_content = set(), set()
        for element in self._page.elements[1:]:
            is_page_header = element.tag == "header" and element.parent.tag in (
                "",
                "body",
            )
            if element.parent in excluded or element.tag in SIDE_TAGS or is_page_header:
                excluded.add(element)
            elif element in self.content or element.tag == "form":
                in_content.add(element)
            elif element.parent in in_content and element not in self._furniture:
                in_content.add(element)

        def score_heading(heading: Block) -> tuple[bool, bool, bool]:
            element, title = heading.element, self._page.title
            is_content_h1 = element.tag == "h1" and element in in_content
            matches_title = 2 * len(heading.text) > len(title) and heading.text in title
            return (
                is_content_h1,
                is_content_h1 and bool(element.article),
                matches_title and not heading.links,
            )

        blocks = self._page.blocks
        headings = (
            block
            for block in blocks
            if block.is_heading and block.element not in excluded
        )
        best = max(headings, key=score_heading, default=None)
        return best.element if best and any(score_heading(best)) else None


def is_advert(attributes: dict[str, str]) -> bool:
    """Return whether the class, ID or role indicates an advert, which may appear mid-paragraph."""
    return any(tokens & ADVERT_WORDS for tokens in _tokenize_attributes(attributes))


def _tokenize_attributes(attributes: dict[str, str]) -> list[set[str]]:
    """Return a set of lowercase tokens for each class name, ID and role."""
    raw_names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    names = _MODIFIER.sub("", raw_names).split() if raw_names else ()
    return [{word.lower() for word in _NAME_WORD.findall(name)} for name in names]
