"""Parse HTML into block-level elements and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)

# Any block tag closes an open <p>. These also close the listed elements, whose end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_MARKUP_START = re.compile(r"<[a-zA-Z!?/]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# int() rejects strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A block-level element and its nearest enclosing article. The root has an empty tag."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None"
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.article = self if tag == "article" else parent and parent.article

    @property
    def style(self) -> tuple[str, str | None]:
        """The tag and class, shared by elements rendered from the same template."""
        return self.tag, self.attributes.get("class")

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of whitespace-normalized text with its element, link count and link density."""

    element: Element
    text: str
    links: int
    link_share: float

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.tag in HEADING_TAGS


class Page(NamedTuple):
    """A page's title, with its elements (root first) and visible text blocks in document order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str, skips_inline: Callable[[dict[str, str]], bool]) -> Page:
    """Parse a page, skipping inline elements whose attributes satisfy ``skips_inline``."""
    builder = _TreeBuilder(skips_inline)
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return Page(builder.title, builder.elements, builder.blocks)


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_hidden: bool


class _TreeBuilder(HTMLParser):
    def __init__(self, skips_inline: Callable[[dict[str, str]], bool]) -> None:
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.elements = [Element("", {}, None)]
        self.blocks: list[Block] = []
        self._skips_inline = skips_inline
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_hidden:
                self._end_block()
            return
        if tag in BLOCK_TAGS and self._open[-1].tag not in NON_PROSE_TAGS:
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)

        attributes = {name: value or "" for name, value in attrs}
        _, element, in_link, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in NON_PROSE_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS and not self._open[-1].is_hidden:
            self._end_block()
            element = Element(tag, attributes, element)
            self.elements.append(element)
        elif not is_hidden:
            is_hidden = self._skips_inline(attributes)
            if not (is_hidden or tag == "a"):
                return
        is_link = tag == "a" and "href" in attributes and not is_hidden
        self._links += is_link
        self._open.append(_OpenTag(tag, element, in_link or is_link, is_hidden))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_counts[tag] - 1
        while 0 <= remaining < self._open_counts[tag]:
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
            self._open_counts[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))
        elif self._open[-1].tag == "title":
            self.title = self.title or " ".join(data.split())

    def close(self) -> None:
        """Drop any unterminated tag or comment, as browsers do; reparsing takes quadratic time."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(self._open[-1].element, text, self._links, link_density)
            )
        self._pieces, self._links, self._link_chars = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )
