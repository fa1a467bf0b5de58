"""Detect reader comments by position and structure when no tag or class name identifies them."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from fraudsieve.llm.html_tree import Block, Element

# Comment thread headings in English, German, French and Spanish, with an optional count.
_THREAD_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)
_POST_TAGS = frozenset("article blockquote div li section".split())
_SENTENCE_ENDS = tuple(".!?…。！？")
_LABEL_CHARS = 60


def remove_comments(
    elements: list[Element], blocks: list[Block], headline: Element | None
) -> list[Block]:
    """Filter out reader comments, always keeping blocks up to the article's first sentence.

    Comments are articles nested in the main article, sections with a "Comments" heading, and two
    or more similar containers that each have a byline. Inside the main article's container, a
    byline must include a link so that labelled sections and lists are preserved.
    """
    headline_indices = [
        i for i, block in enumerate(blocks) if block.element is headline
    ]
    headline_indices = headline_indices or [
        i for i, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    start = max(headline_indices, default=0)
    lead_index = next(
        (i for i in range(start, len(blocks)) if _is_prose(blocks[i])), None
    )
    if lead_index is None:
        return blocks

    spans = _get_block_spans(elements, blocks)
    main_container = elements[0]
    if headline_indices:
        main_container = next(
            ancestor
            for ancestor in blocks[start].element.lineage()
            if lead_index in spans[ancestor]
        )
    spans_after_lead = {
        element: span for element, span in spans.items() if span.start > lead_index
    }
    article = blocks[lead_index].element.article
    nested_spans = (
        span
        for element, span in spans_after_lead.items()
        if article and element.tag == "article" and element.parent.article is article
    )
    thread_spans = _find_threads_by_heading(blocks, spans, lead_index)

    depth_changes = [0] * (len(blocks) + 1)
    for span in (
        *nested_spans,
        *thread_spans,
        *_find_posts_by_structure(blocks, spans_after_lead, spans[main_container]),
    ):
        depth_changes[span.start] += 1
        depth_changes[span.stop] -= 1
    depths = accumulate(depth_changes[:-1])
    return [block for block, depth in zip(blocks, depths, strict=True) if not depth]


def _get_block_spans(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, range]:
    """Map each non-empty element to the range of block indices it contains."""
    spans: dict[Element, range] = {}

    def extend_span(element: Element, span: range) -> None:
        current = spans.get(element, span)
        spans[element] = range(
            min(current.start, span.start), max(current.stop, span.stop)
        )

    for i, block in enumerate(blocks):
        extend_span(block.element, range(i, i + 1))
    for element in reversed(elements[1:]):
        if element in spans:
            extend_span(element.parent, spans[element])
    return spans


def _find_threads_by_heading(
    blocks: list[Block], spans: dict[Element, range], lead_index: int
) -> Iterator[range]:
    """Yield a span from each thread heading to its container's end or the next section.

    The next section starts at a heading of equal or higher rank.
    """
    stop = lead_index
    for start, heading in enumerate(blocks):
        if (
            start >= stop
            and heading.is_heading
            and _THREAD_HEADING.fullmatch(heading.text)
        ):
            container_span = next(
                spans[ancestor]
                for ancestor in heading.element.lineage()
                if len(spans[ancestor]) > 1
            )
            heading_indices = (
                i for i in range(start + 1, container_span.stop) if blocks[i].is_heading
            )
            section_starts = (
                i
                for i in heading_indices
                if blocks[i].element.tag <= heading.element.tag
            )
            stop = next(section_starts, container_span.stop)
            yield range(start, stop)


def _find_posts_by_structure(
    blocks: list[Block], spans: dict[Element, range], article_span: range
) -> Iterator[range]:
    """Yield spans of similar siblings with a leading label or trailing link, and their heading."""
    threads = defaultdict(list)
    for element, span in spans.items():
        first, last = blocks[span[0]], blocks[span[-1]]
        if span.start in article_span:
            has_byline = _is_label(first) and first.links
        else:
            has_byline = _is_label(first) or (_is_label(last) and last.links)
        if has_byline and len(span) > 1 and element.tag in _POST_TAGS:
            threads[element.parent, element.style].append(span)

    for (parent, _), posts in threads.items():
        if len(posts) > 1:
            yield from posts
            prev_index = min(post.start for post in posts) - 1
            if (
                parent in spans
                and spans[parent].start == prev_index
                and blocks[prev_index].is_heading
            ):
                yield range(prev_index, prev_index + 1)


def _is_label(block: Block) -> bool:
    """Return whether the block is a short label, such as a name, date or button."""
    is_sentence = len(block.text) > _LABEL_CHARS or block.text.endswith(_SENTENCE_ENDS)
    return not (is_sentence or block.is_heading)


def _is_prose(block: Block) -> bool:
    return not (block.is_heading or _is_label(block))
