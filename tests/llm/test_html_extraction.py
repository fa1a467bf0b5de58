"""Tests for main-text extraction on synthetic HTML and the sample pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fraudsieve.llm.html_extraction import extract_main_text, extract_article_text
from fraudsieve.llm.queries import page_articles, read_table
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import physical_plan, collect_sorted_tuples

FIRST_PARAGRAPH = "The river rose in the night, and by morning, as all had feared, the lower fields were gone."
SECOND_PARAGRAPH = "Nobody was hurt, though the mill, the bridge and two barns will need months of repair."
COMMENT_HTML = (
    "<p>"
    + "What a story, truly, I remember the last flood, and the one before, so well. "
    * 9
)
MENU_HTML = "".join(
    f'<li><a href="/{i}">Section {i}, with news and views</a>' for i in range(9)
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_WITH_AUTHOR_NAMES = f'<div class="k"><b>reader 7</b>{COMMENT_HTML}</div>' * 4
COMMENTS_WITH_AUTHOR_LINKS = (
    f'<li><div><a href="/u">reader 7</a>, 2 days ago</div>{COMMENT_HTML}</li>' * 4
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{COMMENT_HTML}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article><aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    "named": f'<div class="page has-sidebar"><div id="cookieNotice">{COMMENT_HTML}</div><div class="post">'
    f'{ARTICLE_HTML}</div><div id="comments"><article>{COMMENT_HTML}</article></div></div>',
    "mixed names": f'<div class="entry comments-open">{ARTICLE_HTML}<div class="entry-footer">Tags</div>'
    f'</div><div class="entry comment">{COMMENT_HTML}</div><article class="comment-body">{COMMENT_HTML}</article>',
    "unnamed": f"<div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td>Buy now</table>",
    "split": f'<div class="part"><p>{FIRST_PARAGRAPH}<p>Yes.</div><div class="ad">{COMMENT_HTML}</div>'
    f'<div class="part"><p>{SECOND_PARAGRAPH}</div>',
    "sections": f"<article><section><div><p>{FIRST_PARAGRAPH}</div></section><h2>Yes.</h2>"
    f"<section><ul><li>{SECOND_PARAGRAPH}</ul></section></article>",
    "intruders": f'<article><p>{FIRST_PARAGRAPH}<script>var t="</p>";</script><div class="share">Share</div>'
    f"<ul>{MENU_HTML}</ul><p hidden>Hush<p>Yes.<button>Like</button><form>{COMMENT_HTML}</form><!-- x -->"
    f'<style>p{{}}</style><p>{SECOND_PARAGRAPH}<span style="display: none">a <span>b</span> c</span></article>',
    "line breaks": f"<div>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}</div>",
    "unclosed": f"<html><head><title>T</title><body><div><p><b>{FIRST_PARAGRAPH}<p>Yes.</i></span><p>{SECOND_PARAGRAPH}",
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><div><div>{COMMENT_HTML[:160]}</div></div><p>{FIRST_PARAGRAPH}",
    "nested comments": f"<article>{ARTICLE_HTML}<div><article>{COMMENT_HTML}</article></div></article>",
    "headed comments": f"<div>{ARTICLE_HTML}<h2>2 Comments</h2><h3>reader 7</h3>{COMMENT_HTML}{COMMENT_HTML}</div>",
    "linked comments": f"<div>{ARTICLE_HTML}<div><h2>Your turn</h2>{COMMENTS_WITH_AUTHOR_LINKS}</div></div>",
    "inline adverts": f'<div><p>{FIRST_PARAGRAPH} <span class="ad">Buy <span>it</span> now</span><p>Yes.</p>'
    f'<ins class="adsbygoogle">Sale</ins><p>{SECOND_PARAGRAPH}</div>',
    "row of links": f"<div>{ARTICLE_HTML}<p>{MENU_HTML.replace('<li>', ' | ')}</div>",
}
LAYOUTS_WITH_HEADINGS = {
    "own header": f"<article><header><h1>Flood</h1><p>By a reporter</header>{ARTICLE_HTML}</article>",
    "deep header": f"<article><header><div><h1>Flood</h1></div>Today</header>{ARTICLE_HTML}</article>",
    "header in main": f"<main><header><h1>Flood</h1></header>{ARTICLE_HTML}</main>",
    "named header": '<div class="post"><div class="post-header"><h1>Flood</h1>Today</div>'
    f'<div><div class="post-body">{ARTICLE_HTML}</div><div>3 min</div></div></div>',
    "header by title": "<title>Flood - X</title><header><h1>X</h1></header>"
    f"<div><header><h2>Flood</h2></header>{ARTICLE_HTML}</div>",
    "site header": '<div id="main"><div class="header"><h1>Site</h1></div>'
    f"<div><h2>Flood</h2>{ARTICLE_HTML}</div></div>",
    "page in a form": f"<form><div><h1>Flood</h1>{ARTICLE_HTML}</div><div><ul>{MENU_HTML}</ul></div></form>",
    "sibling": f'<div><h1>Flood</h1><div class="body">{ARTICLE_HTML}</div></div><div>Imprint</div>',
    "misleading wrapper": f'<div class="sidebar-layout"><article><h1>Flood</h1>{ARTICLE_HTML}</article>'
    "</div>",
    "misleading header": f'<div class="sticky-header"><article><h1>Flood</h1>{ARTICLE_HTML}</article>',
    "two columns": f'<div class="content-sidebar-wrap"><div class="content"><h1>Flood</h1>{ARTICLE_HTML}'
    f'</div><div class="sidebar"><h1>About</h1>{COMMENT_HTML}</div></div>',
    "headed teaser": f"<aside><article><h1>Drought</h1>{COMMENT_HTML}</article></aside>"
    f"<article><h1>Flood</h1>{ARTICLE_HTML}</article>",
    "longer neighbour": f"<article><h1>Flood</h1>{ARTICLE_HTML}</article><div>{COMMENT_HTML}</div>",
    "longer thread": f"<div><h1>Flood</h1>{ARTICLE_HTML}</div><div><h3>Your turn</h3>{COMMENTS_WITH_AUTHOR_NAMES}</div>",
}
TAGS = re.findall("<[^>]*>", " ".join((LAYOUTS | LAYOUTS_WITH_HEADINGS).values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_article_text(LAYOUTS[layout])
        == f"{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("layout", LAYOUTS_WITH_HEADINGS)
def test_preserves_headline(layout):
    assert (
        extract_article_text(LAYOUTS_WITH_HEADINGS[layout])
        == f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "section",
    [
        "<div><h2>{}</h2>{}</div>",
        '<section><h2><a href="#here">{}</a></h2>{}</section>',
        '<div class="part"><b>{}</b>{}</div>',
    ],
    ids=["headed", "anchored", "labelled"],
)
def test_preserves_short_sections_next_to_long_sections(section):
    sections_html = (
        section.format("Night", ARTICLE_HTML * 4)
        + section.format("Day", f"<p>{SECOND_PARAGRAPH}") * 2
    )
    expected = [
        "Flood",
        FIRST_PARAGRAPH,
        "Night",
        *[FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH] * 4,
        *["Day", SECOND_PARAGRAPH] * 2,
    ]
    assert extract_article_text(
        f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{sections_html}</div>"
    ) == "\n".join(expected)


def test_comment_section_ends_at_next_heading_of_same_level():
    page = f"<div><p>{FIRST_PARAGRAPH}<h2>Comments (1)</h2>{COMMENT_HTML}<h2>Update</h2><p>{SECOND_PARAGRAPH}</div>"
    assert (
        extract_article_text(page) == f"{FIRST_PARAGRAPH}\nUpdate\n{SECOND_PARAGRAPH}"
    )


def test_extracts_nested_body_with_headline_and_lead():
    page = f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div><div><div>{ARTICLE_HTML}<p>{FIRST_PARAGRAPH}</div></div></div>"
    assert (
        extract_article_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )


def test_decodes_html_entities_and_normalizes_whitespace():
    page = f'<p>\n a&amp;b &lt;p&gt;\t&#233;&#x1F600;&nbsp; <a href="/">li</a>nk &#{"9" * 5000}; '
    assert extract_article_text(page) == "a&b <p> é😀 link \ufffd"


def test_selects_first_container_on_tie():
    assert (
        extract_article_text("<div><div><p>aaa</div></div><div><div><p>bbb</div></div>")
        == "aaa"
    )


def test_long_deeply_nested_pages_are_not_truncated():
    assert extract_article_text(
        "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 20_000
    ) == "\n".join([FIRST_PARAGRAPH] * 20_000)


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<?"])
def test_drops_unterminated_markup(opening):
    assert (
        extract_article_text(f"<p>{FIRST_PARAGRAPH}" + opening * 50_000)
        == FIRST_PARAGRAPH
    )


@given(st.lists(st.sampled_from(TAGS) | st.text("<![&#;a ")))
def test_arbitrary_markup_yields_normalized_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_pages_without_article_yield_empty_text(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{MENU_HTML}</nav>"),
        (3, MENU_HTML),
        (4, "Hi"),
        (4, "Hi"),
    ]
    extracted_df = extract_main_text(
        create_local_dataframe(spark, rows, "page_id long, html string")
    )
    expected = [(None, ""), (1, ""), (2, ""), (3, ""), (4, "Hi"), (4, "Hi")]
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == expected


def test_page_articles_query_extracts_all_samples_without_shuffle(spark, sample_dir):
    articles_df = page_articles(spark, sample_dir)
    assert "Exchange" not in physical_plan(articles_df)
    for row in articles_df.join(
        read_table(spark, sample_dir, "pages"), "page_id", "full"
    ).collect():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", row.html)[0]
        )
        lines = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert row.text == "\n".join(filter(None, lines))
        assert row.n_chars == len(row.text)
