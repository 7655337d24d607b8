"""Test main-text extraction from semantic, non-semantic and malformed HTML."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgertide.llm import queries
from ledgertide.llm.html_text import (
    extract_main_text,
    find_main_content_range,
    extract_page_text,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, read_sample_rows

FIRST = prose(1, 60)
SECOND = prose(2, 40)
CHATTER = prose(3, 90)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(30))


@pytest.mark.parametrize(
    ("lengths", "stretch"),
    [
        ([9, 0, 0, 0, 5, 200, 0, 0, 4, 0, 0, 0, 12], range(4, 9)),
        ([200, 0, 0, 0, 3, 0, 0, 0, 90, 0, 0, 0, 8], range(0, 9)),
        ([1], range(0, 1)),
        ([0, 0], range(0)),
    ],
)
def test_content_range_spans_first_density_rise_to_last_drop(lengths, stretch):
    assert (
        find_main_content_range(np.array(lengths), window_lines=3, surge_share=0.3)
        == stretch
    )


def test_text_density_finds_article_without_semantic_markup():
    page = f"""<body><div><div>Example Times</div><ul>{LINKS}</ul></div>
        <div><div>We use cookies.</div></div>
        <div><div><h1>Title</h1><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div>
        <p>End.</div></div>
        <div><div>Buy now!</div></div><div><div>&copy; 2024 Example</div></div>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_labelled_boilerplate_regardless_of_length(wrapper):
    page = f"""<html><head><title>{CHATTER}</title><style>p {{}}</style></head>
        <body class="sidebar"><header>{CHATTER}</header><div id="cookie-notice">{CHATTER}</div>
        <div class="page has-sidebar"><{wrapper}><header class="entry-header">
        <h1 id="comments-on-ads">Title</h1></header><p>{FIRST}</p><div class=ad>{CHATTER}</div>
        <script>document.write("</div><p>{CHATTER}")</script><!-- <p>{CHATTER} -->
        <p hidden>{CHATTER}<p>Short.</p><form><label>{CHATTER}</label><input></form>
        <div class="adSlot">{CHATTER}</div><div class="banner">{CHATTER}</div>
        <section class="comments"><article><p>{CHATTER}</p></article></section></{wrapper}>
        <aside>{CHATTER}</aside></div><footer>{CHATTER}</footer>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nShort."


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><div>{}</div></form>",
        "<FORM><nav>Home</nav><article>{}</article></FORM>",
        '<div class="content-sidebar-wrap"><article>{}</article></div>',
        '<div class="layout-sidebar-left"><div>{}</div></div>',
        '<div class="page menu-closed"><div>{}</div></div>',
        '<article class="post comments-open">{}</article>',
    ],
)
def test_preserves_article_inside_boilerplate_like_wrapper(layout):
    article = f"<h1>Title</h1><p>{FIRST}</p><label>Search</label><p>{SECOND}</p>"
    boilerplate = (
        f'<div class="sidebar sidebar-open">{CHATTER}</div><form><p>{CHATTER}</form>'
    )
    assert (
        extract_page_text(boilerplate + layout.format(article) + boilerplate)
        == f"Title\n{FIRST}\n{SECOND}"
    )


def test_teasers_in_article_tags_do_not_replace_main_text():
    teasers = '<article><h3><a href="/next">Read this next</a></h3></article>' * 3
    page = f"<div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div><div>{teasers}</div>"
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}"


def test_handles_many_forms_without_rescanning():
    assert (
        extract_page_text(
            "<form>x</form>" * 30_000 + "<p>kept</p>" + "<form>x" * 30_000
        )
        == "kept"
    )
    assert extract_page_text("<form/>" * 60_000 + "<p>kept") == "kept"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b&nbsp;&amp;lt; &#233;&#x1F600; </p>", "a b &lt; é😀"),
        (
            "<P>in<B>line</B> <a href='>'>link</a> and so on<BR>next",
            "inline link and so on\nnext",
        ),
        ("<p>&lt;script&gt;1 < 2</p></div></span>", "<script>1 < 2"),
        ("<p>kept</p><script>never closed", "kept"),
        ("<p>kept</p><div class='never closed", "kept"),
        ("<form><main><p>kept</p></main></form>", "kept"),
        ("<svg/><p>kept &#" + "9" * 5000, "kept �"),
        ("no markup", "no markup"),
        (f"<ul>{LINKS}</ul>", ""),
    ],
    ids=range(9),
)
def test_decodes_and_normalizes_text_blocks(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from([*"<>/\"'= a&#;", "<p", "<div", "</", "<!--", "<a ", "<main>"])
    )
)
def test_malformed_html_yields_normalized_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + f"<p>{FIRST}" * 2_000 + "<a " * 20_000
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>é😀"),
        (3, "u", nested_html),
    ]
    pages_df = spark.createDataFrame(
        [(*row, "clash") for row in rows],
        "page_id bigint, url string, html string, text string",
    )
    texts = ["", "", "", "é😀", "\n".join([FIRST] * 2_000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, larger_sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        larger_sample_dir, "pages", "page_id", "url", "html"
    ):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, larger_sample_dir), expected)
