"""Tests that the full article, and no boilerplate, is extracted from varied HTML layouts. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.html_text import extract_main_text, extract_article_text
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    make_documents_with_clashing_columns,
    make_documents,
)

LINES = [
    "The river rose, slowly at first, and then all at once, over the lower meadows.",
    "Yes.",
    "It fell, in May.",
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section number {number}</a>' for number in range(8)
    )
    + "</ul>"
)
USER_COMMENTS = (
    "<p>Well, I think, on the whole, that this is, if you ask me, quite wrong, and here is why.</p>"
    * 6
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><main><article>{BODY}</article><aside>{USER_COMMENTS}</aside></main>",
    "named": f'<div id="nav">{LINKS}</div><div class="post-body">{BODY}</div><div class="sideBar ad">{USER_COMMENTS}</div>',
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>(c) Us</div>",
    "table": f"<table><tr><td>{LINKS}<td>{'<br>'.join(LINES)}<tr><td>(c) Us</table>",
    "divs as paragraphs": f"<div>{LINKS}</div><div>{''.join(f'<div>{line}</div>' for line in LINES)}</div>",
    "long comments": f'<article>{BODY}</article><section id="comments"><article>{USER_COMMENTS}</article></section>',
    "clutter inside": f'<article><div class="ad">Buy</div>{BODY}<form>Name</form>{LINKS}<p hidden>No</p></article>',
    "notice": f'<div class="cookie-notice">{USER_COMMENTS}</div><div class="layout has-sidebar"><div>{BODY}</div></div>',
    "split": "<div class=promo>Buy</div>".join(
        f"<div class=part><p>{line}</p></div>" for line in LINES
    ),
    "open for comments": f'<article class="post comments-open">{BODY}</article><div>(c) Us</div>',
    "frame": f'<div class="content-sidebar-wrap"><article>{BODY}</article><aside>More</aside></div><div>(c) Us</div>',
    "teaser": f'<div class="post">{BODY}</div><div class="related"><article>{USER_COMMENTS}</article></div>',
    "counted comments": f"<article>{BODY}</article><div><h3>6 comments</h3>{USER_COMMENTS * 3}</div>",
    "unnamed comments": f"<div>{BODY}<h3>Comments (6)</h3><div><h4>A reader</h4>{USER_COMMENTS}</div></div>",
    "embedded": f'<div>{BODY}<div id="disqus_thread">{USER_COMMENTS}</div><ins class="adsbygoogle">Buy</ins></div>',
    "all in a form": f"<form><nav>{LINKS}</nav><main>{BODY}</main></form>",
    "unclosed": f"<BODY><nav><a href=x>Home</nav><Article><p><b>{'<p>'.join(LINES)}</i></span>",
    "scripts": f'<script>"</p><p>x"</script><!-- <p>y --><article title="a>b">{BODY}<style>p{{}}</style></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == "\n".join(LINES)


def test_preserves_order_of_all_block_types():
    page = """<article><header><h1>Title</h1><p>By us</p></header><div><p>A  <a href=x>li</a>nk,
        &amp;lt; &#233; 1 < 2</p><ul><li>one<li>two</ul></div>tail<blockquote>quote</blockquote></article>"""
    assert (
        extract_article_text(page)
        == "Title\nA link, &lt; é 1 < 2\none\ntwo\ntail\nquote"
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ("<h2>Comments</h2>", "Comments"),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        (
            '<p>See <a class="related-link" href="/x">this page</a> for more.</p>',
            "See this page for more.",
        ),
        (
            '<table><tr class="header"><th>Year<th>Level<tr><td>1<td>2</table>',
            "Year\nLevel\n1\n2",
        ),
    ],
)
def test_keeps_article_content_with_boilerplate_like_names(markup, text):
    assert extract_article_text(
        f"<article>{BODY}{markup}{BODY}</article>"
    ) == "\n".join([*LINES, text, *LINES])


def test_page_without_article_returns_empty_text():
    assert (
        extract_article_text(
            f'<title>T</title><div>{LINKS}</div><div class="ad">Buy</div><footer>Us</footer>'
        )
        == ""
    )


def test_selects_first_of_tied_non_sibling_containers():
    page = "<div>x<main><p>first</p></main></div><div>y<main><p>other</p></main></div>"
    assert extract_article_text(page) == "first"


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "</p>", "<a ", "<!--", '<a b="', "<![x", "&#9999", "<script "],
)
def test_pathological_markup_avoids_stack_overflow_and_quadratic_time(unit):
    assert extract_article_text(
        f"<article>kept</article>{unit * 100_000}{'9' * 5000}"
    ) in ("kept", "9" * 5000)


def test_sample_matches_text_of_article_elements(spark, medium_data):
    def get_expected_text(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := get_expected_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert_same_rows(queries.page_texts(spark, medium_data), expected)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = extract_main_text(
        make_documents_with_clashing_columns(spark, EDGE_CASE_ROWS, "n_chars"),
        html_column="text",
    ).collect()
    expected_texts = [
        (doc_id, " ".join((text or "").split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(*row[:2], row.n_chars) for row in rows],
        [(*row, len(row[1])) for row in expected_texts],
    )
    assert_clashing_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert (
        extract_main_text(make_documents(spark, []), html_column="text").collect() == []
    )
