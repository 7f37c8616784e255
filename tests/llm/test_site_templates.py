"""Tests for main text extraction and boilerplate removal. All pages and hosts are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.queries import page_main_texts
from orderloom.llm.site_templates import Page, extract_main_text
from tests.llm.support import LONG_TEXT, random_text, read_sample_rows, table
from tests.support import assert_same_rows


def pages(spark, rows):
    return table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def extract_texts(spark, rows) -> list[str]:
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return [
        row.text
        for row in sorted(extract_main_text(pages(spark, rows_with_ids)).collect())
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain text", ["plain text"]),
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t c<p><b>d<br>e</b>f",
            ["a &lt; b é c", "d ef"],
        ),
        (
            '<title>t</title><script>s = "</p>"</script><!-- <p>c --><P title="a>b">x',
            ["x"],
        ),
        ("<p>1 < 2 <svg><text>icon</text></svg>and 3 > 2</p>", ["1 < 2 and 3 > 2"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        ("<div>a<p>b</p>c<hr>d</div>", list("abcd")),
        ('<p hidden>a</p><p style="display: none">b</p><p>c</p>', ["c"]),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/x">News</a></div><p>See <a href="/y">it</a>.',
            ["See it."],
        ),
        (
            '<div class="cookie-notice">ok?</div><div class="headline shadow">a</div>',
            ["a"],
        ),
        (
            "<p>teaser</p><article><header><h1>T</h1>by X</header><p>a</article>",
            ["T", "a"],
        ),
        (
            '<article><p>a</p></article><div id="comments"><article>a much longer one',
            ["a"],
        ),
        (
            '<form><div class="with-sidebar"><main><p>a</p><div class="ad">b</div></main>',
            ["a"],
        ),
        (
            '<form><div class="has-sidebar"><p>the story</p><div class="sidebar">b</div>',
            ["the story"],
        ),
        ('<article class="post has-comments"><h1>T</h1><p>a</article><p>b', ["T", "a"]),
        (
            '<article><p>a <span class="ad">buy <span>it</span></span>b</p></article>',
            ["a b"],
        ),
        ("<nav>only a menu</nav><article></article>", []),
        ('<article><h2 id="related-work">Related work</h2><p>a', ["Related work", "a"]),
        (
            "<article><h1>T</h1><p>a</p><article><p>a comment</article></article>",
            ["T", "a"],
        ),
        (
            "<article><h1>T</h1><article><p>a</article><article><p>b</article>",
            ["T", "a", "b"],
        ),
        (
            "<article><h1>T</h1><p>a</article><article><p>a much longer comment",
            ["T", "a"],
        ),
    ],
)
def test_extracts_main_text_from_single_page_using_markup(page, blocks):
    assert Page(page).main_text(()) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "more"),
    [
        (
            '<div class="k1">Sale!</div><div class="k2">{}</div><div class="k3"><p>See also',
            [],
        ),
        (
            "<div>{}</div><div><h3>2 voices</h3><div><b>Ann</b><p>Yes</div><div><p>No</div>",
            [],
        ),
        (
            '<main><div class="k2">{}</div><div class="k3"><div><p>First!</div></div></main>',
            [],
        ),
        ('<div class="row"><div>{}</div></div><div class="row"><div><p>End', ["End"]),
        (
            '<section class="a">{}</section><section class="b"><h2>H</h2><p>End',
            ["H", "End"],
        ),
        (
            '<div class="a">{}</div><div class="b"><p>' + random_text(30, 2),
            [random_text(30, 2)],
        ),
        ("<p>Lead</p><div>{}</div><p>End", ["End"]),
    ],
)
def test_removes_sibling_boilerplate_and_keeps_article_continuation(page, more):
    blocks = (
        Page(page.format(f"<h1>T</h1><p>{random_text(40, 1)}</p>"))
        .main_text(())
        .split("\n\n")
    )
    assert blocks == ["Lead"] * page.count("Lead") + ["T", random_text(40, 1), *more]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div </div> > <li> <svg> </svg> <header> <h1> <article> <!-- =' x".split()
        )
    )
)
def test_parses_malformed_markup(parts):
    page = Page("".join(parts))
    assert page.main_text(set(page.keys().values())) is not None


def test_parses_deeply_nested_unclosed_articles_in_single_pass():
    assert Page("<article>" * 50_000 + "<h1>T</h1><p>deep").main_text(()) == "T\n\ndeep"


def test_removes_blocks_repeated_within_host_regardless_of_class_name(
    spark, as_if_large
):
    def make_page(seed: int) -> str:
        return (
            f"<div class='x1'>Welcome to our site</div><div><p>{random_text(30, seed)}</p>"
            f"<div>Offer {seed % 4}</div><p>{random_text(9, -seed)}</p><p>Follow us!</p></div>"
        )

    rows = [
        (f"https://{'WWW.' * (i % 2)}one.example:{i}/{i}", make_page(i))
        for i in range(1, 200)
    ]
    *same_host_texts, other_host_text = extract_texts(
        spark, [*rows, ("https://two.example/", make_page(1))]
    )
    assert same_host_texts == [
        f"{random_text(30, i)}\n\n{random_text(9, -i)}" for i in range(1, 200)
    ]
    assert all(text in other_host_text for text in ("Welcome", "Offer 1", "Follow us!"))


def test_locates_article_by_heading_after_removing_site_title(spark):
    def make_page(seed: int) -> str:
        return (
            f"<div class='k0'><h1>The Daily Example</h1></div><div class='k1'>Offer {seed}</div>"
            f"<div class='k2'><h1>Story {seed}</h1><p>{random_text(40, seed)}</p></div>"
            f"<div class='k3'><div>Reader {seed}<p>{random_text(12, -seed)}</p></div></div>"
        )

    rows = [(f"https://one.example/{i}", make_page(i)) for i in range(1, 30)]
    assert extract_texts(spark, rows) == [
        f"Story {i}\n\n{random_text(40, i)}" for i in range(1, 30)
    ]


def test_preserves_quoted_and_duplicated_articles(spark):
    texts_with_quotes = [
        f"{random_text(20, i)}\n\n{random_text(20, i % 2 + 100)}" for i in range(20)
    ]
    duplicate_texts = [random_text(40, 1)] * 20
    rows = [
        (
            f"http://{host}.example/",
            "<div>Top</div><div><p>{}</div>".format(text.replace("\n\n", "<p>")),
        )
        for host, texts in (("quotes", texts_with_quotes), ("copies", duplicate_texts))
        for text in texts
    ]
    assert extract_texts(spark, rows) == texts_with_quotes + duplicate_texts


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "http://a.example/", None, ""),
        (2, None, "<p>no address", "no address"),
        (None, "::", "", ""),
        (3, "http://a.example/", f"<p>{LONG_TEXT}", LONG_TEXT),
        (4, "http://a.example/", "<div>" * 20_000 + "deep" + "<a <" * 20_000, "deep"),
        (5, "http://b.example/", "<p>twice", "twice"),
        (5, "http://b.example/", "<p>twice", "twice"),
    ]
    assert_same_rows(
        extract_main_text(pages(spark, rows)),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, large_sample_dir):
    expected = []
    for page in read_sample_rows(large_sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in article.split("<p>")
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, large_sample_dir), expected)
