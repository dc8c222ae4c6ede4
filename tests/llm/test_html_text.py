"""Tests for main-text extraction, using synthetic pages with varied layouts and known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    PAGES_SCHEMA,
    make_df,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.html_text import extract_main_text, with_main_text

PARAGRAPHS = [generate_text(1, 70), "Yes.", generate_text(2, 90), generate_text(3, 40)]
ARTICLE = "\n".join(["Title", *PARAGRAPHS])
FRAGMENTS = [
    *"<>/=\"'&#; \nx.",
    *"<!-- <p </p> <a href <td> <li> <h1> </div> <div> <script".split(),
]
PARTS = {
    "body": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS),
    "broken": "<br><br>".join(PARAGRAPHS),
    "boxed": "".join(f'<div class="t">{paragraph}</div>' for paragraph in PARAGRAPHS),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a>' for n in range(30))
    + "</ul>",
    "note": generate_text(4, 25),
    "replies": "".join(
        f"<div><b>Reader {n}</b><p>{generate_text(n, 45)}</p></div>"
        for n in range(10, 22)
    ),
    "talk": "".join(f"<p>{generate_text(n, 80)}</p>" for n in range(30, 60)),
    "teasers": "".join(
        f'<article><h2><a href="/{n}">More</a></h2><p>{generate_text(n, 45)}</article>'
        for n in range(6)
    ),
    "opening": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS[:2]),
    "rest": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS[2:]),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>Title</h1></header>{body}
        <aside>{note}</aside><form><p>{note}</p></form><footer>{note}</footer></article>
        <section id="comments">{replies}</section></main><footer><p>{note}</footer>""",
    "named boxes": """<div class="cookieNotice">{note}</div><div class="page has-sidebar"><div class="story">
        <h1>Title</h1><div class="ad-slot">{note}</div>{body}<p hidden>{note}</p></div>
        <div id="sidebar"><p>{note}</p></div></div>""",
    "nameless boxes": """<div>{links}</div><div><p>{note}</p></div><div><h1>Title</h1>{body}</div>
        <div>{replies}</div><div><p>{note}</p></div>""",
    "coded boxes": """<div class="c1">{note}</div><div class="c2"><h1>Title</h1></div><div class="c3">{boxed}</div>
        <div class="c4">{links}</div><div class="c5">{note}</div>""",
    "table": """<table><tr><td>{links}<p>{note}<td><h1>Title</h1>{broken}<tr><td colspan=2>{note}</table>""",
    "one form": """<form><div>{links}</div><div><h1>Title</h1>{body}</div><button>Send</button></form>""",
    "flat": """{links}<div>{note}</div><h1>Title</h1>{body}<div>{note}</div>""",
    "teasers": """<main><article><h1>Title</h1>{body}</article>{teasers}<div class="c1">{talk}</div></main>""",
    "comments under a heading": """<div><h2>Title</h2>{body}</div><div><h3>30 Comments</h3>{talk}</div>""",
    "comments in the article": """<article><h1>Title</h1>{body}<section><h3>Your say</h3>{replies}</section>""",
    "classes of state": """<div class="page with-sidebar"><div class="post category-social has-comments">
        <h2>Title</h2>{body}</div><div class="sidebar">{talk}</div></div>""",
    "split by an advert": """<div><h1>Title</h1><div class="c1">{opening}</div><div class="ad">{note}</div>
        <div class="c2">{rest}</div></div>""",
    "coded advert": """<article><h1>Title</h1>{opening}<div class="c1">Buy now.</div>{rest}</article>""",
    "boxed rest": """<article><h1>Title</h1>{opening}<div><div class="c1">{rest}</div></div></article>""",
    "title in a header": """<div><header><h1>Title</h1></header>{body}<h3>Read next</h3>{links}</div>""",
    "fallbacks": """<article><h1>Title</h1>{body}<p aria-hidden="true">{note}</p><video>No video.</video></article>""",
    "capitals": """<MAIN><DIV><H1>Title</H1>{body}</DIV><DIV ID="SIDEBAR">{talk}</DIV></MAIN>""",
    "names run together": """<div><p class="topnav">{note}<h1>Title</h1>{opening}<p class="adbox">{note}</p>{rest}
        <ol class="commentlist"><li>{talk}</ol><p class="sitefooter">{note}</div>""",
    "names that only look so": """<div class="headline"><h1>Title</h1></div>
        <div class="commentary shadow address">{body}</div>""",
    "properties and labels": """<main><h1>Title</h1>{body}<div itemprop="comment">{talk}</div>
        <section aria-label="Comments">{talk}</section></main>""",
    "labelled advert": """<article><h1>Title</h1>{opening}<div><i>Advertisement</i><p>{note}</div>{rest}</article>""",
    "comments without a box": """<div><h1>Title</h1>{body}<h3>30 comments</h3>{talk}</div>""",
    "comments as articles": """<article><h1>Title</h1>{body}<article><p>{note}</article><article>{talk}</article>""",
    "long talk beside the story": """<div class="c1"><h1>Title</h1>{body}</div><div class="c2">{talk}</div>""",
    "link rows": """<article><p><a href="/">Home</a> &gt; <a href="/n">News</a><h1>Title</h1>{body}
        <p><a href="/1">Previous</a> | <a href="/3">Next</a></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(
            f"<html><head><title>Site</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("title", ["Title - Site", "Site | Title"])
@pytest.mark.parametrize(
    "layout",
    [
        '<div id="logo"><h1>Site</h1></div><div class="post"><h2>Title</h2>{body}</div><div>{note}</div>',
        "<div><h1>Site</h1><p>A motto.</div><article><h2>Title</h2>{body}</article>",
        "<div><h1>Title</h1></div><div>{body}</div><div><h2>Site</h2><p>A motto.</div>",
    ],
)
def test_site_name_is_not_treated_as_headline(title, layout):
    assert (
        extract_main_text(f"<title>{title}</title>{layout.format(**PARTS)}") == ARTICLE
    )


def test_merges_article_containers_with_same_class():
    page = '<div class="c1"><h1>Title</h1>{body}</div><div>{note}</div><div class="c1">{talk}</div>'
    assert extract_main_text(page.format(**PARTS)).split("\n") == [
        "Title",
        *PARAGRAPHS,
        *(generate_text(n, 80) for n in range(30, 60)),
    ]


def test_keeps_article_section_titled_comments():
    page = "<article><h1>Title</h1>{body}<h2>Comments</h2><p>They start with #.<h2>Loops</h2><p>They repeat."
    assert (
        extract_main_text(page.format(**PARTS))
        == f"{ARTICLE}\nComments\nThey start with #.\nLoops\nThey repeat."
    )


def test_keeps_headings_lists_tables_and_containers_inside_article():
    first = generate_text(1, 80)
    last = generate_text(2, 80)
    page = f"""<article><p>{first}</p><p>Run:</p><div class="code"><pre>x = 1</pre></div><h2>Part</h2>
        <ul><li>one<li>two</ul><table><tr><td>3<td>4</table>
        <section><p><a href="/">See this</a> too, if you like</p></section><p>{last}</article>"""
    expected = [
        first,
        "Run:",
        "x = 1",
        "Part",
        "one",
        "two",
        "3",
        "4",
        "See this too, if you like",
        last,
    ]
    assert extract_main_text(page).split("\n") == expected


def test_keeps_article_sections_with_boilerplate_like_headings():
    page = f"""<article><h1>Title</h1><p>{generate_text(1, 400)}<h2 id="related-work">Related work</h2><p>Little.
        <section id="social-impact" class="part"><h2>Social impact</h2><p>None.</section>
        <pre><code>x = 1 <span class="comment"># one</span></code><button>Copy</button></pre>
        <section id="newsletter"><h2>Newsletter</h2><p>Sign up.</section></article>"""
    expected = [
        "Title",
        generate_text(1, 400),
        "Related work",
        "Little.",
        "Social impact",
        "None.",
        "x = 1 # one",
    ]
    assert extract_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "lead", ["<p>In short.</p>", '<div class="c1"><p>In short.</p></div>']
)
def test_keeps_short_lead_before_long_body(lead):
    text = extract_main_text(
        f'<article><h1>Title</h1>{lead}<div class="c2">{PARTS["talk"]}</div></article>'
    )
    assert text.split("\n") == [
        "Title",
        "In short.",
        *(generate_text(n, 80) for n in range(30, 60)),
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P title='a>b'>caf&eacute; &amp;lt;\n\t&#x41;&nbsp; <b>bo</b>ld < 3",
            "café &lt; A bold < 3",
        ),
        ('<p>a<script>s = "</p><p>no"</script><!-- <p>no --><style>p{}</style>b', "ab"),
        (
            "<p>a<svg><title/><text>no</text></svg><span style='display: none'>no</span>b",
            "ab",
        ),
        ("<p><b>unclosed<br><p>cut here</", "unclosed\ncut here"),
        ('<p>cut here<a href="/x', "cut here"),
        ("plain text", "plain text"),
        (
            "<main><div class='post-header'><h1>A title.</h1></div><div><p>Yes.</div></main>",
            "A title.\nYes.",
        ),
        ("<nav>Menu</nav><article></article><footer>All rights reserved.</footer>", ""),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000, "deep"),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_input(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 50) for n in range(4000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>é😀"),
        (3, "u", "x"),
        (3, "u", "x"),
    ]
    rows += [(4, "u", "<p>".join(paragraphs))]
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "text", "n_chars"
    )
    result = with_main_text(pages).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "é😀",
        "x",
        "x",
        "\n".join(paragraphs),
    ]
    assert all(
        row.n_chars == len(row.text) and has_clashing_columns(row) for row in result
    )
    assert with_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, samples):
    def extract_article_text(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>?", inner_html)
        )
        return "\n".join(filter(None, blocks))

    sf_dir = str(samples / "sf0.1")
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, sf_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in queries.page_main_text(spark, sf_dir).collect()
    } == expected
