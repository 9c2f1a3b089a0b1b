"""Tests for HTML main text extraction. All sites, pages and reader comments are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.html_extraction import extract_main_text
from reeltally.llm.html_tree import parse_html
from reeltally.llm.html_wrapper import Wrapper
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

SEMANTIC_HTML_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><style>p {{ margin: 0 }}</style>
<script>let end = "</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav>{links}</nav><div class="cookie-notice">We use cookies.</div><div class="page with-sidebar">
<main><article><header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div>
<form><label>Mail</label><input></form></article>
<section id="comments"><article><p>{noise}</p></article></section></main>
<aside>{noise}</aside></div><footer>&copy; {noise}</footer></body></html>"""

# This layout has no semantic markup, and some pages have an extra banner at the top.
NON_SEMANTIC_HTML_TEMPLATE = """<html><body>{extra}<div>{links}</div>
<div><div><h1>{title}</h1><div>{body}<div class="q">Like it? Tell a friend.</div></div>
<div><div class="k"><p>A reader</p><p>{noise}</p></div>
<div class="k"><p>{noise}</p></div></div></div>
<div><p>About us</p><p>{about}</p></div></div><div>All the best, the editors</div></body></html>"""


def generate_site_pages(layout, n_pages, seed=1):
    """Generate (html, expected text) pairs for the pages of one site."""
    rng, pages = random.Random(seed), []
    about = generate_text(rng, 400)
    for page_idx in range(n_pages):
        title, *paragraphs = (
            generate_text(rng, 6),
            *(generate_text(rng, 40) for _ in range(rng.randint(2, 6))),
        )
        html = layout.format(
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            links="".join(
                f'<li><a href="/">{generate_text(rng, 2)}</a>'
                for _ in range(rng.randint(3, 9))
            ),
            noise=generate_text(rng, 15),
            extra="<div>Sale ends soon</div>" * (page_idx % 2),
            about=about,
        )
        pages.append((html, " ".join([title, *paragraphs])))
    return pages


def extract_all(documents):
    pages = [parse_html(html) for html in documents]
    return list(map(Wrapper(pages).extract, pages))


@pytest.mark.parametrize(
    ("layout", "n_pages"),
    [
        (SEMANTIC_HTML_TEMPLATE, 1),
        (SEMANTIC_HTML_TEMPLATE, 20),
        (NON_SEMANTIC_HTML_TEMPLATE, 2),
        (NON_SEMANTIC_HTML_TEMPLATE, 20),
    ],
    ids=["one marked", "marked", "two unmarked", "unmarked"],
)
def test_extracts_exact_article_text(layout, n_pages):
    documents, articles = zip(*generate_site_pages(layout, n_pages))
    assert extract_all(documents) == list(articles)


def test_non_semantic_boilerplate_detection_requires_multiple_pages():
    [(html, _)] = generate_site_pages(NON_SEMANTIC_HTML_TEMPLATE, 1)
    assert "Tell a friend" in extract_all([html])[0]


def test_removes_sitewide_boilerplate_but_keeps_duplicate_pages_and_common_lines():
    pages = generate_site_pages(
        SEMANTIC_HTML_TEMPLATE.replace("{body}", "{body}<p>Sign up today.</p>"), 12
    )
    pages[:6] = [
        (html.replace("<p>Sign", "<p>Hi.<p>Sign"), f"{text} Hi.")
        for html, text in pages[:6]
    ]
    documents, articles = zip(*pages, *pages[:1] * 100)
    assert extract_all(documents) == list(articles)


@pytest.mark.parametrize("n_figures", [24, 2_000])
def test_aligns_boilerplate_across_pages_with_varying_child_counts(n_figures):
    rng = random.Random(4)
    documents = []
    articles = []
    for page_idx in range(20):
        n_paragraphs = n_figures + page_idx if page_idx % 4 == 1 else 2 + page_idx % 3
        title, *paragraphs = (generate_text(rng, 12) for _ in range(1 + n_paragraphs))
        body = "".join(f"<p>{text}</p><figure><img></figure>" for text in paragraphs)
        documents.append(
            f'<div><h1>{title}</h1>{body}<div class="q">Tell a friend.</div></div>'
        )
        articles.append(" ".join([title, *paragraphs]))
    assert extract_all(documents) == articles


@pytest.mark.parametrize("depth", [100, 3_000])
@pytest.mark.parametrize(
    "layout",
    [SEMANTIC_HTML_TEMPLATE, NON_SEMANTIC_HTML_TEMPLATE],
    ids=["marked", "unmarked"],
)
def test_extracts_deeply_nested_articles(layout, depth):
    body_start = layout.index(">", layout.index("<body")) + 1
    documents, articles = zip(
        *generate_site_pages(
            layout[:body_start] + "<div>" * depth + layout[body_start:], 10
        )
    )
    assert extract_all(documents) == list(articles)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#x263A;\n\t c<p><b>d<br>e<p>f<i>g</i>",
            "a &amp; b ☺ c d e fg",
        ),
        (
            "<div class=header>x</div><div class=post-header><h1>a</h1></div><p>b<p>c",
            "a b c",
        ),
        ("no markup, and 1 < 2 > 0", "no markup, and 1 < 2 > 0"),
        ("<P title='a>b'>x</P><!-- <p>y</p> --><p hidden>z</p><script>open", "x"),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article>f",
            "a b c d e",
        ),
        (
            "<article><p>see <a href=x>this</a></p><p><a href=y>link</a></p></article>",
            "see this link",
        ),
        (
            "<pre>x <span class='comment'># why</span></pre><p>y<span class='ad'>buy</span>",
            "x # why y",
        ),
    ],
)
def test_parsing_matches_browser_behavior(html, text):
    assert extract_all([html]) == [text]


HTML_FRAGMENTS = '<div> </div> <p> </p> <h1> <nav> <a> <td> <li> <article> <svg/> <!-- <script> < " = x &#0;'


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map("".join), min_size=1)
)
def test_normalizes_whitespace_for_arbitrary_markup(documents):
    assert all(text == " ".join(text.split()) for text in extract_all(documents))


def test_skewed_hosts_and_edge_case_rows(spark):
    cases = [
        ("https://big.example/a", *page)
        for page in generate_site_pages(NON_SEMANTIC_HTML_TEMPLATE, 700)
    ]
    cases += [
        (f"http://Small{n % 5}.example:80", *page)
        for n, page in enumerate(generate_site_pages(NON_SEMANTIC_HTML_TEMPLATE, 15, 2))
    ]
    long_text = generate_text(random.Random(3), 300_000)
    cases += [
        (None, None, ""),
        ("", "", ""),
        ("http://long.example", f"<p>{long_text}", long_text),
    ]
    cases += [
        ("http://deep.example", "<div>" * 20_000 + "deep &#" + "9" * 5_000, "deep �")
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)]
    rows += [rows[0], (None, *cases[1])]
    result_df = extract_main_text(
        with_conflicting_columns(
            create_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA)
        )
    )
    assert_rows_equal(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_empty_table(spark):
    assert_rows_equal(extract_main_text(create_dataframe(spark, [], PAGES_SCHEMA)), [])
