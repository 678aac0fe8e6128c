import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmart.llm import queries
from hourmart.llm.main_text import (
    find_cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_article_text,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import generate_text, read_sample_rows

FIRST = generate_text(1, 90)
SECOND = generate_text(2, 70)
OTHER = generate_text(3, 120)
MENU = "".join(
    f'<div><a href="/{word}">{word}</a></div>' for word in generate_text(4, 8).split()
)

MARKUP = "<p> </p> <div> </div> <article> <header> <h1> <li> <td> <a> <br> <script> <![ <!-- < &# x"


def article_of(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
    )
    block_words = (
        html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
    )
    return "\n".join(" ".join(words) for words in block_words if words)


def test_extracts_articles_from_sample_pages(spark, sample_source):
    pages = read_sample_rows(sample_source, "pages", "page_id", "url", "html")
    expected = [(*row, article_of(page), len(article_of(page))) for *row, page in pages]
    assert_same_rows(queries.page_texts(spark, sample_source), expected)


def test_tag_ratios_locate_article_without_semantic_markup():
    page = f"""<body><div>{MENU}</div><div><span>Sign</span> <b>up</b> today</div>{MENU}
        <h1>Title</h1><div><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p></div>
        <div>{MENU}<div><i>All</i> rights reserved</div></div></body>"""
    assert extract_article_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."


def test_removes_boilerplate_regardless_of_length():
    page = f"""<title>Site</title><body class="sidebar"><header><h1>Site</h1></header>
        <div id="cookieNotice"><p>{OTHER}</div><div class="has-sidebar"><article>
        <header><h1>Title</h1><span>By someone</span></header><p>{FIRST}
        <script>let end = "</article>";</script><div class="ad-slot">{OTHER}</div>
        <ul><li>one<li>two</ul><p><a href="/next">Next page</a><p hidden>{OTHER}</p>
        <section class="comments"><article><p>{OTHER}</article></section></article></div>
        <aside>{OTHER}</aside><form>{OTHER}</form><footer>{OTHER}</footer>"""
    assert extract_article_text(page) == f"Title\n{FIRST}\none\ntwo"


def test_preserves_main_content_inside_boilerplate_wrapper():
    assert (
        extract_article_text(
            f"<form><header>{OTHER}<main><p>{FIRST}</main>{OTHER}</form>"
        )
        == FIRST
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a\n\t&amp;amp; <b>b</b>c&#x1F600;<br>d<br> <br>&lt;e&gt;</p><p> </p>"
    assert extract_article_text(page) == "a &amp; bc😀 d\n<e>"


@pytest.mark.parametrize(
    "unfinished", ['<a href="x', "<a ", "<a x='>' ", "<!-- >", "</a", "<?"]
)
def test_drops_unterminated_markup_in_single_pass(unfinished):
    # These malformed pages are synthetic. Rescanning them at every tag would take hours.
    assert extract_article_text(f"<p>{FIRST}{unfinished * 200_000}") == FIRST


def test_preserves_trailing_text_that_resembles_markup():
    assert [
        extract_article_text(f"<p>a {suffix}") for suffix in ("<", "<3", "&amp")
    ] == ["a <", "a <3", "a &"]


def test_comment_termination_matches_browser_parsing():
    assert (
        extract_article_text("<p>a<!-->b<!--->c<!-- x --!>d<!-- -- > x -->e") == "abcde"
    )


def test_decodes_very_long_character_references():
    page = (
        f"<p title='&#{'9' * 5000};'>&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000};"
    )
    assert extract_article_text(page) == "A \ufffd \ufffd"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 5) == pytest.approx([2, 2, 2])
    smoothed = gaussian_smooth(np.array([0, 0, 0, 9, 9, 0, 9, 9, 0, 0, 0.0]), 1)
    assert np.flatnonzero(smoothed >= find_cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


@given(st.lists(st.sampled_from(MARKUP.split()), max_size=30).map("".join))
@settings(deadline=None, database=None, max_examples=500)
def test_malformed_markup_yields_trimmed_lines(page):
    assert all(
        line and line == line.strip()
        for line in extract_article_text(page).splitlines()
    )


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "no tags": "no tags",
        "<div>" * 50_000 + "deep": "deep",
        f"<p>{FIRST}</p>" * 10_000: "\n".join([FIRST] * 10_000),
    }
    pages = spark.createDataFrame(
        [(page, 1) for page in expected_by_page] * 2, "html string, text int"
    )
    assert_same_rows(extract_main_text(pages), [*expected_by_page.items()] * 2)
