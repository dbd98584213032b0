"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpus import random_text, with_conflicting_columns
from tickerloom.llm.html_extraction import (
    TokenWeights,
    max_sum_slice,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tickerloom.llm.html_tokens import Page
from tickerloom.llm.queries import page_main_texts, read_corpus_table

FIRST = random_text(0, 70)
SECOND = random_text(1, 50)
CHATTER = random_text(2, 300)
BLURB = random_text(3, 12)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>topic {n}</a>" for n in range(6)) + "</ul>"
)
ARTICLE_START_HTML = (
    f"<h1>Fish &amp; chips</h1>\n<p>{FIRST}<p>See <a href=x>this</a>,  <b>bo</b>ld.</p>"
)
ARTICLE_END_HTML = f"<ul><li>one<li>two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = (
    f"Fish & chips\n\n{FIRST}\n\nSee this, bold.\n\none\n\ntwo\n\n{SECOND}\n\nEnd."
)

PAGE_LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_START_HTML}<aside>{BLURB}</aside>"
    f"<form><p>{BLURB}</p><input></form>{ARTICLE_END_HTML}</article><div><p>{CHATTER}</p></div></main>",
    f"<body class='has-sidebar'><div id=topNav>{NAV_LINKS_HTML}</div><div class='cookie-bar'>{CHATTER}</div>"
    f"<div class='post tag-ads'>{ARTICLE_START_HTML}<div class='x ad'>{BLURB}</div>{ARTICLE_END_HTML}</div>"
    f"<div id='comments'><article><p>{CHATTER}</p></article></div><div role=contentinfo>{BLURB}",
    f"<div>{BLURB}</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><div>{BLURB}</div>{NAV_LINKS_HTML}",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_START_HTML}{ARTICLE_END_HTML}<td>{NAV_LINKS_HTML}</table><div>{BLURB}</div>",
    f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><footer>{BLURB}</footer></form>",
    f"<p>{CHATTER}</p><main>{NAV_LINKS_HTML}{ARTICLE_START_HTML}{ARTICLE_END_HTML}{NAV_LINKS_HTML}</main>",
    f"<article>{BLURB}</article><article>{ARTICLE_START_HTML}{NAV_LINKS_HTML}{ARTICLE_END_HTML}</article><article>{CHATTER}",
]
EXPECTED_TEXT_BY_FRAGMENT = {
    None: "",
    "": "",
    "just  words": "just words",
    "<nav>menu only</nav><!-- <p>hidden</p> --><script>if (a<b) w('</p>x')</script>": "",
    "<P title='a > b'>1 < 2 &lt;b&gt; &#x1F600;&eacute;&nbsp;&amp;amp;</P>": "1 < 2 <b> 😀é &amp;",
    "<p>one<br>line<br/> <br>next block<style>p {}": "one line\n\nnext block",
    "<article><p>cut off<p hidden>unseen</p></div></b><p>in a<a href='": "cut off\n\nin a",
    "<article><header><h1>Title</h1></header>body<footer>by</footer></article>": "Title\n\nbody",
    f"<p>&#{'9' * 5000};</p>": "�",
    "<div>" * 20_000 + "<p>word</p>" * 20_000: "\n\n".join(["word"] * 20_000),
}


@pytest.fixture(scope="module")
def weights(spark, tiny_dir):
    return fit_token_weights(
        label_by_markup(read_corpus_table(spark, tiny_dir, "pages"))
    )


def extract_texts(spark, pages, weights):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", enumerate(pages))
    )
    extracted = extract_main_text(pages_df, weights).orderBy("page_id").collect()
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [row.text for row in extracted]


@given(st.lists(st.integers(-9, 9)))
def test_max_sum_slice_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[max_sum_slice(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>", "".join(PAGE_LAYOUTS)))
        | st.text("<>/ a='")
    )
)
def test_tokenizes_arbitrary_malformed_html(fragments):
    page = Page("".join(fragments))
    assert len(page.tokens()) <= len(page.bare_tokens())


@pytest.mark.parametrize("trained", [True, False])
def test_extracts_article_from_unseen_layouts(spark, weights, trained):
    extracted = extract_texts(
        spark, PAGE_LAYOUTS * 2, weights if trained else TokenWeights()
    )
    assert extracted == [ARTICLE_TEXT] * 2 * len(PAGE_LAYOUTS)


def test_extracts_full_text_spanning_multiple_article_elements(spark, weights):
    paragraphs = [random_text(seed, 60) for seed in range(10, 22)]
    articles = "".join(
        f"<article><p>{paragraph}</p></article>" for paragraph in paragraphs
    )
    titled_articles = articles.replace("<article>", "<article><h1>Title</h1>", 1)
    pages = [
        f"{NAV_LINKS_HTML}{articles}{NAV_LINKS_HTML}",
        f"<main>{articles}</main>",
        f"{NAV_LINKS_HTML}{titled_articles}{NAV_LINKS_HTML}",
    ]
    expected = "\n\n".join(paragraphs)
    assert extract_texts(spark, pages, weights) == [
        expected,
        expected,
        f"Title\n\n{expected}",
    ]


def test_teaser_is_not_extracted_or_labelled_as_main_text(spark, weights):
    teaser_html = f"<p>{random_text(4, 20)}</p></article>{NAV_LINKS_HTML}"
    article_html = ARTICLE_START_HTML + ARTICLE_END_HTML
    pages = [
        f"<article>{teaser_html}<main>{article_html}</main>",
        f"<article><h1>Teaser</h1>{teaser_html}<main>{article_html}</main>",
        f"<main><div><article>{teaser_html}</div><div>{article_html}</div></main>",
    ]
    assert extract_texts(spark, pages, weights) == [ARTICLE_TEXT] * 3
    labelled = label_by_markup(create_df(spark, "html string", zip(pages)))
    assert labelled.filter("main_text IS NOT NULL").isEmpty()


def test_handles_edge_case_and_malformed_pages(spark, weights):
    assert extract_texts(spark, EXPECTED_TEXT_BY_FRAGMENT, weights) == list(
        EXPECTED_TEXT_BY_FRAGMENT.values()
    )


def test_only_text_tokens_have_positive_weights(weights):
    assert weights.counts
    assert all((weights.of(kind) > 0) == (kind[2] == "text") for kind in weights.counts)


def test_training_corrects_layout_misclassified_by_prior(spark):
    def make_labelled_page(seed):
        lines = [random_text(seed + n, 6) for n in range(8)]
        return NAV_LINKS_HTML + "".join(
            f"<div>{line}</div>" for line in lines
        ), "\n\n".join(lines)

    labelled = create_df(
        spark,
        "html string, main_text string",
        [*map(make_labelled_page, range(40)), (None, None)],
    )
    page_html, expected = make_labelled_page(100)
    assert extract_texts(spark, [page_html], TokenWeights()) != [expected]
    assert extract_texts(spark, [page_html], fit_token_weights(labelled)) == [expected]


def test_job_extracts_full_text_of_every_article(spark, small_dir):
    expected = {}
    for page in read_corpus_table(spark, small_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row[0]: row[1:] for row in page_main_texts(spark, small_dir).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    pages = create_df(spark, "html string", [])
    assert (
        extract_main_text(pages, fit_token_weights(label_by_markup(pages))).collect()
        == []
    )
