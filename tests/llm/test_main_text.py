"""Tests for main text extraction on synthetic pages with layouts the classifier has not seen."""

import re
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmix.llm import queries
from fleetmix.llm.decision_tree import fit_decision_tree
from fleetmix.llm.main_text import (
    default_block_classifier,
    extract_main_text,
    fit_block_classifier,
    extract_batch_texts,
)
from fleetmix.llm.tables import PAGES
from tests.llm.support import make_df, with_conflicting_columns
from tests.support.compare import assert_same_rows

LONG_PARAGRAPH = (
    "The harbour was rebuilt after the storm, and the ferries now leave on the hour "
    * 3
    + "again."
)
BOILERPLATE_TEXT = (
    "We and our partners store a few things on your device to make this site work for you "
    * 4
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>World news</a><li><a href=/s>Sport</a></ul>"
ARTICLE_HTML = f"<h1>Harbour opens</h1><p>{LONG_PARAGRAPH}<h2>Fares</h2><p>Free.<p>See <a href=t>times</a>. {LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Harbour opens\n{LONG_PARAGRAPH}\nFares\nFree.\nSee times. {LONG_PARAGRAPH}"
)

LAYOUTS = [
    f"<header><h1>Daily</h1>{MENU_HTML}</header><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
    f"<div class='cookieBanner'>{BOILERPLATE_TEXT}</div><main>{ARTICLE_HTML}<form>{BOILERPLATE_TEXT}</form></main><p>{BOILERPLATE_TEXT}",
    f"<article>{ARTICLE_HTML}<section id=comments><article><p>{BOILERPLATE_TEXT * 9}</article></section></article>",
    f"<div class='page has-sidebar'><div id=post>{ARTICLE_HTML}</div><div id=sidebar>{BOILERPLATE_TEXT}</div></div>",
    f"<body class=with-nav><form><nav>{MENU_HTML}</nav><div role=main>{ARTICLE_HTML}</div></form>",
    f"<aside><article><h2>More</h2>{BOILERPLATE_TEXT}</article></aside><div class=story>{ARTICLE_HTML}</div>",
    f"<article>{ARTICLE_HTML}<div class=ad-slot>{BOILERPLATE_TEXT}</div><div hidden>{BOILERPLATE_TEXT}</div>{MENU_HTML}</article>",
    f"<center>{MENU_HTML}</center>{ARTICLE_HTML}<hr>{MENU_HTML}",
]
MARKUP_CASES = {
    "<p>a<b>b</b> \n c&nbsp;&amp;&#x41;&lt;p&gt;": "ab c &A<p>",
    "<P CLASS='x > y'>one<br>line<br> <br>two</P>": "one line\ntwo",
    "<p><b>open<br><p>next</i></span>": "open\nnext",
    "<script>'</p>x'</script><style>p{}</style><!-- <p>x -->1 < 2": "1 < 2",
    "one<svg><text>x</text></svg>!": "one!",
    "<header><h1>Title</h1></header><ul><li>one<li>two</ul><button>x</button>": "Title\none\ntwo",
    f"<p>&#{'9' * 5000};&#{'0' * 5000}65;": "�A",
}


@pytest.fixture(scope="module")
def extract():
    classifier = default_block_classifier()
    return lambda html: extract_batch_texts(pa.array([html], pa.string()), classifier)[
        0
    ]


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_without_boilerplate(extract, html):
    assert extract(html) == ARTICLE_TEXT


@pytest.mark.parametrize("html", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_handles_markup_entities_and_whitespace(extract, html):
    assert extract(f"<title>t</title><article>{html}</article>") == MARKUP_CASES[html]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" a&#;!-", "<p>", "</p>", "<nav", "<script>", "<a href"]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(extract, fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows_and_very_long_pages(spark):
    deeply_nested_html = f"<article>{'<div>' * 20_000}{f'<p>{LONG_PARAGRAPH}' * 5000}"
    expected_by_html = {
        None: "",
        "": "",
        "<nav>x": "",
        deeply_nested_html: "\n".join([LONG_PARAGRAPH] * 5000),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, "html string, text string", [*expected_by_html.items()] * 2)
    )
    result = extract_main_text(pages_df)
    assert sorted(result.columns) == sorted(pages_df.columns)
    assert_same_rows(result.select("html", "text"), [*expected_by_html.items()] * 2)


def test_classifier_can_be_trained_on_custom_labels(spark):
    labelled = [
        (f"<nav>menu {n}</nav><article>story {n}</article>", f"menu {n}")
        for n in range(9)
    ]
    pages_df = make_df(spark, "html string, main_text string", labelled)
    result = extract_main_text(pages_df, fit_block_classifier(pages_df, max_pages=5))
    assert_same_rows(result.select("html", "text"), labelled)


def test_decision_tree_learns_xor_of_two_features():
    features = np.random.default_rng(11).integers(0, 10, (900, 3)).astype(float)
    labels = (features[:, 0] > 3) != (features[:, 2] > 7)
    tree = fit_decision_tree(features[:600], labels[:600], depth=4, min_leaf=2)
    assert (tree.predict(features[600:]) == labels[600:]).all()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(html):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = pd.read_parquet(PAGES.path(sample_dir)).itertuples(index=False)
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
