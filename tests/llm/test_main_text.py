"""Test main-text extraction on synthetic pages that are not in the decision tree's training set."""

import html
import re

import pytest

from tallyhouse.llm import page_main_text
from tallyhouse.llm.html_blocks import extract_blocks
from tallyhouse.llm.labelled_pages import generate_labelled_pages
from tallyhouse.llm.main_text import extract_main_text, fit_block_tree
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import connect_duckdb

FIRST_PARAGRAPH = "The ferry left the harbour at dawn and made for the islands while the town was still asleep behind it."
SECOND = "By noon the wind had turned, and the crew spent the afternoon mending nets in the lee of the old lighthouse."
ARTICLE_HTML = f"<h1>Ferry days</h1><p>{FIRST_PARAGRAPH}</p><p>It rained.</p><h2>Later</h2><p>{SECOND}</p>"
EXPECTED_MAIN_TEXT = f"Ferry days {FIRST_PARAGRAPH} It rained. Later {SECOND}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
COMMENT_TEXT = "I took that boat every summer as a child and it was never once on time, whatever they tell you now."

PAGE_LAYOUTS = [
    f"<header><h1>The Gazette</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article><p>{COMMENT_TEXT}</article></section></main><aside><p>{COMMENT_TEXT}</aside>',
    f'<div class="cookieBanner"><p>{COMMENT_TEXT}</div><div class="page has-sidebar"><div class="entry-content">{ARTICLE_HTML}'
    f'</div><div id="sidebar">{NAV_LINKS_HTML}</div></div><div class="site-footer">All rights reserved by the owners.</div>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>All rights reserved.</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><form><p>{COMMENT_TEXT}<input><button>Send</button></form>",
    f'<article>{ARTICLE_HTML}<div class="ad-slot"><p>{COMMENT_TEXT}</div><footer>Filed under boats</footer></article>',
    f'<form id="page"><nav>{NAV_LINKS_HTML}</nav><div role="main">{ARTICLE_HTML}</div><div role="contentinfo">{COMMENT_TEXT}</div></form>',
    f"<div><p>{COMMENT_TEXT}</div><article>{ARTICLE_HTML}</article><div><h3>Readers</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def collect_main_texts(spark, tree, pages):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(page,) for page in pages], "html string")
    )
    results = extract_main_text(pages_df, tree).collect()
    assert_conflicting_columns_preserved(results)
    return [row.text for row in results]


def test_extracts_same_article_from_different_layouts(spark, tree):
    assert collect_main_texts(spark, tree, PAGE_LAYOUTS) == [EXPECTED_MAIN_TEXT] * len(
        PAGE_LAYOUTS
    )


def test_extracts_article_despite_misleading_attributes_and_tags(spark, tree):
    untitled = ARTICLE_HTML.replace("h1>", "h2>")
    teaser = "<h3>Next week</h3><p>We take the night train over the pass.</p>"
    sections = f'<section id="related-work"><h2>Others</h2><p>{FIRST_PARAGRAPH}</section><section id="discussion"><p>{SECOND}'
    pages = {
        f'<body class="no-sidebar"><nav>{NAV_LINKS_HTML}</nav><article>{untitled}</article>': EXPECTED_MAIN_TEXT,
        f'<body class="with-ads fixed-nav"><div>{NAV_LINKS_HTML}</div><div>{untitled}</div>': EXPECTED_MAIN_TEXT,
        f'<nav>{NAV_LINKS_HTML}</nav><article class="post category-legal">{untitled}</article><footer>Printed here': EXPECTED_MAIN_TEXT,
        f"<article>{ARTICLE_HTML}{sections}</article>": f"{EXPECTED_MAIN_TEXT} Others {FIRST_PARAGRAPH} {SECOND}",
        f"<header><h1>The Gazette</h1><p>{COMMENT_TEXT}</p></header><div>{untitled}</div>": EXPECTED_MAIN_TEXT,
        f'<nav>{NAV_LINKS_HTML}</nav><div class="content">{ARTICLE_HTML}</div><article>{teaser}</article>': EXPECTED_MAIN_TEXT,
    }
    assert collect_main_texts(spark, tree, [*pages, *pages]) == [*pages.values()] * 2


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no text to learn from"):
        fit_block_tree(generate_labelled_pages(spark, range(1)).limit(0))


def test_handles_empty_malformed_and_very_long_pages(spark, tree):
    pages = {
        None: "",
        "": "",
        NAV_LINKS_HTML: "",
        "<script>never closed <p>": "",
        f"</div></p><article><![if x]>{ARTICLE_HTML}<!-- never closed": EXPECTED_MAIN_TEXT,
        f"{'<div>' * 5000}{ARTICLE_HTML}": EXPECTED_MAIN_TEXT,
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 5000}": " ".join(
            [FIRST_PARAGRAPH] * 5000
        ),
    }
    assert collect_main_texts(spark, tree, pages) == list(pages.values())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t b<br>c <b>d</b>e</p>f", ["a b c de", "f"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2",
            ["<b> &amp; é😀 © 1 < 2"],
        ),
        (
            '<p title="a>b">a<script>var t="</p>"</script><style>p{}</style><!-- <p>x -->b',
            ["ab"],
        ),
        (
            '<title>t</title><p>a<span hidden>x<span>y</span>z</span><i style="display: none">x</i>b',
            ["ab"],
        ),
        ("<p>a<svg><title>x</title></svg><button>x</button>b<hr>c", ["ab c"]),
    ],
)
def test_extract_blocks_returns_visible_text(page, blocks):
    assert [text for text, *_ in extract_blocks(page)] == blocks


def test_held_out_layouts(spark, tree):
    pages = extract_main_text(
        generate_labelled_pages(spark, range(1000, 1040)), tree
    ).collect()
    expected_count = sum(
        block.count("story") for page in pages for block in page.main_blocks
    )
    assert sum(page.text.count("story") for page in pages) > 0.98 * expected_count
    assert sum(page.text.count("aside") for page in pages) < 0.02 * expected_count


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    articles = {
        page_id: " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        for page_id, page in connect_duckdb(sample_dir)
        .sql("SELECT page_id, html FROM pages")
        .fetchall()
    }
    results = page_main_text(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in results} == articles
    assert all(row.n_chars == len(row.text) for row in results)
