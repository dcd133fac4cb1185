import re
import time
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from optionbook.llm import queries
from optionbook.llm.html_blocks import extract_text_blocks
from optionbook.llm.labelled_pages import create_labelled_pages
from optionbook.llm.main_text import (
    SHALLOW_FEATURES,
    Split,
    extract_main_text,
    fit_block_tree,
)
from tests.llm.corpus import sort_rows, prose, collect_sorted_tuples
from tests.support import by, sample_data_dir, read_parquet_rows

# All pages here, including their ads and user comments, are synthetic test data.
TITLE = prose(5, "title")
FIRST = prose(70, 1)
SECOND = prose(45, 2)
LAST = prose(35, 3)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><p>{SECOND}</p><p>{LAST}</p>"
ARTICLE_TEXT = f"{TITLE} {FIRST} Short. More {SECOND} {LAST}"
MENU_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))
COMMENT_TEXT = prose(40, "remark")

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<aside>{COMMENT_TEXT}</aside>
        <footer>Filed under news</footer></article><section id=comments><article><p>{COMMENT_TEXT}</article></section></main>
        <form><label>Your address</label><button>Send</button></form><footer>{COMMENT_TEXT}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieBanner">{COMMENT_TEXT}</div><ul id=top-menu>{MENU_HTML}</ul>
        <div class="layout with-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad-slot">Buy now</div></div>
        <div class=sidebar><p>{COMMENT_TEXT}</div></div><div class=comment><div class=content>{COMMENT_TEXT}</div></div>""",
    "meaningless classes": f"""<div class=x1><ul>{MENU_HTML}</ul></div><div class=x2>We use cookies on this site.</div>
        <div class=x3>{ARTICLE_HTML}</div><div class=x4><div><a href=/u>Reader</a><p>{COMMENT_TEXT}</p></div></div>
        <div class=x5>Copyright 2026 Site</div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Copyright 2026 <a href=/>Site</a></table>",
    "flat": f"<ul>{MENU_HTML}</ul>{ARTICLE_HTML}<ul>{MENU_HTML}</ul><p>Copyright 2026 Site",
    "all in a form": f"<form><ul class=menu>{MENU_HTML}</ul><div>{ARTICLE_HTML}</div><div id=footer>{COMMENT_TEXT}</div></form>",
    "unclosed advert": f"<nav>{MENU_HTML}</nav><div class=ad>Buy now<article>{ARTICLE_HTML}</article><footer>Site",
    "title in a header": f"<nav>{MENU_HTML}</nav><article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article>",
    "hidden parts": f"<article>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}<div style='display: none'>{COMMENT_TEXT}</div></article>",
    "no furniture": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(create_labelled_pages(spark))


def get_split_features(node):
    return (
        {node.feature}
        | get_split_features(node.at_most)
        | get_split_features(node.above)
        if isinstance(node, Split)
        else set()
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b>c<br>d</p><div>e<p>f", ["abc d", "e", "f"]),
        ("<P title='>'> a \n\t b&nbsp;\u2003c </P>", ["a b c"]),
        ("&amp;lt; &#x41;&#66; &eacute &nosuch; 1 < 2", ["&lt; AB é &nosuch; 1 < 2"]),
        (
            "<title>t</title>a<script>'</p><p>'</SCRIPT >b<style>p{}</style><!-- <p>c -->d",
            ["abd"],
        ),
        (
            "<!DOCTYPE html><?xml x?><![if x]>a</div></div><p>b<!-- never closed <p>c",
            ["a", "b"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a &#" + "9" * 5_000 + "; &#0000000065;", ["a \ufffd A"]),
    ],
    ids=range(7),
)
def test_parses_html_like_a_browser(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>Rain<span class='inline-ad'> Buy <span>an</span> <b>umbrella</b><br></span>.</p>",
            ["Rain."],
        ),
        (
            "<p>a <i hidden>b</i><span style='display:none'>c</span><img class=ad> d",
            ["a d"],
        ),
        ("<p>a <span class=sponsored>never closed<p>b", ["a", "b"]),
        (
            "<code>x <span class=comment># why</span></code> <a id=ad-hoc href=/ads>ad hoc</a>",
            ["x # why ad hoc"],
        ),
    ],
    ids=["nested", "hidden", "unclosed", "no advert"],
)
def test_removes_inline_ads_and_hidden_text_without_splitting_paragraph(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_link_density_is_fraction_of_words_in_links():
    html = "<p>one <a href=x>two three</a> four</p><a href=y><div>five</div><div>six</div></a><p>a <a href=z>b<p>c"
    assert [
        (block.words, block.link_density) for block in extract_text_blocks(html)
    ] == [(4, 0.5), (1, 1), (1, 1), (2, 0.5), (1, 0)]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <a <nav> <article> </article> </p> <!-- --> href= \" ' x &# <h1>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(block.words for block in extract_text_blocks("".join(fragments)))


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "</i></div>", "<a b='", "<!--", "<", '<p ="', "&#1", "<div></li>"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 100_000)
    assert time.process_time() - start_time < 20


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    pages_df = spark.createDataFrame(
        list(LAYOUTS.items()), "layout string, html string"
    )
    assert by("layout", "text", extract_main_text(pages_df, tree)) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def held_out_accuracy(spark, tree):
    """Return the minimum of word-level precision and recall for each page style."""
    pages_df = create_labelled_pages(spark, per_style=30, seed=1).withColumnRenamed(
        "text", "truth"
    )
    true_positives = Counter()
    extracted_counts = Counter()
    expected_counts = Counter()
    for page in extract_main_text(pages_df, tree).collect():
        true_positives[page.style] += page.text.count("main")
        extracted_counts[page.style] += len(page.text.split())
        expected_counts[page.style] += len(page.truth.split())
    return {
        style: true_positives[style]
        / max(extracted_counts[style], expected_counts[style])
        for style in true_positives
    }


def test_held_out_accuracy_is_high_for_every_style(spark, tree):
    assert min(held_out_accuracy(spark, tree).values()) > 0.95
    assert {
        "words",
        "link_density",
        "previous_words",
        "next_words",
    } <= get_split_features(tree)


def test_shallow_features_classify_most_words_correctly(spark):
    shallow_feature_tree = fit_block_tree(
        create_labelled_pages(spark), SHALLOW_FEATURES
    )
    accuracy = held_out_accuracy(spark, shallow_feature_tree)
    assert accuracy["flat"] > 0.95 and accuracy["nested"] > 0.8


def test_training_labels_determine_extracted_text(spark):
    html = "<p><a href=x>a link</a></p><p>some plain words</p>"
    labelled_df = spark.createDataFrame(
        [(html, "a\nlink")] * 8 + [(None, "x")], "html string, text string"
    )
    assert collect_sorted_tuples(
        extract_main_text(labelled_df, fit_block_tree(labelled_df)).distinct(), "text"
    ) == [("",), ("a link",)]
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(labelled_df.filter("html IS NULL"))


def test_handles_edge_cases_and_long_pages_and_preserves_other_columns(spark, tree):
    long_html = f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST}' * 10_000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        ("plain", "plain"),
        (long_html, " ".join([FIRST] * 10_000)),
    ]
    cases += [(ARTICLE_HTML, ARTICLE_TEXT)] * 2
    pages_df = spark.createDataFrame(
        [(None, html) for html, _ in cases], "page_id long, html string"
    )
    pages_df = pages_df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in ("row", "blocks", "main", "text", "a.b")),
    )
    actual = collect_sorted_tuples(
        extract_main_text(pages_df, tree),
        "page_id",
        "text",
        "row",
        "blocks",
        "main",
        "`a.b`",
    )
    assert actual == sort_rows((None, text, *["mine"] * 4) for _, text in cases)
    assert extract_main_text(pages_df.limit(0), tree).collect() == []


def test_job_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(html):
        return " ".join(
            unescape(
                re.sub(
                    "<.*?>", " ", re.search("<article>(.*)</article>", html, re.S)[1]
                )
            ).split()
        )

    data_dir = sample_data_dir("sf0.01")
    expected = {
        page["page_id"]: (page["url"], extract_article_text(page["html"]))
        for page in read_parquet_rows(f"{data_dir}/pages.parquet")
    }
    actual = by(
        "page_id", ["url", "text", "n_chars"], queries.page_main_texts(spark, data_dir)
    )
    assert actual == {
        page_id: (url, text, len(text)) for page_id, (url, text) in expected.items()
    }
