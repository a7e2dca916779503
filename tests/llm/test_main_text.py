"""Test HTML block parsing and main text extraction on unseen page layouts.

All pages, notices and reader comments in this module are synthetic.
"""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from meteo_spark.llm.bilstm import SequencePass, initial_weights
from meteo_spark.llm.html_blocks import CUE_BITS, parse_blocks
from meteo_spark.llm.main_text import (
    extract,
    fit_labeller,
    run_main_text,
    with_main_text,
)
from meteo_spark.llm.tables import read_table
from tests.llm import layouts
from tests.llm.corpus import generate_text, table
from tests.llm.gradients import assert_gradients_match, random_weights_like

ONE, TWO, THREE, OTHER = (generate_text(seed, 45) + "." for seed in range(4))
LINKS = "<a href='/'>Home</a> | <a href='/news'>News</a> | <a href='/about'>About</a>"
BODY = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = "\n".join(["A title", ONE, TWO, THREE])
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> </html> <html> <button> <a> </a> <br> <b> x & < <!-- <hr>".split()
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}<aside><p>{OTHER}</p></aside>
        </article><section id="comments"><h2>Comments</h2><article><p>{OTHER}</p></article></section></main>
        <form><label>Your email</label><input><button>Send</button></form><footer>{OTHER}</footer>""",
    "class names": f"""<div class="cookieBanner"><p>{OTHER}</p></div><div id="top-menu">{LINKS}</div>
        <div class="wrap"><div class="post-body">{BODY}</div><div class="sidebar"><h3>More</h3><p>{OTHER}</p></div>
        <div class="comment"><p>{OTHER}</p></div></div><div class="site-footer">{OTHER}</div>""",
    "no names": f"""<body><div class="c1">{LINKS}</div><div class="c2">{BODY}</div><div class="c3"><h3>Opinions</h3>
        <div><b>reader one</b><p>{OTHER}</p></div><div><b>reader two</b><p>{OTHER}</p></div></div>
        <div class="c4">© Example. All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><ul><li><a href='/'>More news</a></ul></table><div>{LINKS}</div>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_labeller(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c\n &amp; &#233;&lt;p&gt;<br>d<p><i>e<li>f<li>g",
            ["a bc & é<p> d", "e", "f", "g"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p hidden>h</p>seen",
            ["seen"],
        ),
        (
            "one<br> <br>two<div style='display: none'><p>no</div><p>cut <a href='x",
            ["one", "two", "cut"],
        ),
        (
            "<![if x]><![bogus]>R&D &#" + "9" * 5000 + "; a &amp",
            ["R&D \N{REPLACEMENT CHARACTER} a &"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "breaks", "references", "deep"],
)
def test_parse_blocks_extracts_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


@pytest.mark.parametrize(
    ("name", "cues"),
    [
        ("commentlist", ["comments"]),
        ("topnav", ["menu"]),
        ("mainmenu", ["main", "menu"]),
        ("sidebar", ["sidebar"]),
    ]
    + [(name, []) for name in ("commentary", "research", "history", "navy", "leftbox")],
)
def test_detects_cues_in_compound_class_names(name, cues):
    (block,) = parse_blocks(f"<div class='{name}'>text</div>")
    assert [cue for cue, bit in CUE_BITS.items() if block.cue & bit] == cues


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(labeller, fragments):
    assert all(block.text for block in parse_blocks("".join(fragments)))
    assert len(extract(labeller, ["".join(fragments), ""])) == 2


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1])
    features = rng.normal(size=(10, 5))
    labels = rng.random(10) < 0.5
    weights = random_weights_like(initial_weights(5, 4, 0))

    def loss(trial_weights):
        return np.logaddexp(
            0,
            SequencePass(trial_weights, [features], lengths).logits
            * np.where(labels, -1, 1),
        ).sum()

    assert_gradients_match(
        weights,
        SequencePass(weights, [features], lengths).gradients(features, labels),
        loss,
    )


def test_block_context_is_bidirectional_and_isolated_per_page():
    weights = random_weights_like(initial_weights(2, 4, 0))
    lengths = np.array([2, 5, 3])
    features = np.ones((10, 2))
    base_logits = SequencePass(weights, [features], lengths).logits
    features[4] = -1
    assert np.flatnonzero(
        SequencePass(weights, [features], lengths).logits != base_logits
    ).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract(labeller, [LAYOUTS[layout]]) == [ARTICLE]


@pytest.mark.parametrize(
    "pages", [layouts.PAGES, layouts.HELD_OUT_PAGES], ids=["known styles", "held out"]
)
def test_block_recall_and_precision_on_cms_layouts(labeller, pages):
    expected = set(layouts.ARTICLE.split("\n"))
    extracted = [text.splitlines() for text in extract(labeller, list(pages.values()))]
    n_correct = sum(len(expected.intersection(lines)) for lines in extracted)
    assert n_correct >= 0.9 * len(expected) * len(pages) and n_correct >= 0.85 * sum(
        map(len, extracted)
    )


@pytest.mark.parametrize("style", ["nested replies", "flat"])
def test_excludes_comment_lists_and_address_lines(labeller, style):
    assert extract(labeller, [layouts.PAGES[style]]) == [layouts.ARTICLE]


def test_extracts_article_from_held_out_pages(spark, large_dir, labeller):
    for row in with_main_text(
        read_table(spark, large_dir, "pages"), labeller
    ).collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        article = "\n".join(filter(None, lines))
        assert (row.text, row.n_chars) == (article, len(article))


def test_handles_null_long_and_duplicate_pages(spark, labeller):
    long_page = (
        f"<nav>{LINKS}</nav><article><h1>A title</h1>"
        + f"<p>{ONE} 😀</p>" * 9000
        + "</article><footer>End"
    )
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<script>only()</script>"),
        (3, None, long_page),
    ]
    pages = table(
        spark, "pages", rows + [(4, "u", LAYOUTS["semantic"])] * 2
    ).withColumn("text", lit(0))
    expected = ["", "", "", "A title" + f"\n{ONE} 😀" * 9000, ARTICLE, ARTICLE]
    result = with_main_text(pages, labeller).orderBy("page_id").collect()
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in expected
    ]


def test_empty_table(spark, no_corpus_dir):
    result = run_main_text(spark, no_corpus_dir)
    assert (
        result.columns == ["page_id", "url", "text", "n_chars"]
        and result.collect() == []
    )
