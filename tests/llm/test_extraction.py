"""Tests for main-text extraction from HTML. All pages are synthetic."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratefold.llm.corpus import Corpus
from ratefold.llm.extraction import (
    CAPACITY_SCALE,
    PRIOR_WEIGHTS,
    BlockClassifier,
    fit_block_classifier,
    build_smoothness_edges,
)
from ratefold.llm.html_blocks import parse_page
from ratefold.llm.min_cut import find_source_partition
from ratefold.sources.tables import create_small_df
from tests.llm import made_up, made_up_pages

FIRST, SECOND, ASIDE = (f"{made_up.prose(seed, 45)}." for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Yes.</p><h2>Part two</h2><p>{SECOND}</p>"
ARTICLE = f"Headline {FIRST} Yes. Part two {SECOND}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENT = f"<div><b>A reader</b><p>{ASIDE}</p></div>"
MARKUP_FRAGMENTS = [*"<>/=\"' a&", "<p>", "<li>", "</", "<!--", "<h1>", "<nav>", "</p>"]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>
        <h1>Headline</h1></header>{BODY}<aside>{ASIDE}</aside><footer>Filed away</footer></article>
        <section id="comments">{f"<article>{COMMENT}</article>" * 9}</section></main>
        <form><label>Your address</label><textarea>{ASIDE}</textarea></form><footer>{ASIDE}""",
    "classes": f"""<body class="sidebar-left"><div class="cookieBanner">{ASIDE}</div>
        <div class="page has-sidebar"><div class="post"><h1>Headline</h1>
        {BODY.replace("<h2>", f'<div class="ad-slot">{ASIDE}</div><h2>')}</div>
        <div id=sidebar><p>{ASIDE}</div></div><div class="site-footer">Contact</div>""",
    "nameless": f"""<div><div>{LINKS}</div><div><h1>Headline</h1><div>{BODY}</div></div>
        <div><p>{ASIDE}</p>{LINKS}</div><div>{COMMENT * 3}</div><div>© Nobody</div></div>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td><h1>Headline</h1>{BODY}
        <tr><td>Copyright Nobody. All rights reserved.</table>""",
    "wrapped in a form": f"""<form><div class=menu>{LINKS}</div><div id=content><h1>Headline</h1>
        {BODY}{LINKS}</div><div class=footer>Contact</div></form>""",
    "menu never closed": f"<nav>{LINKS}<article><h1>Headline</h1>{BODY}</article><footer>Bye",
    "bare": f"<h1>Headline</h1>{BODY}",
    **{
        f"section named {name}": f"""<nav>{LINKS}</nav><article><h1>Headline</h1><p>{FIRST}</p>
        <p>Yes.</p><section id="{name}"><h2>Part two</h2><p>{SECOND}</p></section></article>"""
        for name in ("discussion", "related-work", "binary-search")
    },
    "title above a post open to comments": f"""<nav>{LINKS}</nav><h1>Headline</h1>
        <article class="post comments-open">{BODY}</article><footer>{ASIDE}</footer>""",
    "body that may be shared": f"""<article><h1>Headline</h1>
        <div class="entry-content share-enabled">{BODY}</div></article><aside>{ASIDE}</aside>""",
    "form around a lesser heading": f"""<form><nav>{LINKS}</nav><article><h2>Headline</h2>{BODY}
        </article></form><div>© Nobody</div>""",
    "nameless comments after the article": f"""<main><article><h1>Headline</h1>{BODY}</article>
        <section><h2>3 Comments</h2>{COMMENT * 3}</section></main>""",
    "nameless comments in the flow": f"""<main><h1>Headline</h1>{BODY}
        <section><h2>3 Comments</h2>{f"<p>{ASIDE}</p>" * 3}</section></main>""",
    "column beside the post": f"""<div id="main"><div class="col-8"><h1>Headline</h1>{BODY}</div>
        <div class="col-4"><h3>About</h3><p>{ASIDE}</p></div></div>""",
    "blog": f"""<header class="site-header"><p>{ASIDE}</p></header><div id="content"><main>
        <article class="post-7 hentry category-social"><header class="entry-header">
        <h1 class="entry-title">Headline</h1></header><div class="entry-content">{BODY}</div>
        <div class="author-bio"><h3>The author</h3><p>{ASIDE}</p></div>
        <footer class="entry-footer">Filed away</footer></article></main>
        <div id="secondary"><section class="widget"><p>{ASIDE}</p></section></div></div>""",
    "manual": f"""<div class="document"><div class="body" role="main"><div class="section">
        <h1>Headline</h1><p>{FIRST}</p><p>Yes.</p><div class="section" id="part-two">
        <h2>Part two</h2><p>{SECOND}</p></div></div></div><div class="toc">{LINKS}</div></div>""",
    "lead above a split body": f"""<main><header><h1>Headline</h1><p>{FIRST}</p></header>
        <div class="row"><div class="copy"><p>Yes.</p><h2>Part two</h2></div></div>
        <div class="promo"><p>{ASIDE}</p></div>
        <div class="row"><div class="copy"><p>{SECOND}</p></div></div></main>""",
    "paragraphs as divisions": f"""<div>{LINKS}</div><div id="a"><h1>Headline</h1>
        {BODY.replace("<p>", '<div class="story-text">').replace("</p>", "</div>")}</div>
        <div id="b"><div>{ASIDE}</div></div>""",
    "one block": f"""<div>{LINKS}</div><div id="content">Headline<br>{FIRST}<br>Yes.<br>
        <b>Part two</b><br>{SECOND}</div><div>{ASIDE}</div>""",
    "one cell": f"""<table><tr><td>{LINKS}<td>Headline<br>{FIRST}<br>Yes.<br>Part two<br>{SECOND}
        <td>{ASIDE}</table>""",
    "teasers": f"""<main><article><h1>Headline</h1>{BODY}</article><div><h2>Read next</h2>
        {f"<article><h3><a href=/>Other</a></h3><p>{ASIDE}</p></article>" * 4}</div></main>""",
    "list of comments": f"""<div><h1>Headline</h1>{BODY}<h3>2 thoughts on this</h3>
        <ol>{f"<li>{COMMENT}" * 2}</ol></div>""",
    "long sidebar": f"""<div id="main"><div class="col-8"><h1>Headline</h1>{BODY}</div>
        <div class="col-4">{f"<p>{ASIDE}</p>" * 5}</div></div>""",
    "column beside bare paragraphs": f"""<div id="main"><h1>Headline</h1>{BODY}
        <div class="col-4"><h3>About</h3><p>{ASIDE}</p></div></div>""",
    "column between title and post": f"""<div id="main"><h1>Headline</h1><div class="row">
        <div class="col-4"><p>{ASIDE}</p></div><div class="col-8">{BODY}</div></div></div>""",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def classifier(request) -> BlockClassifier:
    if request.param == "prior":
        return BlockClassifier()
    corpus = Corpus(
        request.getfixturevalue("spark"), request.getfixturevalue("corpus_dir")
    )
    return fit_block_classifier(corpus.pages)


@settings(max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(net_capacities, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(s)
            for s, label in zip(net_capacities, labels, strict=True)
            if (s > 0) != label
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    min_cost = min(map(cost, itertools.product([False, True], repeat=7)))
    assert cost(find_source_partition(net_capacities, edges)) == min_cost


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(classifier, layout):
    assert classifier.main_text(LAYOUTS[layout]) == ARTICLE


def test_smoothing_keeps_link_between_content_blocks(classifier):
    link = '<p><a href="/more">Source</a></p>'
    assert "Source" in classifier.main_text(
        f"<article><p>{FIRST}{link}<p>{SECOND}</article>"
    )
    assert classifier.main_text(f"<article>{link}</article>") == ""


def test_smoothing_keeps_paragraph_with_misleading_class_name(classifier):
    page = parse_page(
        f"<article><p>{FIRST}<p class=cookie-step>Bake it.<p>{SECOND}</article>"
    )
    assert classifier.log_odds(page)[1] < 0 and classifier.label(page) == [True] * 3


@pytest.mark.parametrize("seed", range(30))
def test_page_labels_minimize_cost(seed):
    page = parse_page(made_up_pages.page(seed)[0])
    del page.blocks[10:]
    weights = np.random.default_rng(seed).normal(0, 0.7, len(PRIOR_WEIGHTS))
    classifier = BlockClassifier(weights)
    edges = [*build_smoothness_edges(page)]
    probs = 1 / (1 + np.exp(-classifier.log_odds(page)))

    def cost(labels) -> float:
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return (
            cut_capacity / CAPACITY_SCALE
            - np.log(np.where(labels, probs, 1 - probs)).sum()
        )

    min_cost = min(map(cost, itertools.product([False, True], repeat=len(page.blocks))))
    assert cost(classifier.label(page)) == pytest.approx(min_cost, abs=0.005)


def exact_match_rate(
    classifier: BlockClassifier, pages: list[tuple[str, str]]
) -> float:
    return np.mean([classifier.main_text(html) == article for html, article in pages])


def test_exact_match_rate_on_random_layouts(classifier):
    assert (
        exact_match_rate(classifier, [*map(made_up_pages.page, range(5000, 5400))])
        >= 0.95
    )


def test_learns_site_specific_markup_from_ground_truth(spark):
    def make_example(seed: int) -> tuple[str, str]:
        first, note, last = (f"{made_up.prose(3 * seed + n, 30)}." for n in range(3))
        article = f"<article><p>{first}</p><div class=sidebar>{note}</div><p>{last}</p></article>"
        return (
            f"<nav>{LINKS}</nav>{article}<footer>{ASIDE}</footer>",
            f"{first} {note} {last}",
        )

    train = [*map(make_example, range(30)), (BODY, None)]
    holdout = [*map(make_example, range(30, 40))]
    train_df = create_small_df(spark, train, "html string, truth string")
    assert exact_match_rate(BlockClassifier(), holdout) == 0
    assert (
        exact_match_rate(fit_block_classifier(train_df, truth_col="truth"), holdout)
        == 1
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b> &amp;lt; &#x41;&nbsp;\n c<br>d<p>e", ["ab &lt; A c d", "e"]),
        (
            '<script>x = "</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ("<a title='1 > 0' href=x>1 < 2</a></div></b><title>no</title>", ["1 < 2"]),
        (
            '<div hidden><p>no</div><p style="display: none">no<p>yes<svg/><svg>no</svg>',
            ["yes"],
        ),
        ("<b><p>one</b> block</p>tail<p class='never closed", ["one block", "tail"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=["inline", "raw text", "brackets", "hidden", "misnested", "huge reference"],
)
def test_parses_malformed_html_like_a_browser(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    BlockClassifier().main_text("".join(fragments))
