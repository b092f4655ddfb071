"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from letterweave.llm import html_extraction, jobs
from letterweave.llm.dom import parse
from letterweave.llm.page_layouts import generate_layout_examples
from letterweave.llm.tree_model import Forest, TreeModel
from tests.compare import assert_rows
from tests.llm.corpora import create_local_df, generate_text, with_conflicting_columns

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 25)
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments><article><p>{NOISE * 9}</article></section></main><footer>{NOISE}",
    "furniture in the article": f"<article><header><h1>Title</h1></header><p>{FIRST}</p>"
    f"<div class=adSlot>{NOISE}</div><p>Short.<aside>{NOISE}</aside><p>{SECOND}</p>"
    f"<form><label>Your mail</label><input><button>Send</button></form></article>",
    "class names": f"<div class=cookie-bar><p>{NOISE}</div><div class='page has-sidebar'>"
    f"<div class=entry-content>{BODY}</div><div class=sidebar><p>{NOISE}</div></div>",
    "unnamed blocks": f"<div>{LINKS}</div><div><div class=x1>{BODY}</div><div class=x2>"
    f"<h3>More</h3>{LINKS}</div></div><div>&copy; 2020 Example</div>",
    "table in a form": f"<form><table><tr><td>{LINKS}<td>{BODY}<tr><td>{LINKS}</table></form>",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def model():
    return html_extraction.train(generate_layout_examples())


def test_belief_propagation_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0, 4]
    forest = Forest(np.array([*parents, -1]), np.array([0, 1, 2, 2, 1, 2, 0]))
    model = TreeModel(rng.normal(size=(3, 2)), rng.normal(size=(3, 3)))
    features = rng.random((7, 2))
    nodes, pairs = np.zeros((3, 7)), np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parents[1:]], states[1:6]
        weight = np.exp(
            (model.weights[states] * features).sum() + model.coupling[edges].sum()
        )
        nodes[states, range(7)] += weight
        np.add.at(pairs, edges, weight)
    beliefs = model.infer(forest, features)
    total = nodes[:, 0].sum()
    assert beliefs.log_partition == pytest.approx(np.log(total))
    assert np.allclose(beliefs.nodes, nodes / total) and np.allclose(
        beliefs.pairs, pairs / total
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert html_extraction.predict_main_texts([LAYOUTS[layout]], model) == [ARTICLE]


def test_exact_match_accuracy_on_held_out_pages(model):
    pages, texts = zip(*generate_layout_examples(630)[330:])
    assert (
        np.mean(np.array(html_extraction.predict_main_texts(pages, model)) == texts)
        > 0.9
    )


def test_parse_strips_markup_decodes_entities_and_collapses_whitespace():
    page = (
        "<title>t</title><script>a='</p>'</script><![odd]><!-- c --><p> A&amp;B\n <b>bo</b>ld<br>"
        "&#x263A; &lt;p&gt;</i></div><svg><svg/><text>x</text></svg><li>item<li>"
    )
    assert [node.text for node in parse(page) if node.text] == [
        "A&B bold ☺ <p>",
        "item",
    ]


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", "<a b='", "</", "<a =", "<script>", "<svg>"]
)
def test_parse_handles_long_malformed_markup_in_one_pass(junk):
    assert [node.text for node in parse("<p>kept" + junk * 200_000) if node.text] == [
        "kept"
    ]


def test_parse_handles_unclosed_control_and_oversized_character_reference():
    page = f"<div><button><div>Buy</div> now</div><p title='a>b'>text &#{'9' * 9_000};"
    assert [node.text for node in parse(page) if node.text] == [
        "text \N{REPLACEMENT CHARACTER}"
    ]


def test_job_extracts_article_from_each_page(spark, corpus):
    def extract_article(page):
        inner_html = "".join(
            re.findall("<article>(.*?)(?:</article>|$)", page or "", re.DOTALL)
        )
        parts = (
            re.sub("<[^>]*>", " ", part)
            for part in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )

    pages = jobs.table(spark, corpus, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_rows(jobs.html_main_text(spark, corpus), expected)


def test_handles_deeply_nested_long_and_duplicate_pages(spark, model):
    deep_page = "<div>" * 3_000 + f"<article>{BODY}"
    long_page = f"<nav>{LINKS}</nav><article>{BODY * 2_000}"
    rows = [
        (None, deep_page),
        (None, deep_page),
        (1, long_page),
        (2, "<"),
        (3, "<nav>Home</nav>"),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, html string")
    )
    actual = html_extraction.extract_main_text(pages, model, output="content").collect()
    expected = [ARTICLE, ARTICLE, "\n\n".join([ARTICLE] * 2_000), "<", ""]
    assert [row.content for row in actual] == expected
