"""Tests for HTML leaf extraction, LSTM gradients and main text extraction on synthetic pages."""

import re
from html import unescape
from itertools import islice, product

import numpy as np
import pytest

from rillworks.llm.leaves import extract_leaves, extract_path_names
from rillworks.llm.lstm import LstmPass, init_parameters
from rillworks.llm.main_text import extract_main_text, fit_block_labeller
from rillworks.llm.queries import read_table
from tests.llm.corpus import frame, generate_text, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "sectioned": """<header><h1>{0}</h1></header><nav>{links}</nav>
        <div class="cookie-note">{1}</div>
        <main><article>{article}</article><section id="comments"><h3>2 replies</h3>
        <article><p>{2}</p></article><article><p>{3}</p></article></section></main>
        <aside><p>{4}</p></aside><footer><p>{5}</p></footer>""",
    "named": """<form id="whole"><div id="siteHeader">{0}</div><div class="topMenu">{links}</div>
        <div class="grid"><div class="left-sidebar"><p>{1}</p></div><div class="blog-post">{article}
        <div class="inline-ad"><p>{2}</p></div></div><div class="user-comments"><p>{3}</p><p>{4}</p>
        </div></div><div id="pageFooter">{5}</div></form>""",
    "nameless": """<div class="x1"><a href="/">{0}</a></div><div class="x2">{links}</div>
        <div class="x3">{article}</div><div class="x4">{links}</div><div class="x5">{5}</div>""",
    "tabled": """<table><tr><td><a href="/">{0}</a><tr><td>{links}<td>{article}<tr><td>{5}""",
    "in a form": """<form><div id="header">{links}</div><div id="content">{article}</div>
        <div id="footer">{5}</div></form><div class="cookie">{1}</div><form><p>{3}</p></form>""",
    "with modifiers": """<div class="top">{links}</div><div class="grid has-sidebar no-comments">
        <div class="story">{article}</div><div class="sidebar"><p>{4}</p></div></div><p>{1}</p>""",
}


def make_synthetic_names(count):
    return ["".join(letters) for letters in islice(product("jkqvwxz", repeat=6), count)]


@pytest.fixture(scope="module")
def labeller(spark, recorded_dir):
    return fit_block_labeller(
        read_table(spark, recorded_dir, "pages").filter("page_id % 2 = 0")
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <B>b</B>c\n\t&amp;lt; &#x41;<p>d<br>e", ["a bc &lt; A", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->1 < 2',
            ["1 < 2"],
        ),
        ("<a title='a>b' href=x>one</div></span> two<![bad]><p", ["one two"]),
        (
            "<ul><li>a<li>b</ul>&#" + "9" * 5000 + ";<script>never closed",
            ["a", "b", "�"],
        ),
        ("<div><b>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=["inline", "unseen", "broken", "endless", "deep"],
)
def test_extracts_leaf_texts(html, texts):
    assert [leaf.text for leaf in extract_leaves(html)] == texts


def test_deeply_nested_paths_keep_only_known_names():
    names = make_synthetic_names(20_000)
    html = (
        "<main>" + "".join(f'<div class="{name}">' for name in names) + "<nav><p>deep"
    )
    assert [leaf.path for leaf in extract_leaves(html, {"main", "nav"})] == [
        {"main", "nav", "<p>"}
    ]
    assert extract_path_names(html) == {*names, "main", "div", "nav", "p", "<p>"}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_path_names_equal_union_of_leaf_paths(layout):
    paths = [leaf.path for leaf in extract_leaves(LAYOUTS[layout])]
    assert extract_path_names(LAYOUTS[layout]) == set().union(*paths)


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    parameters = init_parameters(3, 2, rng)
    lengths = np.array([2, 0, 4, 1])
    inputs = rng.normal(size=(7, 3))
    logit_grads = rng.normal(size=7)
    parameter_grads, input_grads = LstmPass(parameters, inputs, lengths).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((parameters[name], parameter_grads[name]) for name in parameters),
    ]:
        step = 1e-7 * rng.normal(size=values.shape)
        baseline = LstmPass(parameters, inputs, lengths).logits @ logit_grads
        values += step
        delta = LstmPass(parameters, inputs, lengths).logits @ logit_grads - baseline
        assert delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_lstm_context_is_bidirectional_and_isolated_per_page():
    rng = np.random.default_rng(12)
    parameters = init_parameters(3, 4, rng)
    lengths = np.array([2, 5, 3])
    inputs = rng.normal(size=(10, 3))
    baseline = LstmPass(parameters, inputs, lengths).logits
    inputs[4] += 1
    assert np.flatnonzero(
        LstmPass(parameters, inputs, lengths).logits != baseline
    ).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(labeller, layout):
    html_pages, expected = [], []
    for page in range(40):
        blocks = [
            generate_text((page, n), 6 if n == 0 else 15 + 7 * n) + "."
            for n in range(3 + page % 6)
        ]
        article = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        links = "".join(
            f'<li><a href="/{n}">{generate_text(n, 1)}</a></li>'
            for n in range(2 + page % 5)
        )
        boilerplate = [generate_text((page, -n), 2 + 5 * n) for n in range(6)]
        html_pages.append(
            LAYOUTS[layout].format(
                *boilerplate, links=f"<ul>{links}</ul>", article=article
            )
        )
        expected.append("\n".join(blocks))
    assert sum(map(str.__eq__, labeller.main_texts(html_pages), expected)) >= 38


def test_extracts_individually_wrapped_paragraphs(labeller):
    template = '<section><div class="text"><p>{}</p></div></section>'
    for count in (1, 4, 20, 300):
        blocks = [generate_text((count, n), 3 + n % 40) + "." for n in range(count + 1)]
        article = f"<h1>{blocks[0]}</h1>{''.join(map(template.format, blocks[1:]))}"
        html = f"<nav><a>Home</a></nav><article>{article}</article><footer>{generate_text(0, 8)}</footer>"
        assert labeller.main_texts([html]) == ["\n".join(blocks)]


def test_recognizes_containers_inside_wrapper_with_many_classes(labeller):
    story = generate_text(1, 30) + "."
    reply = generate_text(2, 60) + "."
    inner_html = (
        f'<div class="comments"><p>{reply}<p>{reply}</div><article><p>{story}</article>'
    )
    html = f'<nav><a>Home</a></nav><div class="{" ".join(make_synthetic_names(300))}">{inner_html}</div>'
    assert labeller.main_texts([html]) == [story]
    assert "article" in extract_leaves(html)[-1].path


def test_extracts_main_text_from_held_out_pages(spark, recorded_dir, labeller):
    pages_df = read_table(spark, recorded_dir, "pages").filter("page_id % 2 = 1")
    expected = []
    for page_id, url, html in pages_df.collect():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        expected.append((page_id, url, "\n".join(filter(None, texts))))
    assert collect_sorted_rows(extract_main_text(pages_df, labeller)) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, labeller):
    paragraphs = [generate_text(n, 30) + "." for n in range(6000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", "<p>x"),
        (3, "u", long_page),
    ]
    actual = collect_sorted_rows(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA), labeller)
    )
    assert actual == [
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", "\n".join(paragraphs)),
    ]
    empty_df = frame(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(
            empty_df, fit_block_labeller(empty_df, staged_pages=20)
        ).collect()
        == []
    )
