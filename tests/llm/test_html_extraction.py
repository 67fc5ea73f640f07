import html
import itertools
import re

import numpy as np
import pytest

from scorewatch.llm import queries
from scorewatch.llm.html_extraction import (
    PRIOR,
    extract,
    fit,
    label_by_landmarks,
    extract_main_texts,
)
from scorewatch.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpus import make_df, prose

# All pages and comments below are synthetic.
LINES = [
    prose(0, 6),
    prose(1, 60),
    "Short.",
    prose(2, 3),
    prose(3, 2),
    prose(4, 4),
    prose(5, 25),
    "7",
    prose(6, 40),
]
TITLE = f"<h1>{LINES[0]}</h1>"
BODY = (
    "<p>{1}<p><b>{2}</p><h2>{3}</h2><ul><li>{4}<li>{5}</ul><blockquote>{6}</blockquote>"
    "<table><tr><td>{7}</table><div>{8}</div>"
).format(*LINES)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(10, 16))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>{prose(n, 1)}</b><p>{prose(n, 70)}</p></div>" for n in range(20, 50)
)
NOTICE = f"<p>{prose(60, 25)}</p>"
FORM = "<form><label>Your mail</label><input><button>Send</button></form>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{TITLE}</header>{BODY}"
    f"<aside>{NOTICE}</aside><footer>{NOTICE}</footer></article><section>{COMMENTS}</section></main>{FORM}",
    "named boxes": f'<div id="header"><h1>Site</h1>{LINKS}</div><div class="cookieBar">{NOTICE}</div>'
    f'<div class="page has-sidebar"><div class="post">{TITLE}<div class="ad-slot">{NOTICE}</div>'
    f'<div class="entry-content">{BODY}</div></div><div id="comments">{COMMENTS}</div>'
    f'<div class="sidebar">{NOTICE}{LINKS}</div></div><div class="site-footer">{NOTICE}</div>',
    "comments inside": f'<article>{TITLE}{BODY}{FORM}<section class="comments">{COMMENTS}</section></article>',
    "unnamed boxes": f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div><h3>More</h3>{LINKS}</div></div>"
    f"<div>{NOTICE}</div>",
    "unnamed comments": f"<div><h1>Site</h1>{LINKS}</div><div>{NOTICE}</div><div><div>{TITLE}{BODY}</div>"
    f"<div><h3>Replies</h3>{COMMENTS}</div></div><div>{NOTICE}{NOTICE}</div>",
    "sections": f"<div>{LINKS}</div><div><section>{TITLE}{BODY.replace('<div>', '</section><section><div>')}</section>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>{LINKS}<tr><td>&copy; {prose(61, 6)}</table>",
    "form around all": f'<form><div class="menu">{LINKS}</div><div>{TITLE}{BODY}</div></form>',
    "flat": f"<nav>{LINKS}</nav>{TITLE}{BODY}<footer>{NOTICE}</footer>",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit(label_by_landmarks(queries.read(spark, small_dir, "pages")))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 0, 1, -1, 3, 1]
    forest = Forest(parents, rng.random((7, 2)))
    crf = TreeCrf(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((3, 3))
    for states in itertools.product(range(3), repeat=7):
        pairs = [
            (states[parent], state)
            for parent, state in zip(parents, states, strict=True)
            if parent >= 0
        ]
        unary_score = (forest.features @ crf.node_weights)[range(7), states].sum()
        weight = np.exp(unary_score + sum(crf.edge_weights[pair] for pair in pairs))
        node_totals[range(7), states] += weight
        np.add.at(edge_totals, tuple(zip(*pairs, strict=True)), weight)
    node_marginals, edge_marginals = crf.marginals(forest)
    assert node_marginals == pytest.approx(
        node_totals / node_totals[0].sum()
    ) and edge_marginals == pytest.approx(edge_totals / node_totals[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalises_to_unseen_layouts(model, layout):
    assert (
        extract_main_texts(
            [f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}"], model
        )[0].split("\n")
        == LINES
    )


def test_training_labels_override_prior(spark):
    def make_labelled_page(seed):
        return (
            f"<article><h1>{prose(seed, 5)}</h1><p>{prose(seed + 100, 50)}</p></article>",
            prose(seed + 100, 50),
        )

    labelled_df = make_df(
        spark,
        [*map(make_labelled_page, range(30)), (None, "x"), ("<p>", None)],
        "html string, text string",
    )
    trained_model = fit(labelled_df, max_pages=20, stiffness=0.01)
    markup, body_text = make_labelled_page(77)
    assert (
        extract_main_texts([markup], trained_model)
        == [body_text]
        != extract_main_texts([markup], PRIOR)
    )


def test_fit_learns_from_large_pages_and_max_nodes_does_not_truncate_them(spark):
    def make_labelled_page(seed):
        lines = [prose(1000 * seed + n, 5) for n in range(600)]
        return (
            f"<article><h1>{prose(-seed, 7)}</h1><p>{'<p>'.join(lines)}</article>",
            "\n".join(lines),
        )

    labelled_df = make_df(
        spark, map(make_labelled_page, range(1, 5)), "html string, text string"
    )
    markup, body_text = make_labelled_page(77)
    assert (
        extract_main_texts([markup], fit(labelled_df, stiffness=0.01))
        == [body_text]
        != extract_main_texts([markup], PRIOR)
    )
    for max_nodes, num_pages in [(1, 1), (3000, 2)]:
        with pytest.warns(UserWarning, match=f"only {num_pages} of the 4"):
            assert extract_main_texts(
                [markup], fit(labelled_df, stiffness=0.01, max_nodes=max_nodes)
            ) == [body_text]


def test_samples_only_pages_with_landmarks(spark):
    with_landmarks = [
        (f"<{('article', 'MAIN')[n % 2]}><p>{prose(n, 20)}", prose(n, 20))
        for n in range(12)
    ]
    without_landmarks = [
        (f"{('', '<!-- <article> -->')[n % 2]}<p>{prose(n, 20)}", None)
        for n in range(2000)
    ]
    pages_df = make_df(
        spark, with_landmarks * 2 + without_landmarks, "html string, text string"
    ).select("html")
    partial_sample, full_sample = (
        sorted(map(tuple, label_by_landmarks(pages_df, sample_size).collect()))
        for sample_size in (10, 20)
    )
    assert (
        len(set(partial_sample)) == 10
        and set(partial_sample) < set(with_landmarks)
        and full_sample == sorted(with_landmarks)
    )


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>", ""),
        (
            "<article><p>a&amp;b &lt;i&gt;\n\t un<i>broken</i>&#x1F600;<br>x < y",
            "a&b <i> unbroken😀\nx < y",
        ),
        (
            '<article>in<script>"</p>"</script><!-- <p> --><![odd]>side<p hidden>no</p></div></b>',
            "inside",
        ),
        ("<article>" + "<div>" * 5000 + "deep", "deep"),
        ("<article>" + f"<p>{LINES[1]}" * 5000, "\n".join([LINES[1]] * 5000)),
    ] * 2
    pages_df = make_df(
        spark,
        [(markup, "old", None) for markup, _ in cases],
        "html string, text string, page_id long",
    )
    assert [(row.html, row.text) for row in extract(pages_df, model).collect()] == cases


def test_empty_input_falls_back_to_prior(spark):
    empty_df = make_df(spark, [], "html string")
    with pytest.warns(UserWarning, match="only the prior"):
        assert (
            fit(label_by_landmarks(empty_df)) is PRIOR
            and extract(empty_df, PRIOR).collect() == []
        )


def test_extracts_articles_from_provided_dataset_with_and_without_landmarks(
    spark, large_dir, model
):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|br|h1)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = queries.read(spark, large_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert sorted(queries.page_texts(spark, large_dir).collect()) == sorted(expected)
    texts_without_landmarks = extract_main_texts(
        [
            re.sub("<(/?)(nav|article|footer|div)[^>]*", r"<\1div", page.html)
            for page in pages
        ],
        model,
    )
    assert (
        np.mean(
            [
                text == row[2]
                for text, row in zip(texts_without_landmarks, expected, strict=True)
            ]
        )
        > 0.97
    )
