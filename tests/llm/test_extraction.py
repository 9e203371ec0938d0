"""Test tree inference against brute-force enumeration, and extraction on held-out synthetic pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtally.llm import queries
from roomtally.llm.extraction.dom import Forest
from roomtally.llm.extraction.features import Layout, build_prior_model
from roomtally.llm.extraction.main_text import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from roomtally.llm.extraction.tree_model import TreeModel, Trees
from tests.llm import corpus
from tests.support import assert_rows, collect_sorted_rows, fetch_sql_rows

PAGES_SCHEMA = "page_id long, html string, url string"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> </h2> <a href> </a> <![x <!-- <script> & < a".split()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    trees = Trees(parents, depths, rng.integers(0, 5, (7, 2)), rng.integers(0, 2, 7))
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((2, 3, 3))
    has_parent = parents >= 0
    for states in map(np.array, product(range(3), repeat=7)):
        edge_indices = (
            trees.kinds[has_parent],
            states[parents[has_parent]],
            states[has_parent],
        )
        node_scores = model.nodes[trees.features, states[:, None]]
        weight = np.exp(node_scores.sum() + model.edges[edge_indices].sum())
        node_totals[np.arange(7), states] += weight
        np.add.at(edge_totals, edge_indices, weight)
    beliefs = model.infer(trees)
    normalizer = node_totals[0].sum()
    assert np.allclose(beliefs.nodes, node_totals / normalizer) and np.allclose(
        beliefs.edges, edge_totals / normalizer
    )
    assert beliefs.log_partition == pytest.approx(np.log(normalizer))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p> a \n\t b&nbsp;&amp;&#233;&lt;i&gt;<p><b>o</b>ne<br>two",
            "a b &é<i>|one|two",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->seen",
            "seen",
        ),
        (
            "<div hidden><p>no</div><span style='display: none'>no</span>yes<button>no",
            "yes",
        ),
        (
            "<ul><li>one<li>two</ul></div></p>tail<table><tr><td>a<td>b</table>",
            "one|two|tail|a|b",
        ),
        ("<p>a <span hidden>b</p><p>c<![endif]><![odd]> d", "a|c d"),
    ],
)
def test_extracts_visible_text_from_malformed_html(page, blocks):
    assert "|".join(filter(None, Forest.of([page]).texts)) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map(" ".join),
        min_size=1,
        max_size=3,
    )
)
def test_marginals_sum_to_one_for_any_markup(pages):
    assert np.allclose(
        build_prior_model().infer(Layout(Forest.of(pages)).trees()).nodes.sum(axis=1), 1
    )


def make_plain_page(rng: random.Random) -> tuple[str, str]:
    """Return (HTML, main text) for a page with in-article boilerplate and no semantic tags or classes."""

    def make_links(word_count: int) -> str:
        return "".join(
            f"<li><a href=/>{corpus.prose(rng, word_count)}</a>" for _ in range(4)
        )

    lines = [
        corpus.prose(rng, rng.choice([3, 30, 60])).replace("\n", " ") for _ in range(7)
    ]
    lines[0] = corpus.prose(rng, 6)
    article = (
        f"<h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}<h6>{corpus.prose(rng, 8)}</h6>"
    )
    teasers = f"<h3>More</h3><ul>{make_links(7)}</ul>"
    parts = [f"<ul>{make_links(1)}</ul>", article, teasers, corpus.prose(rng, 9)]
    return "".join(f"<div>{part}</div>" for part in parts), "\n".join(lines)


def test_learns_layout_from_labelled_pages(spark):
    rng = random.Random(2)
    training, held_out = ([make_plain_page(rng) for _ in range(40)] for _ in range(2))
    labelled_df = corpus.table(
        spark, [*training, (None, "x"), ("", None)], "html string, text string"
    )
    pages_df = corpus.table(
        spark, enumerate(page for page, _ in held_out), PAGES_SCHEMA
    )

    def compute_accuracy(model: TreeModel) -> float:
        predictions = dict(
            collect_sorted_rows(
                extract_main_text(pages_df, model).select("page_id", "text")
            )
        )
        return np.mean(
            [predictions[page_id] == text for page_id, (_, text) in enumerate(held_out)]
        )

    assert (
        compute_accuracy(build_prior_model()) < 0.5
        and compute_accuracy(train_extractor(labelled_df)) >= 0.97
    )


def test_handles_edge_case_pages(spark):
    text_by_page = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>Imprint</footer>": "",
        "<article>" + "<div>" * 3000 + "Deep 🙂": "Deep 🙂",
        "<article>" + "<p>Again." * 20_000: "\n".join(["Again."] * 20_000),
        "Only text": "Only text",
    }
    rows = corpus.with_edge_case_ids(list(text_by_page))
    empty_df = corpus.table(spark, [], PAGES_SCHEMA)
    model = train_extractor(label_by_markup(empty_df))
    expected = [
        (page_id, None, text_by_page[page], len(text_by_page[page]))
        for page_id, page in rows
    ]
    assert_rows(
        extract_main_text(corpus.table(spark, rows, PAGES_SCHEMA), model), expected
    )
    assert_rows(extract_main_text(empty_df, model), [])


def test_query_extracts_article_from_every_page(spark, data_dir):
    expected = []
    for page_id, url, page in fetch_sql_rows(
        "SELECT page_id, url, html FROM pages", data_dir
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_text(spark, data_dir), expected)
