"""Tests for HTML leaf block parsing, the conditional random field (CRF), and main text extraction."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.crf import ChainCrf, Node, train_crf
from airtally.llm.html_blocks import extract_leaf_blocks
from airtally.llm.main_text import (
    extract_main_text,
    label_pages_from_markup,
    train_extractor,
)
from airtally.sources.tables import Tables
from tests.llm.support import get_physical_plan, table, with_extra_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, html STRING"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_extractor(
        label_pages_from_markup(
            Tables(spark, data_dir).as_stored("pages").filter("page_id < 100")
        )
    )


def extract_article(html: str) -> str:
    """Extract the article text from a sample page. Relies on all sample pages sharing the same layout."""
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.S)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c\n d<br>e<p>f", ["a bc d e", "f"]),
        ("<div>a<p>b</p>c</div> <hr> d", ["a", "b", "c", "d"]),
        ("<P>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;!</P>", ["<b> &amp; é😀 !"]),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>c --><STYLE>p {}</style >a',
            ["a"],
        ),
        (
            '<p title="a > b">1 < 2</span></div>!</p><scripted>c</scripted>',
            ["1 < 2!", "c"],
        ),
        (
            "\ufeff<!DOCTYPE html><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            list("abcde"),
        ),
        ("a<script>never closed", ["a"]),
        ("a&#" + "9" * 5000 + ";<p class='never closed", ["a\ufffd"]),
    ],
    ids=range(8),
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_assigns_blocks_to_page_regions():
    html = (
        '<body class="sidebar"><header>a</header><form><div class="content has-sidebar">b<article>'
        '<header>c</header><p>d<div class="adSlot">e</div><section id=comments><article>f</article></section>'
        "<p hidden>g</p><p>h</article></div></form><aside><article>i</article></aside>j"
    )
    regions = {block.text: block.ancestry.region for block in extract_leaf_blocks(html)}
    expected = {
        "margin": "a",
        "wrapped": "b",
        "article": "cdh",
        "inner margin": "e",
        "furniture": "fgi",
    }
    expected |= {"plain": "j"}
    assert regions == {
        text: region for region, texts in expected.items() for text in texts
    }


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        crf = ChainCrf(
            dict(zip("abc", rng.normal(size=3))), rng.normal(size=(2, 2, 2)).tolist()
        )
        crf = ChainCrf(
            {name: float(weight) for name, weight in crf.weights.items()},
            crf.transitions,
        )
        nodes = [Node([rng.choice(list("abc"))], rng.random() < 0.5) for _ in range(7)]

        def score(labels) -> float:
            transition_score = sum(
                crf.transitions[node.continues][prev][curr]
                for node, prev, curr in zip(nodes[1:], labels, labels[1:])
            )
            return transition_score + sum(
                crf.weights[node.features[0]]
                for node, label in zip(nodes, labels)
                if label
            )

        assert score(crf.decode(nodes)) == pytest.approx(
            max(map(score, product((0, 1), repeat=7)))
        )


def test_crf_learns_to_propagate_labels_across_uninformative_nodes():
    rng = Random(0)

    def generate_sequence() -> list[tuple[Node, bool]]:
        return [
            (Node(["any"] if i else [f"opens {label}"], i > 0), label)
            for label in rng.choices((False, True), k=8)
            for i in range(rng.randint(1, 9))
        ]

    crf = train_crf(generate_sequence() for _ in range(100))
    nodes, labels = zip(*generate_sequence())
    assert crf.decode(nodes) == list(labels)


def test_extracts_sample_page_articles_without_shuffle(spark, data_dir, sample_pages):
    result_df = queries.page_texts(spark, data_dir)
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in sample_pages
    ]
    assert collect_sorted_rows(result_df) == sorted(
        expected
    ) and "Exchange" not in get_physical_plan(result_df)


def test_held_out_accuracy_with_and_without_landmark_tags(spark, model, sample_pages):
    held_out_pages = {
        page["page_id"]: page["html"] for page in sample_pages if page["page_id"] >= 100
    }
    expected = {
        (page_id, extract_article(html)) for page_id, html in held_out_pages.items()
    }
    landmark_pattern = re.compile('(?<=[</])(article|nav|footer|div class="ad")>')
    pages_without_landmarks = [
        (page_id, landmark_pattern.sub("div>", html))
        for page_id, html in held_out_pages.items()
    ]

    def compute_accuracy(rows) -> float:
        actual = collect_sorted_rows(
            extract_main_text(table(spark, rows, PAGES_SCHEMA), model),
            "page_id",
            "text",
        )
        return len(expected.intersection(actual)) / len(expected)

    assert compute_accuracy(held_out_pages.items()) == 1
    assert compute_accuracy(pages_without_landmarks) > 0.95


def test_handles_edge_case_rows(spark, model):
    short_html = "<article><p>é😀.</p></article>"
    long_html = "<article>" + "<p>A line.</p>" * 50_000
    rows = [
        (None, short_html),
        (1, None),
        (2, ""),
        (3, short_html),
        (3, short_html),
        (4, long_html),
    ]
    rows += [(5, "<div>" * 100_000 + "</b>" * 100_000 + short_html)]
    rows += [(6, "<nav><a>Home</a></nav>" + "<a " * 100_000)]
    result_df = extract_main_text(
        with_extra_columns(table(spark, rows, PAGES_SCHEMA), "text", "n_chars"), model
    )
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == [
        *[(None, "é😀.", 3), (1, "", 0), (2, "", 0), (3, "é😀.", 3), (3, "é😀.", 3)],
        *[(4, "\n".join(["A line."] * 50_000), 399_999), (5, "é😀.", 3), (6, "", 0)],
    ]


def test_handles_empty_input(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    assert (
        collect_sorted_rows(
            extract_main_text(
                empty_df, train_extractor(label_pages_from_markup(empty_df))
            )
        )
        == []
    )
