"""Main text of pages: made-up layouts, broken markup, and the field against all label sequences."""

import time
from itertools import product

import numpy as np
import pytest

from quarry.llm.labelled_pages import labelled_pages
from quarry.llm.page_text import BlockField, extract_main_text, leaf_blocks

STORY = "The old mill by the river was sold on Friday after a long dispute between its two owners. " * 3
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
END = "<footer>&copy; Press</footer>"


@pytest.fixture(scope="module")
def field():
    return BlockField(map(leaf_blocks, labelled_pages()))


@pytest.mark.parametrize("page, text", [
    (f"{MENU}<article><p>{STORY}</p><div class='comments'><p>{STORY}</p></div></article>{END}", [STORY]),
    (f"{MENU}<article><p>{STORY}</p><div class='comment-content'>{STORY}</div><p>Sold.</p></article>{END}", [STORY, "Sold."]),
    (f"{MENU}<article><p>Hi</p></article>{END}", ["Hi"]),
    ("<p>Hi</p>", ["Hi"]),
    (f"<article><p>{STORY}</p><ul><li><a href=a>Deed</a><li><a href=b>Map</a></ul><p>{STORY}</p></article>{END}", [STORY, "Deed", "Map", STORY]),
    (f"<article><p>{STORY}</p><div class='signup'><p>Sign up for our letter.</p></div><p>The end.</p></article>{END}", [STORY, "The end."]),
    (f"<body class='has-sidebar comments-open'>{MENU}<main><h1>Mill</h1><p>{STORY}</main><aside><p>{STORY}</aside>", ["Mill", STORY]),
    (f"{MENU}<article><p title=don't>It's {STORY}</p><p class='a>b'>Sold</p></article><footer", [f"It's {STORY}", "Sold"])])
def test_layouts(field, page, text):
    assert [b.text for b in field.main_blocks(leaf_blocks(page))] == [t.strip() for t in text]


def test_field_learns_its_pages(field):
    pages = [leaf_blocks(page) for page in labelled_pages()]
    assert np.mean([field.main_blocks(page) == [b for b in page if b.main] for page in pages]) > 0.98


def test_expectations_and_best_sequence_equal_brute_force(field):
    draw = np.random.default_rng(4)
    scores, moves = draw.normal(0, 2, (3, 5)), draw.normal(0, 1, (2, 2))
    real = np.arange(5) < np.array([[5], [3], [1]])
    single, pairs = BlockField.expected(scores, real, moves)
    want_single, want_pairs = np.zeros((3, 5)), np.zeros((2, 2))
    for row, length in enumerate((5, 3, 1)):
        paths = list(product((0, 1), repeat=length))
        weights = np.exp([sum(s * y for s, y in zip(scores[row], p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, share in zip(paths, weights / weights.sum()):
            want_single[row, :length] += share * np.array(path)
            for a, b in zip(path, path[1:]):
                want_pairs[a, b] += share
    assert np.allclose(single, want_single) and np.allclose(pairs, want_pairs)


@pytest.mark.parametrize("part", [
    "<p>a<div>b<li>c<b>d", "<div>x", '<a b=">" ', "<a b='>' c=\">", "<a ", "</script ", "<!x ", "<svg><g a=b/>x", "<select><p>a", "</div></p>x", "<x-1 id='"])
def test_long_broken_pages_take_linear_time(field, part):
    start = time.monotonic()
    field.main_blocks(leaf_blocks(part * (1_000_000 // len(part))))
    assert time.monotonic() - start < 20


def test_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, f"<p>{STORY}</p>", "x")] * 3, "page_id long, html string, `TEXT` string")
    assert [r["text"] for r in extract_main_text(pages).collect()] == [STORY.strip()] * 3
    assert extract_main_text(pages.where("false")).count() == 0
