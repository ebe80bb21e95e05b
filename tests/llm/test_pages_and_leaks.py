"""Articles among neighbours, and benchmark items of any length, on rows made up here."""

from __future__ import annotations

import random

import pytest

from eventide.llm.benchmark_leaks import find_leaks, tile
from eventide.llm.main_text import main_text

PAGES = "page_id long, url string, html string"


def _texts(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}


def test_stories_keep_the_paragraph_that_they_share(spark):
    story = "<p>Menu</p><article><p>{0} first.</p><p>The mayor spoke on Monday.</p><p>{0} last.</p><p>The mayor spoke on Monday.</p><p>Share</p></article>"
    got = _texts(spark, [(k, f"http://news.test/{k}", story.format(f"Story {k}")) for k in range(4)])
    assert got == {k: f"Story {k} first.\nThe mayor spoke on Monday.\nStory {k} last.\nThe mayor spoke on Monday." for k in range(4)}


def test_a_page_alone_on_its_host_loses_named_boilerplate(spark):
    page = "<div class='cookie-banner'>We use cookies</div><div class='page has-sidebar'><p>The story goes on and on.</p><p>And on.</p></div><div class='site-footer'>Imprint</div>"
    assert _texts(spark, [(1, "http://alone.test/x", page)]) == {1: "The story goes on and on.\nAnd on."}


def test_pages_without_a_host_are_compared_with_nothing(spark):
    rows = [(k, url, f"<p>Shared line</p><p>Own {k}</p>") for k, url in enumerate([None, "", "/path", None])]
    assert _texts(spark, rows) == {k: f"Shared line\nOwn {k}" for k in range(4)}


@pytest.mark.parametrize(
    ("item", "text", "found"),
    [
        ("what is the capital", "He asked: What is the capital? Nobody knew.", True),
        ("what is the capital", "What is, the big capital", False),
        ("Yes", "no, YES!", True),
        ("Yes", "yesterday", False),
        ("日本の首都は東京です", "問い：日本の首都は東京です。", True),
        ("日本の首都は東京です", "日本の山は高いです。", False),
        ("กรุงเทพเป็นเมืองหลวง", "ว่ากรุงเทพเป็นเมืองหลวงครับ", True),
        ("one two three four five six", "x one two three four five six y", True),
        ("...", "...", False),
        (None, "text", False),
        ("text", None, False),
    ],
)
def test_items_of_any_length_and_script(spark, item, text, found):
    documents = spark.createDataFrame([(7, text, 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(3, item, 1)], "item_id long, text string, doc_id int")
    assert [(r.doc_id, r.item_id) for r in find_leaks(documents, items).collect()] == [(7, 3)] * found


def tiled_plainly(item, text, least):
    """Longest free match first; ties go to the earliest in the item, then in the text."""
    used_item, used_text, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used_item and j + n not in used_text:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = best
        if -n < least:
            return tiles
        tiles.append((i, j, -n))
        used_item |= set(range(i, i - n))
        used_text |= set(range(j, j - n))


def test_tiles_cover_what_plain_tiling_covers():
    draw = random.Random(8)
    for _ in range(300):
        item, text = (draw.choices(range(1, 4), k=draw.randint(1, 25)) for _ in range(2))
        got = tile(item, text, 3)
        assert all(item[i : i + n] == text[j : j + n] and n >= 3 for i, j, n in got)
        assert not tiled_plainly([0 if any(i <= k < i + n for i, _, n in got) else w for k, w in enumerate(item)], [-1 if any(j <= k < j + n for _, j, n in got) else w for k, w in enumerate(text)], 3)
        want = tiled_plainly(item, text, 3)
        assert max([n for *_, n in got], default=0) <= max([n for *_, n in want], default=0)
