"""Phrases against a plain count of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from eventide.llm import phrases


def mined_plainly(rows, max_words, min_count, top):
    words, counts = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[i : i + k])) for k in range(1, max_words + 1) for i in range(len(own) - k + 1))
    found = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= min_count}
    longer = Counter()
    for (lang, own), n in found.items():
        for k in range(2, len(own)):
            for i in range(len(own) - k + 1):
                longer[lang, own[i : i + k]] = max(longer[lang, own[i : i + k]], n)
    ranked = defaultdict(list)
    for (lang, own), a in found.items():
        if 100 * longer[lang, own] < 50 * a:
            parts = [(counts[lang, own[:k]], counts[lang, own[k:]]) for k in range(1, len(own))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(own).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, own in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    }


def mined(spark, rows, **settings):
    table = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, lang string, phrase string")
    return {tuple(r) for r in phrases.collocations(table.repartition(3), **settings).collect()}


def test_phrases_match_a_plain_count(spark):
    draw = random.Random(5)
    vocabulary = ["Ost", "ost", "see", "süd", "日本", "a", "b", "c", "d.", "e!f", "g\th", "\n", "x,", "  "]
    rows = [(" ".join(draw.choices(vocabulary, k=draw.randint(0, 60))), draw.choice(["de", "en", None, "und"])) for _ in range(120)]
    rows += [(None, "de"), ("", "de"), ("alone", "fr"), ("north sea wind " * 3000, "en")]
    for max_words in (2, 3, 4):
        got = mined(spark, rows, max_words=max_words, min_count=4, top=25)
        assert got == mined_plainly(rows, max_words, 4, 25)


def test_small_shards_and_crowded_cells_change_nothing(spark, monkeypatch):
    draw = random.Random(6)
    rows = [(" ".join(f"w{min(draw.getrandbits(4), draw.getrandbits(4))}" for _ in range(40)), "en") for _ in range(150)]
    want = mined(spark, rows, min_count=5)
    assert want == mined_plainly(rows, 3, 5, 2000)
    assert len(want) > 50
    batch = spark.createDataFrame(rows, "text string, lang string").toArrow().to_batches()[0]
    assert len(list(phrases.shards(iter([batch] * 3), limit=500))) == 3


def test_no_documents(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(None, None), ("", "en")]) == set()


def test_packed_cells_come_back():
    for cells in ([], [0], [65_535, 65_536], [3, 258, 300, 70_000, 262_143], range(0, 262_144, 7)):
        steps, step_bounds, bounds = phrases.pack_cells(np.array(cells, dtype=np.int64), 4)
        found = [(k << 16) + phrases.unpack_cells(steps[a:b]) for k, (a, b) in enumerate(zip(step_bounds[:-1], step_bounds[1:]))]
        assert np.concatenate(found).tolist() == list(cells)
        assert [len(x) for x in found] == np.diff(bounds).tolist()
