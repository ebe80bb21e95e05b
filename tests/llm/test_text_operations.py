"""Each operation against a plain version of itself, on small texts made up here.

The texts include nulls, empty ones, copies, and columns with clashing names."""

from __future__ import annotations

import os
import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from eventide.llm import benchmark_leaks, context_mixing, jaccard_join, language_id, license_scan, main_text, nearest_vectors, piece_codec, quality_lines, repeated_passages
from eventide.llm.membership import key_filter, may_hold
from eventide.llm.queries import piece_model
from eventide.session import shared_root

DOCS = "doc_id long, text string, id long, n string"


def _texts(seed: int = 1) -> list[str | None]:
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(300)]
    base = [" ".join(r.choices(words, k=r.randint(1, 120))) for _ in range(40)]
    near = [t + " more" for t in base[:10]]
    return [*base, *near, *base[:5], base[6] + "\n" + base[7] + base[6], None, "", "  ", "one", "ONE", "a b"]


def _frame(spark, texts):
    return spark.createDataFrame([(k, t, -k, "x") for k, t in enumerate(texts)], DOCS)


def test_pieces_equal_the_library_and_decode_back(spark):
    texts = [*_texts(), "▁ a▁", " x  y ", "\x00\n🙂"]
    ids = _frame(spark, texts).select("doc_id", "text", piece_codec.encode_pieces(spark, "text", piece_model()).alias("ids"))
    rows = ids.select("*", piece_codec.decode_pieces(spark, "ids", piece_model()).alias("back")).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in rows:
        assert r.ids == model.encode(r.text or "") and r.back == model.decode(r.ids)


def test_small_chunk_table_and_odd_ids_equal_the_library():
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    table, pieces = piece_codec.ChunkTable(model, places=3), piece_codec.PieceTexts(model)
    texts = pa.array([*_texts(), " x  y ", "\x00\n🙂", "   "])
    for _ in range(2):
        assert piece_codec.encode_texts(table, texts, True).to_pylist() == [model.encode(t or "") for t in texts.to_pylist()]
    # Made-up ids: unknown and control pieces, and bytes that form no character.
    r = random.Random(2)
    ids = [[r.choice([r.randrange(259), r.randrange(32_000), 35]) for _ in range(r.randrange(5))] for _ in range(2000)]
    assert pieces.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [model.decode(i) for i in ids]


def test_filters_stay_selective_with_many_keys(spark):
    keys = spark.range(3_000_000).select(F.xxhash64("id").alias("key"))
    found = key_filter(keys, "key")
    inside, outside = (spark.range(a, a + 20_000).select(F.xxhash64("id").alias("key")).toArrow()["key"].to_numpy() for a in (0, 3_000_000))
    assert may_hold(found, inside).all() and may_hold(found, outside).mean() < 0.03


def test_components_equal_all_pairs(spark):
    texts = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(_frame(spark, texts), size=3, percent=90).collect()}
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()} for w in words]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_packed_sets_come_back():
    for n in (1, 2, 5000):
        grams = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n))
        packed = pa.scalar(jaccard_join._packed(grams), pa.binary())
        assert np.array_equal(jaccard_join._unpacked(packed), np.sort(grams & ((1 << 48) - 1)))


def test_repeats_leave_only_their_runs_in_the_shared_folder(spark):
    folder = f"{shared_root(spark).removeprefix('file:')}/eventide/saved"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    cut = repeated_passages.remove_repeats(_frame(spark, _texts()), length=30)
    assert len(set(os.listdir(folder)) - before) == 1 and cut.where("n_removed > 0").count()


def test_repeated_passages_equal_a_count_of_all_windows(spark):
    texts, length = _texts(), 40
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[k : k + length] for t in raw for k in range(len(t) - length + 1))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.row.n) for r in repeated_passages.remove_repeats(_frame(spark, texts), length=length).collect()}
    for k, t in enumerate(raw):
        gone = {p for s in range(len(t) - length + 1) if count[t[s : s + length]] > 1 for p in range(s, s + length)}
        assert got[k] == (bytes(b for p, b in enumerate(t) if p not in gone), len(gone), "x")


def test_texts_are_cut_slice_by_slice():
    texts = pa.array(["a" * 300_000, None, "b" * 300_000, "xyz"])
    runs = pa.array([[{"first": 0, "last": 9}], None, None, [{"first": 1, "last": 1}]], pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()})))
    found = [part.to_pylist() for part in repeated_passages.cut_slices(texts, runs, length=1)]
    assert [[(len(r["kept"]), r["n_spans"]) for r in part] for part in found] == [[(299_990, 1), (0, 0)], [(300_000, 0), (2, 1)]]
    assert found[1][1]["kept"] == b"xz"


def test_leaks_are_found_in_another_order(spark):
    item = "the quick brown fox jumps over one lazy dog while ten small birds sing very loud songs"
    w = item.split()
    texts = [item.upper(), " ".join(w[8:]) + ". Then, " + " ".join(w[:8]), "the quick brown fox", None, "", " ".join(w[::-1])]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    rows = benchmark_leaks.find_leaks(_frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.n_tiles) for r in rows} == {(0, 7, 1), (1, 7, 2)}


def test_languages_and_texts_without_letters(spark):
    known = spark.createDataFrame([("the thing and the other thing", "en"), ("der die das und nicht", "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language_id.train(known)
    got = _frame(spark, ["the other", "und nicht die", None, "", "12 !"]).select(language_id.identify(model, "text").alias("r")).select("r.*").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und"]
    none = language_id.train(known.where("false"))
    assert _frame(spark, ["a"]).select(language_id.identify(none, "text").alias("r")).first().r.lang_pred == "und"


def test_code_lengths_are_those_of_a_distribution():
    model = language_id.build_model(["x"], np.array(["x"] * 3), np.array([98, 98 * 257 + 99, 99]), np.array([3, 2, 1]))
    size = round(len(model.bits) ** (1 / 3))
    chance = np.exp2(-model.bits[:, 0].astype(float)).reshape(size, size, size)[:, :, 1:]
    assert (np.abs(chance.sum(axis=2) - 1) < 1e-5).all()


def test_marginals_equal_a_sum_over_all_labellings():
    scores, links = np.array([0.3, -1.2, 0.8, 2.0]), np.array([[0.5, -0.2], [0.1, 0.9]])
    got, _ = quality_lines.marginals(scores, links, np.array([0, 0, 0, 1]))
    weight = {y: np.exp(sum(s for s, l in zip(scores, y) if l) + links[y[0], y[1]] + links[y[1], y[2]]) for y in np.ndindex(2, 2, 2)}
    want = [sum(w for y, w in weight.items() if y[k]) / sum(weight.values()) for k in range(3)]
    assert np.allclose(got, [*want, 1 / (1 + np.exp(-2.0))])


def test_quality_of_odd_texts_and_without_labels(spark):
    labels = [(t, int(k % 2)) for k in range(30) for t in [("good words here. " if k % 2 else "BAD!! BAD!! ") * (k + 1)]]
    model = quality_lines.train(spark.createDataFrame([*labels, (None, 1)], "text string, quality int"))
    got = [r[0] for r in _frame(spark, ["good words here.", "BAD!! BAD!!", None, "", "\n"]).select(quality_lines.quality(model, "text")).collect()]
    assert got[0] > 0.5 > got[1] and got[2] == got[3] == got[4] == model.prior
    empty = quality_lines.train(spark.createDataFrame([], "text string, quality int"))
    assert quality_lines.quality_scores(empty, pa.array(["a", None])).tolist() == [0.5, 0.5]


def test_language_model_counts_and_spelling(spark):
    texts = _texts()
    rows = context_mixing.score_texts(_frame(spark, texts), F.col("doc_id") % 3 != 0).collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    count = Counter(w for k, t in enumerate(tokens) if k % 3 for w in t)
    total = sum(count.values()) + len(count) + 1
    for r in rows:
        assert np.isclose(r.base_score, sum(np.log10((count[w] + 1) / total) for w in tokens[r.doc_id]))
        assert r.n_known == sum(count[w] > 0 for w in tokens[r.doc_id]) and r.score < 0
    assert len(rows) == len(texts)


def test_letters_share_one_probability():
    """In any context, the chances of all letters that could follow add up to one."""
    r = np.random.default_rng(3)
    code = context_mixing.LetterCode.of(r.integers(0, 10_000, 256))
    evidence = r.integers(0, 1 << 16, context_mixing._PREDICTORS << context_mixing._SLOT_BITS).astype(np.uint16)
    each = np.arange(256)
    contexts = np.tile(r.integers(1, 1 << 60, (context_mixing._PREDICTORS, 1)).astype(np.uint64), 256)
    bits = context_mixing.word_bits(code, evidence, context_mixing.new_mixer(), context_mixing.Spelled(each.astype(np.uint8), contexts, each, each))
    assert np.isclose(np.exp2(-bits).sum(), 1, atol=1e-4)


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    # Made-up texts of two vocabularies: after a word of one, others of the same are likelier.
    r = np.random.default_rng(4)
    words = [[f"{start}{k}" for k in range(60)] for start in ("the", "der")]
    texts = [" ".join(r.choice(words[k % 2], 80)) for k in range(400)]
    found = context_mixing.score_texts(_frame(spark, texts).repartition(3), F.col("doc_id") % 5 != 0, mixer_share=2).where("doc_id % 5 = 0").collect()
    assert len(found) == 80 and all(x.score > x.base_score for x in found)


def test_all_training_texts_teach_the_mixer(spark, monkeypatch):
    taught, train = [], context_mixing.train_mixer
    monkeypatch.setattr(context_mixing, "train_mixer", lambda learned, model: taught.append(learned.count()) or train(learned, model))
    context_mixing.score_texts(spark.range(50).selectExpr("id as doc_id", "concat('text ', id) as text"), F.col("doc_id") % 5 != 0)
    assert taught == [40]


def test_language_model_of_repeated_rows_clashing_columns_and_nothing_to_learn(spark):
    rows = [("a", "one two"), ("a", "one two"), (None, "one"), ("b", None), ("c", "")]
    frame = spark.createDataFrame(rows, "doc_id string, text string").withColumn("row", F.lit(1)).withColumn("n", F.lit("x"))
    got = context_mixing.score_texts(frame, F.lit(True)).collect()
    count = {"one": 3, "two": 2, None: 5}
    base = lambda text: sum(np.log10((count[w] + 1) / (10 + 3 + 1)) for w in [*(text or "").split(), None])
    assert sorted((x.doc_id or "", round(x.base_score, 9)) for x in got) == sorted((k or "", round(base(t), 9)) for k, t in rows)
    assert {x.n_known for x in context_mixing.score_texts(frame, F.lit(False)).collect()} == {0}
    assert context_mixing.score_texts(frame.limit(0), F.lit(True)).count() == 0


def test_main_text(spark):
    page = "<title>t</title><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two <b>three</b></article><footer>f</footer>"
    plain = "<p>Menu</p><p>{}</p><p>Imprint</p>"
    rows = [(1, "http://h/a", page), (2, "http://h/b", plain.format("first")), (3, "http://h/c", plain.format("second")), (4, None, None), (5, "", "")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none two three", 2: "first", 3: "second", 4: "", 5: ""}


def test_main_text_of_copies_and_odd_markup(spark):
    plain = "<p>Menu</p><p>{}</p><p>Imprint</p>"
    rows = [(k, f"http://h/a?id={k}", plain.format("same")) for k in range(5)] + [(5, "http://h/b", plain.format("other"))]
    rows += [(6, "http://i/a", "<article>card</article><div>story</div>"), (7, "http://j/a", "<div class='content has-sidebar'><p>text</p></div>"), (8, "http://k/a", "<p class='notice'>ad<p>text<div>more</div>")]
    rows += [(9, "http://l/a", "<article><p>one</p><p>Follow us</p></article>"), (10, "http://l/b", "<article><p>two</p><p>Follow us</p></article>")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(5), "same"), 5: "other", 6: "card\nstory", 7: "text", 8: "text\nmore", 9: "one", 10: "two"}


def test_nearest_vectors_with_ties_and_unusable_ones(spark):
    r = np.random.default_rng(1)
    rows = [(k, v.tolist()) for k, v in enumerate(r.normal(size=(200, 6)).astype(np.float32))]
    rows += [(200 + k, rows[3][1]) for k in range(30)] + [(300, None), (301, [0.0] * 6), (302, [None] * 6), (303, [float("nan")] * 6), (304, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for x in nearest_vectors.nearest(frame, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append(x.vec_id)
    good = {k: np.array(v, float) for k, v in rows[:230]}
    want = {q: sorted((k for k in good if k != q), key=lambda k: (-(good[q] * good[k]).sum(), k))[:7] for q in good if q % 20 == 0}
    assert got == want


def test_nearest_vectors_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_COMPONENTS", 200)
    r = np.random.default_rng(2)
    rows = [(k, r.integers(-3, 4, 4 + k % 2).astype(float).tolist()) for k in range(1, 400)] + [(None, [1.0] * 4)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(frame, F.col("vec_id") % 10 == 0, k=3).orderBy("query_id", "rank").collect()
    good = {k: np.array(v) for k, v in rows[:-1] if any(v)}
    want = []
    for q in sorted(k for k in good if k % 10 == 0):
        near = sorted((-float(good[q] @ good[k]), k) for k in good if k != q and len(good[k]) == len(good[q]))
        want += [(q, rank, k, -s) for rank, (s, k) in enumerate(near[:3], 1)]
    assert [tuple(x) for x in found] == want
    assert nearest_vectors.nearest(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_long_texts_teach_quality_in_several_chains():
    owner = np.repeat([0, 1, 4], [3, 2 * quality_lines.CHAIN_LINES + 1, 1])
    assert np.bincount(quality_lines.chains(owner)).tolist() == [3, quality_lines.CHAIN_LINES, quality_lines.CHAIN_LINES, 1, 1]


def test_licences_match_all_notices_compared(spark):
    texts = ["x\nLICENSED under the Apache license version 2.0", "Released under the MIT License.", "no licence here", None, "", "Licensed under CC BY-NC 4.0."]
    got = {(r.doc_id, r.line, r.license) for r in license_scan.find_notices(spark, _frame(spark, texts)).collect()}
    assert got == {(0, 2, "Apache-2.0"), (1, 1, "MIT"), (5, 1, "CC-BY-NC-4.0")}


def test_wrapped_and_embedded_licences_are_found(spark):
    mit, bsd = (max((n for name, n in license_scan.NOTICES if name == wanted), key=len) for wanted in ("MIT", "BSD-2-Clause"))
    header = (
        "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version. */\nint main() { return 0; }"
    )
    texts = ["My tool\n\n" + textwrap.fill(mit, 70), mit, textwrap.fill(bsd, 60) + "\nmore text", header, "Copyright (c) 2021 X. Released under the MIT License. Have fun with it.", "Licensed under the Apache License, Version 1.1, as a whole"]
    got = [(r.doc_id, r.line, r.license) for r in license_scan.find_notices(spark, _frame(spark, texts)).collect()]
    assert sorted(got) == [(0, 3, "MIT"), (1, 1, "MIT"), (2, 1, "BSD-2-Clause"), (3, 1, "GPL-3.0"), (4, 1, "MIT")]
