"""The stages from documents to training text, on small tables made up here."""

from __future__ import annotations

import random

import corpus_pipeline
import sentencepiece
from eventide.llm.queries import piece_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, letters: str, n: int = 80) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=6)) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(k, t, lang, "web", len(t or "")) for k, t, lang in rows], DOCS)


def test_a_repeated_delivery_keeps_one_row(spark):
    r = random.Random(3)
    one, two, three = (" ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(3))
    rows = [(5, one), (5, one), (5, two), (4, three + " more"), (9, three), (9, three)]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
        assert sorted((d.doc_id, d.text) for d in docs.collect()) == sorted([(5, one), (5, two), (4, three + " more")])


def test_texts_without_a_language_go(spark):
    rows = [(k, _words(k, "abcde" if k % 2 else "uvwxyz"), "en" if k % 2 else "de") for k in range(20)]
    odd = [(20, None, "en"), (21, "", "en"), (22, "12 34 -- 5", None)]
    kept = corpus_pipeline.keep_known_languages(spark, _documents(spark, rows + odd), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(d.doc_id for d in kept.collect()) == list(range(20))


def test_documents_with_benchmark_items_go(spark, workdir):
    item, clean = _words(1, "abcdefgh", 30), _words(2, "abcdefgh")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = _documents(spark, [(1, f"before {item} after", "en"), (2, clean, "en"), (3, None, "en"), (4, " ".join(item.split()[:8]), "en")])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, workdir)
    assert sorted(d.doc_id for d in kept.collect()) == [2, 3, 4]


def test_token_ids_are_those_of_the_library(spark):
    texts = ["Some words, twice: some words.", "", None, "two\n\nlines  and spaces"]
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    got = corpus_pipeline.encode_documents(spark, _documents(spark, [(k, t, "en") for k, t in enumerate(texts)]), "").orderBy("doc_id").collect()
    assert [r.ids for r in got] == [model.encode(t or "") for t in texts]
    assert [(r.n_tokens, r.exact) for r in got] == [(len(model.encode(t or "")), None if t is None else model.decode(model.encode(t)) == t) for t in texts]


def test_encoding_and_decoding_do_not_share_a_task(spark):
    found = corpus_pipeline.encode_documents(spark, _documents(spark, [(1, "some words", "en")]), "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.first().exact
