"""The corpus pipeline on odd, repeated and no documents. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, target string, n_words string, language string, confidence string"


def document(i, text, lang="en", source="web"):
    return (i, text, lang, source, 0, "size", "target", "words", "language", "confidence")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    words = "the of and to in is that it for was with as his on be at by had are but from or have an they which".split()
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "ly", "s"]) for _ in range(120)) for _ in range(12)]
    passage = " ".join(f"shared{i}" for i in range(50))
    rows = [document(i, t, source=f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [document(i, texts[0]) for i in range(20, 25)]
    rows += [document(30, f"{texts[1][:300]} {passage}"), document(31, f"{passage} {texts[2][:300]}")]
    rows += [document(40, None, None, None), document(41, ""), document(None, texts[3] + " more"), rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_columns_and_documents(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").checkpoint()
        assert kept.dtypes == docs.dtypes, name
        rows = kept.collect()
        assert rows and all(tuple(r[5:]) == ("size", "target", "words", "language", "confidence") for r in rows), name
        assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows), name
        texts = [r["text"] or "" for r in rows]
        if name == "near duplicates":
            assert {r["doc_id"] for r in rows} >= {1, 2, 30, 31} and len({0, 20, 21, 22, 23, 24} & {r["doc_id"] for r in rows}) == 1
        if name == "repeated passages":
            assert len(rows) == docs.count() and not any("shared" in t for t in texts)


def test_all_stages_handle_an_empty_table(spark, docs):
    left = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, "").checkpoint()
        assert left.count() == 0
