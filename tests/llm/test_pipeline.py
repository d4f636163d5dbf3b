"""The corpus pipeline on a small made-up corpus with one planted case for each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, score double, _row string, doc string, kept boolean"


def prose(pick, n):
    """Invented words, all different enough that no two texts are near copies."""
    return " ".join("".join(pick.choice("bcdfglmnprst") + pick.choice("aeiou") for _ in range(pick.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, pick = str(tmp_path_factory.mktemp("corpus")), random.Random(3)
    texts = {i: prose(pick, 80) for i in range(200)}
    for i in range(0, 60, 2):
        texts[i] += " vilescum hatemonger"  # stands for toxic words
    passage = prose(pick, 40)
    texts |= {300: texts[101], 301: None, 302: "", 303: "too short", 304: f"{prose(pick, 60)} {passage} {prose(pick, 60)}"}
    rows = [(i, t, "en", "web", 9.0, "own", "own", False) for i, t in texts.items()] + [(None, prose(pick, 90), None, None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60 and i % 2 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_case_and_keeps_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = {None, *range(1, 60, 2), *range(60, 200)}
    dropped = [{301, 302, 303}, set(range(0, 60, 2)), {101, 300}, {304}]
    for (name, stage), gone in zip(corpus_pipeline.STAGES, dropped):
        left = stage(spark, docs, corpus).checkpoint()
        assert left.columns == docs.columns, name
        lost = {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()}
        assert lost <= gone and len(lost) == (1 if name == "near-duplicates" else len(gone)), (name, lost)
        assert left.where("score != 9 or _row != 'own' or doc != 'own' or kept").count() == 0
        docs = left
    # Either of the two copies may stay.
    left = lambda rows: sorted(101 if r.doc_id == 300 else r.doc_id or -1 for r in rows.collect())
    assert left(docs) == left(corpus_pipeline.run(spark, corpus)) == sorted(i or -1 for i in clean)
