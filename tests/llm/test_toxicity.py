"""Toxicity scores on held-out labels, and on odd rows."""

from __future__ import annotations

import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd

from tests.conftest import data_dir
from tidemark.llm import toxicity
from tidemark.llm.shingles import prefix_hashes
from tidemark.llm.toxicity import _evidence, document_toxicity, score_toxicity
from tidemark.sources.inputs import read_input


def test_held_out_documents_are_told_apart(spark):
    scores = {r.doc_id: r for r in document_toxicity(spark, data_dir("sf0.1")).collect()}
    assert len(scores) == read_input(spark, data_dir("sf0.1"), "documents").count()
    labels = read_input(spark, data_dir("sf0.1"), "labels").where("toxic is not null").collect()
    held = [(r.toxic, scores[r.doc_id]) for r in labels if scores[r.doc_id].held_out]
    assert all(s.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, s in scores.items())
    hits = sum(t and s.predicted for t, s in held)
    assert hits / sum(t for t, _ in held) > 0.85
    assert hits / sum(s.predicted for _, s in held) > 0.85
    assert all(0 <= s.score <= 1 for _, s in held)


def test_no_spelling_of_the_model_is_lost():
    words = [f"w{i * 7919}" for i in range(20_000)]
    keys = np.unique(prefix_hashes(" ".join(words))[0])
    model = keys, np.ones(len(keys), dtype=np.float32)
    rows = pd.DataFrame({"doc_id": range(len(words)), "text": words})
    got, = _evidence(SimpleNamespace(value=[model, model]))(iter([rows]))
    # Every letter and the end of the word count 1.
    assert np.allclose(got["evidence"], [np.log1p(0.001 * np.expm1(len(w) + 1)) for w in words], rtol=1e-4)


def test_odd_rows(spark):
    # made-up texts and labels: nulls, blanks, repeated rows, labels without documents
    docs = spark.createDataFrame(
        [(i, ("rude gruff " if i % 3 == 0 else "") + "some words in between " * 5, "x")
         for i in range(60)] + [(None, "gruff", None), (61, None, ""), (62, " \n", ""), (1, "again", "")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(50)] + [(3, 0), (99, 1), (4, None),
                                                                               (None, 1)],
                                   "doc_id long, toxic int")
    got = score_toxicity(docs, labels).collect()
    assert len(got) == 64 and all(0 <= r.score <= 1 and r.held_out is not None for r in got)
    assert all(r.predicted == int(r.score >= 0.3) for r in got)
    assert {r.predicted for r in got if r.doc_id in (51, 54, 57)} == {1}
    assert {r.predicted for r in got if r.doc_id in (52, 53, 61, 62)} == {0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert {r.predicted for r in score_toxicity(docs, labels.limit(0)).collect()} == {0}


def test_filter_keeps_every_wanted_row(spark, monkeypatch):
    rows = spark.range(-3000, 9000).selectExpr("id AS doc_id", "'x' AS text")
    wanted = rows.where("doc_id % 7 = 0").select("doc_id")
    for most, least_dropped in ((2**19, 9000), (8, 0)):
        monkeypatch.setattr(toxicity, "MOST_BLOCKS", most)
        left = {r.doc_id for r in toxicity._likely_in(rows, wanted).collect()}
        assert {r.doc_id for r in wanted.collect()} <= left and len(left) <= 12000 - least_dropped
    assert toxicity._likely_in(rows, wanted.limit(0)).count() == 0
