"""Segmentation against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tidemark.llm import subwords
from tidemark.sources.inputs import read_input

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)
VOCABULARY = subwords.Vocabulary.load(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)


def plain(text: str) -> list[int]:
    return subwords.Encoder(VOCABULARY, dropout=0).encode([text])[0].tolist()


def test_without_dropout_equals_the_library(spark):
    docs = [r.text for r in read_input(spark, data_dir("sf0.001"), "documents").collect()]
    made_up = ["a", " ", "   b  ", "x\n\ty", "é‍\U0001f600", "中文" * 60, "ab" * 500]
    for text in docs + made_up:
        assert plain(text) == LIBRARY.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" ▁abetion\n\x00"), st.characters(codec="utf-8")),
               max_size=90), st.integers(0, 50), st.sampled_from([0.0, 0.1, 0.6, 1.0]))
def test_every_segmentation_decodes_to_the_text(text, seed, dropout):
    ids = subwords.Encoder(VOCABULARY, seed, dropout).encode([text])[0]
    assert VOCABULARY.decode(ids.tolist()) == text


def test_seeds_vary_the_segmentation_and_repeat_it():
    text = "international understanding of transportation " * 3
    cuts = [tuple(subwords.Encoder(VOCABULARY, seed, 0.2).encode([text])[0]) for seed in range(10)]
    assert len(set(cuts)) > 5
    assert cuts[3] == tuple(subwords.Encoder(VOCABULARY, 3, 0.2).encode([text])[0])


def test_every_occurrence_of_a_word_is_cut_anew(spark):
    docs = spark.createDataFrame([(i, "international " * 5) for i in range(40)], "doc_id long, text string")
    rows = subwords.encode_documents(docs, MODEL).collect()
    assert all(r.lossless for r in rows)
    assert len({tuple(r.token_ids) for r in rows}) > 30
    ids = subwords.Encoder(VOCABULARY).encode(["international " * 500])[0].tolist()
    assert len(set(VOCABULARY.pieces[i] for i in ids)) > 20


def test_remembered_ways_equal_an_agenda_for_each_occurrence(monkeypatch, spark):
    texts = [r.text for r in read_input(spark, data_dir("sf0.001"), "documents").limit(20).collect()]
    quick = subwords.Encoder(VOCABULARY, 5, 0.3).encode(texts, list(range(len(texts))))
    monkeypatch.setattr(subwords, "LONG_UNIT", 0)
    slow = subwords.Encoder(VOCABULARY, 5, 0.3).encode(texts, list(range(len(texts))))
    assert all(np.array_equal(a, b) for a, b in zip(quick, slow))


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_long_and_short_units_follow_one_agenda(monkeypatch, dropout):
    words = ["supercalifragilistic" * 3, "thhehe", "a", "中文" * 20]
    short = [subwords.Encoder(VOCABULARY, 5, dropout).encode([w])[0] for w in words]
    monkeypatch.setattr(subwords, "LONG_UNIT", 0)
    long = [subwords.Encoder(VOCABULARY, 5, dropout).encode([w])[0] for w in words]
    assert all(np.array_equal(a, b) for a, b in zip(short, long))


def test_odd_rows(spark):
    # made-up texts: nulls, blanks, a very long word, repeated rows
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, " \n ", 1), (None, "ab" * 50_000, 1),
                                  (4, "same", 1), (4, "same", 1)], "doc_id long, text string, token_ids int")
    rows = subwords.encode_documents(docs, MODEL).collect()
    assert len(rows) == 6 and all(r.lossless and r.n_tokens == len(r.token_ids) for r in rows)
    assert [r.n_tokens for r in rows if r.doc_id in (1, 2)] == [0, 1]
    assert subwords.encode_documents(docs.limit(0), MODEL).count() == 0
    whole = subwords.encode_documents(read_input(spark, data_dir("odd"), "documents"), MODEL)
    assert whole.where("not lossless").count() == 0


def test_merges_are_drawn_only_when_their_turn_comes(monkeypatch):
    # made-up words, all different
    text = " ".join(f"{a}{b}ation" for a in ("inter", "trans", "under", "con") for b in ("form", "port", "stand", "nect"))
    hashed = []
    spread = subwords.mix
    monkeypatch.setattr(subwords, "mix", lambda x: hashed.append(x.size) or spread(x))
    ids = subwords.Encoder(VOCABULARY).encode([text] * 50, list(range(50)))
    merges = 50 * (len(text) + 1) - sum(map(len, ids))
    # Two values for each turn, of which a tenth skips its merge, and one for each word and text.
    assert sum(hashed) < 2 * merges / 0.85 + 50 * 17 + 1
