"""Text statistics against a plain count, and outliers against labels and numpy."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tests.conftest import data_dir
from tidemark.llm import quality_rules as qr
from tidemark.sources.inputs import read_input


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_of_all_documents(spark):
    for scale in ("sf0.01", "odd"):
        docs = read_input(spark, data_dir(scale), "documents")
        texts = {r.doc_id: r.text for r in docs.collect()}
        rows = qr.judge_quality(docs).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert tuple(r)[1:6] == plain_statistics(texts[r.doc_id])
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert not (r.base_failed and r.kept)


def test_odd_rows(spark):
    # made-up texts: nulls, blanks, repeats at the edges, other white space
    texts = [None, "", " \n\t", "a b c", "a a a a", "a b c a b c", "x y z\n\n x y z\r\n", "a\nb\na\n",
             "w " * 30_000, "a b c d a b c e b c d"]
    docs = spark.createDataFrame([(i, t, None, "s", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: tuple(r)[1:6] for r in qr.judge_quality(docs).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}
    assert qr.judge_quality(docs.limit(0)).count() == 0


def test_outliers_are_found_and_clean_documents_kept(spark):
    rows = {r.doc_id: r for r in qr.judge_quality(read_input(spark, data_dir("sf0.1"), "documents")).collect()}
    labels = read_input(spark, data_dir("sf0.1"), "labels").where("quality is not null").collect()
    clean = [rows[r.doc_id] for r in labels if r.quality == 1 and not rows[r.doc_id].base_failed]
    assert np.mean([r.kept for r in clean]) > 0.99


def test_distances_of_a_contaminated_sample(spark):
    dice = np.random.default_rng(3)
    usual = dice.multivariate_normal([5, 1, 0, 1], np.diag([1, .2, .3, .1]) + 0.05, size=900)
    odd = dice.normal([5, 9, 6, 1], 0.2, size=(100, 4))
    data = [(i, "g", *map(float, v)) for i, v in enumerate(np.concatenate([usual, odd]))]
    rows = qr.robust_distances(spark.createDataFrame(data, ["doc_id", "group", *qr.AXES])).collect()
    inverse = np.linalg.inv(np.cov(usual.T))
    for r in rows:
        v = np.array([r[a] for a in qr.AXES]) - usual.mean(axis=0)
        assert (r.distance > qr.LIMIT) == (r.doc_id >= 900)
        assert r.doc_id >= 900 or abs(r.distance - v @ inverse @ v) < 0.35 * (v @ inverse @ v) + 0.5


def test_small_groups_are_measured_by_wider_ones(spark):
    dice = np.random.default_rng(5)
    usual = dice.normal([5, 1, 0, 1], 0.3, size=(200, 4))
    data = [("large", "en", "", 0, *map(float, v)) for v in usual]
    for group, language in (("small", "en"), ("rare", "xx")):
        data += [(group, language, "", 0, 5.0, 1.0, 0.0, 1.0), (group, language, "", 1, 5.0, 9.0, 6.0, 1.0)]
    rows = spark.createDataFrame(data, ["group", "language", "corpus", "odd", *qr.AXES])
    got = qr.robust_distances(rows, ("language", "corpus")).collect()
    assert len(got) == len(data) and all((r.distance > qr.LIMIT) == bool(r.odd) for r in got)


def test_every_text_within_the_limits_is_judged(spark):
    for scale in ("sf0.1", "odd"):
        rows = qr.judge_quality(read_input(spark, data_dir(scale), "documents")).where("not base_failed")
        assert rows.where("distance = 0").count() == 0
