"""Targets against plain resharing, and words taken against targets."""

from __future__ import annotations

from collections import defaultdict

from tests.conftest import data_dir
from tidemark.llm.source_mix import mix_sources
from tidemark.sources.inputs import read_input


def plain_targets(sizes: dict) -> dict:
    """Share by weight, cap, and reshare the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        rest = sum(weight[s] for s in order if s not in capped)
        share = {s: left * weight[s] / rest for s in order if s not in capped}
        above = {s: 3 * sizes[s] for s in share if share[s] > 3 * sizes[s]}
        if not above:
            return {**capped, **share}
        capped |= above


def check(rows, texts):
    assert sorted(r.size for r in rows) == sorted(len((t or "").encode().split()) for t in texts.values())
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        s = sources[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        largest[s] = max(largest[s], r.size)
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert all(r.source_size == sizes[sources[r.doc_id]] for r in rows)
    for s, t in plain_targets(dict(sizes)).items():
        assert abs(t - target[s]) < 1e-6 * max(1, t)
        assert abs(taken[s] - t) <= largest[s] / 2 + 1e-6


sources: dict = {}


def test_words_taken_meet_the_targets(spark):
    for scale in ("sf0.01", "odd", "sf0.1"):
        docs = read_input(spark, data_dir(scale), "documents")
        texts = {r.doc_id: r.text for r in docs.collect()}
        sources.clear()
        sources.update({r.doc_id: r.source for r in docs.collect()})
        rows = mix_sources(docs).collect()
        check(rows, texts)
        assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_odd_rows(spark):
    # made-up documents: nulls in every column, blank texts, repeated rows, a tiny source
    docs = spark.createDataFrame(
        [(1, "a b c", None, 9), (2, None, "x", 9), (3, " \n", "x", 9), (None, "one two", "y", 9),
         (4, "w " * 5000, "z", 9), (4, "w " * 5000, "z", 9), (5, "w " * 40, "z", 9), (6, "", "", 9)],
        "doc_id long, text string, source string, size long")
    rows = mix_sources(docs).collect()
    assert len(rows) == 8 and all(0 <= r.taken <= 3 * r.size for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0
    blank = mix_sources(docs.where("doc_id in (2, 3)")).collect()
    assert [(r.size, r.target, r.taken) for r in blank] == [(0, 0, 0), (0, 0, 0)]
