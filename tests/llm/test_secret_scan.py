"""Secret spans against plain patterns, and entropy against its definition."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import secret_scan as ss
from tidemark.sources.inputs import read_input


def plain_spans(text):
    out = []
    for m in re.finditer(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", text):
        if len(m[1]) >= 6:
            out.append((m.start(), 0, m.end()))
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_rules_on_all_documents(spark):
    for scale in ("sf0.01", "odd"):
        docs = read_input(spark, data_dir(scale), "documents")
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        rows = ss.find_secrets(docs).collect()
        assert len(rows) == len(texts) and sum(len(r.rules) for r in rows) > 10
        for r in rows:
            assert [tuple(s) for s in r.rules] == plain_spans(texts[r.doc_id])
            assert {tuple(s) for s in r.rules} <= {tuple(s) for s in r.spans}


def test_odd_rows(spark):
    # made-up credentials, for the test only
    texts = [None, "", "é token=secret=abcdefgh token: token: abcdefg", "API_KEY = 'short' passwd:\"longenough\"",
             "AKIA" + "Z9" * 8 + " " + "ab12" * 6 + "g", "x" * 100_000, "ab1" * 30_000,
             "key qT7xZ2mK9pL4vN8wR3sB6yD1 end", "path usr/share/lib/python/site/packages1",
             "id 123e4567-e89b-12d3-a456-426614174000", "ſecret=abcdefgh toKen=abcdefgh"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rules int")
    rows = {r.doc_id: r for r in ss.find_secrets(docs).collect()}
    for i, t in enumerate(texts):
        assert [tuple(s) for s in rows[i].rules] == plain_spans(t or ""), t
    assert [tuple(s) for s in rows[7].spans] == [(4, 3, 28)]
    assert rows[8].spans == rows[9].spans == []
    assert ss.find_secrets(docs.limit(0)).count() == 0


def test_entropy_of_sliding_windows(spark):
    texts = ["aaaaaaaaaaaaaaaaaaaaaaaaabcdefgh", "qT7xZ2mK9pL4vN8wR3sB6yD1", "abcabcabcabcabcabcabcabc"]
    for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
            "t", ss.window_entropy(F.col("t")).alias("bits")).collect():
        true = max(-sum(n / 20 * math.log2(n / 20) for n in Counter(r.t[i:i + 20]).values())
                   for i in range(len(r.t) - 19))
        assert abs(r.bits - true) < 1e-9
