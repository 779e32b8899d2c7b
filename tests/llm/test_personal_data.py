"""Personal data: the rules against plain patterns, the learned field, and masking."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tidemark.llm import personal_data as pd_
from tidemark.sources.inputs import read_input

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and pd_.passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a1209.@-_+ ()é\n", max_size=60))
def test_rules_equal_plain_patterns(text):
    assert pd_.rule_spans(text) == plain_spans(text)


def test_all_documents_and_long_runs(spark):
    docs = read_input(spark, data_dir("odd"), "documents")
    rows = pd_.find_personal_data(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(texts)
    found = 0
    for r in rows:
        assert [tuple(s) for s in r.rules] == plain_spans(texts[r.doc_id])
        assert {tuple(s) for s in r.rules} <= {tuple(s) for s in r.spans}
        found += len(r.rules)
    assert found > 20
    for run in ("1" * 100_000, "a" * 100_000, "1." * 50_000, "+1 " * 30_000, "@" * 50_000):
        pd_.find_spans(run, {("ip", "bias"): -9.0})


def test_field_learns_kinds_and_boundaries():
    # made-up contacts, for the test only
    passages = [f"user{i}.name@mail{i}.example.org" for i in range(30)] + [
        f"+1 (555) 01{i:02d}-{1000 + i}" for i in range(30)] + [f"10.{i}.3.{i}" for i in range(30)] + [
        f"order 12{i}4-55{i}1 of 2024" for i in range(30)] + ["4111 1111 1111 1111"]
    weights = pd_.fit_weights(passages)
    assert pd_.decode_spans("jo.li@mail7.example.org", weights) == [("email", 0, 23)]
    assert pd_.decode_spans("10.44.3.45", weights) == [("ip", 0, 10)]
    assert pd_.decode_spans("order 1299-5571 of 2023", weights) == []


def test_forms_beside_the_rules():
    # made-up numbers, for the test only
    weights = pd_.fit_weights([], pd_.example_passages())
    found = {"call (555) 010-1234": "(555) 010-1234", "020 7946 0958": "020 7946 0958",
             "pay 4111.1111.1111.1111.": "4111.1111.1111.1111", "ring 0171 234 5678 now": "0171 234 5678"}
    for text, number in found.items():
        assert [text[s:e] for _, s, e in pd_.find_spans(text, weights)[1]] == [number]
    for text in ("order 1299-5571 of 2023", "order 1234567890", "2024-03-12 10:22:33", "ISBN 978-3-16-148410-0",
                 "4111.1111.1111.1112", "invoice 2024-000123-77", "1,234,567,890"):
        assert pd_.find_spans(text, weights)[1] == [], text


def best_by_trying_all(size, segments, at=0):
    """The largest total score over all sequences of segments."""
    if at == size:
        return 0.0
    return max([best_by_trying_all(size, segments, at + 1)]
               + [score + best_by_trying_all(size, segments, end) for start, end, score in segments if start == at])


def test_chosen_spans_are_the_best_of_all_sequences():
    # made-up numbers, for the test only
    weights = pd_.fit_weights([], pd_.example_passages())
    for text in ("(555) 010-1234 020 7946 0958", "10.2.3.4 555-010-1234", "4111 1111 1111 1111 +1 (555) 010-1234"):
        size, found = pd_._segments(text)
        scored = [(i, j, max(sum(weights.get((k, x), 0.0) for x in features) for k in pd_.KINDS))
                  for i, j, _, _, features in found]
        total = {(s, e): score for (_, _, s, e, _), (_, _, score) in zip(found, scored)}
        chosen = sum(total[s, e] for _, s, e in pd_.decode_spans(text, weights))
        best = best_by_trying_all(size, [s for s in scored if s[2] > pd_.MARGIN])
        assert abs(chosen - best) < 1e-9 and chosen > 0


def test_masking_and_odd_rows(spark):
    # made-up contacts, for the test only
    docs = spark.createDataFrame([(1, "write to a.b@c.example now", "x", 3), (2, None, None, None), (3, "", "", 0),
                                  (None, "call +44 20 7946 0958.", "x", 1), (1, "plain words", "x", 2)],
                                 "doc_id long, text string, spans string, n_chars long")
    got = pd_.mask_personal_data(docs)
    assert got.schema.names == docs.schema.names
    assert [r.text for r in got.collect()] == ["write to <email> now", None, "", "call <phone>.", "plain words"]
    assert pd_.find_personal_data(docs.limit(0)).count() == 0
    assert [len(r.spans) for r in pd_.find_personal_data(docs).collect()] == [1, 0, 0, 1, 0]
