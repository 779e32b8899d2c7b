"""Near-duplicate groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from tests.conftest import data_dir
from tidemark.llm import near_duplicates as nd
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import shingle_hashes
from tidemark.sources.inputs import read_input


def plain_groups(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """(doc_id, set size, lowest reachable doc_id) by comparing every two texts."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    holders: dict = {}
    for i, own in enumerate(sets):
        for s in own:
            holders.setdefault(s, []).append(i)
    for i, own in enumerate(sets):
        for j in {j for s in own for j in holders[s] if j < i}:
            both = len(own & sets[j])
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                root[top(i)] = top(j)
    lowest: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[top(i)] = min(doc_id, lowest.get(top(i), doc_id))
    return [(doc_id, len(sets[i]), lowest.get(top(i))) for i, (doc_id, _) in enumerate(rows)]


def found_groups(df) -> list[tuple]:
    return [(r.doc_id, r.n_shingles, r.component_id) for r in df.collect()]


def order(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v or 0) for v in r))


def test_groups_equal_a_plain_comparison_on_all_documents(spark):
    for scale in ("sf0.01", "odd"):
        docs = read_input(spark, data_dir(scale), "documents")
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        assert order(found_groups(nd.near_duplicates(docs))) == order(plain_groups(rows))


def test_odd_rows(spark):
    # made-up texts: nulls, blanks, short texts, repeated rows and ids, a missing id
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (5, "one  TWO"),
            (6, long), (7, long + " tail"), (7, "other words stand here now ok"), (None, long),
            (None, "no document has this text but one"), (8, "one two"), (9, "É two"), (10, "é two")]
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows],
                                 "doc_id long, text string, n_shingles int, digest string")
    got = found_groups(nd.near_duplicates(docs))
    assert order(got) == order(plain_groups(rows))
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_large_group_of_edited_copies_in_blocks(spark, monkeypatch):
    """Links across blocks count like links within one."""
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 40)
    dice = random.Random(4)
    base = [f"w{dice.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(dice.randrange(6)):
            words[dice.randrange(len(words))] = f"x{dice.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert order(found_groups(nd.near_duplicates(docs))) == order(plain_groups(rows))


def test_share_of_equal_coordinates_estimates_similarity():
    words = [f"v{i}" for i in range(2004)]
    one = shingle_hashes(" ".join(words[:1804]))
    two = shingle_hashes(" ".join(words[200:2004]))
    true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
    assert abs(np.mean(nd.signature(one) == nd.signature(two)) - true) < 0.2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 130)}}
