"""Manifests against a plain recursive tree."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import manifest
from tidemark.sources.inputs import read_input


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of nodes and the steps of each."""
    steps = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for i in members[own]:
                    steps[i].append(("".join(nodes[k] for k in run if k < own), "".join(nodes[k] for k in run if k > own)))
        members = [[i for own in run for i in members[own]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], steps


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = tree([leaf(r) for r in groups[name]])
    root, above = tree([trees[name][0] for name in names])
    out = []
    for name, upper in zip(names, above):
        for row, lower in zip(groups[name], trees[name][1]):
            altered = leaf((*row[:4], (row[4] or "").replace("\n", "")))
            for left, right in lower + upper:
                altered = digest(left, altered, right)
            out.append((row[0], row[1], leaf(row), trees[name][0], root, digest(*[a + b for a, b in lower + upper]),
                        root, altered))
    return out


def proofs(docs) -> list[tuple]:
    """Manifest rows with the roots that each row and a copy without line breaks lead to."""
    altered = manifest.row_digest(*COLUMNS[:-1], F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit("")))
    found = manifest.manifest(docs, "source", "doc_id", COLUMNS, {"altered": altered})
    return [tuple(r) for r in found.select(
        "doc_id", "source", "digest", "subroot", "root", manifest.path_digest(F.col("path")),
        manifest.fold(F.col("digest"), F.col("path")), manifest.fold(F.col("altered"), F.col("path"))).collect()]


def order(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_document(spark, scale):
    docs = read_input(spark, data_dir(scale), "documents")
    rows = [tuple(r) for r in docs.select(COLUMNS).collect()]
    assert sorted(proofs(docs), key=order) == sorted(plain_manifest(rows), key=order)


def test_a_large_group_and_odd_rows(spark):
    rows = [(i * 7, "hot", None, i, f"text\n{i}") for i in range(2500)] + [(5, "hot", "en", 1, "same\n")] * 40
    rows += [(None, None, None, None, None), (1, "", "en", 0, ""), (1, "", "en", 0, ""), (2, "one", "en", 1, "é\n")]
    docs = (spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
            .selectExpr("*", "'x' as digest", "1 as place").repartition(7))
    assert sorted(proofs(docs), key=order) == sorted(plain_manifest(rows), key=order)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(3, "a", "x")], "doc_id long, source string, text string")
    (row,) = manifest.manifest(docs, "source", "doc_id", ["doc_id", "text"]).collect()
    assert row.digest == row.subroot == row.root == digest("1:31:x") and row.path == []
    assert manifest.manifest(docs.limit(0), "source", "doc_id", ["doc_id", "text"]).count() == 0
