"""Neighbours against brute force, and the curve's own properties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm.nearest_vectors import embedding_neighbours, hilbert_index, nearest_vectors
from tidemark.sources.inputs import read_input


def brute(rows, k=20):
    good = {r.vec_id: np.array(r.embedding, dtype=float) for r in rows if r.embedding
            and None not in r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding)}
    ids = np.array(sorted(good))
    vectors = np.stack([good[i] for i in ids])
    out = {}
    for q in ids[ids % 20 == 0]:
        score = np.einsum("ij,ij->i", np.broadcast_to(good[q], vectors.shape), vectors)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def test_recall_and_scores(spark):
    for scale in ("sf0.1", "odd"):
        true = brute(read_input(spark, data_dir(scale), "embeddings").collect())
        got: dict = {}
        for r in sorted(embedding_neighbours(spark, data_dir(scale)).collect(), key=lambda r: (r.query_id, r.rank)):
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert got.keys() == true.keys() and all(len(v) == 20 for v in got.values())
        hits = [len({i for i, _ in got[q]} & {i for i, _ in true[q]}) / 20 for q in true]
        assert np.mean(hits) >= 0.9
        assert all(v == sorted(v, key=lambda p: (-p[1], p[0])) for v in got.values())


def test_odd_rows(spark):
    # made-up vectors: copies, nulls, zeros, non-finite values, repeated ids
    rows = [(i, [1.0, 2.0, float(i % 3)]) for i in range(45)] + [
        (100, None), (120, [0.0, 0.0, 0.0]), (140, [1.0, None, 0.0]), (160, [float("nan"), 1.0, 1.0]),
        (180, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (0, [1.0, 2.0, 0.0]), (200, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in got} == {0, 20, 40}
    assert all(r.vec_id != r.query_id and r.vec_id < 45 for r in got)
    assert [r.rank for r in got if r.query_id == 20] == list(range(1, 21))
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_few_vectors_are_all_found(spark):
    rows = read_input(spark, data_dir("sf0.01"), "embeddings").where("vec_id is not null").dropDuplicates(["vec_id"])
    for n in (1, 10, 15, 120):
        few = spark.createDataFrame(rows.orderBy("vec_id").limit(n).collect(), rows.schema)
        got: dict = {}
        for r in nearest_vectors(few, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert got == {q: found for q, found in brute(few.collect()).items() if found}


def test_curve_visits_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = hilbert_index(cells, bits=3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()
