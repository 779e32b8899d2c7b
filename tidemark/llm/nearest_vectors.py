"""Approximate nearest neighbours by inner product, over shifted Hilbert curves.

Each curve orders all vectors by the Hilbert index of a random projection,
shifted by a random offset, and is cut into blocks of neighbouring keys.  A
query is compared with the blocks in a window around its own place on every
curve; the best of all windows are merged and ranked by their exact products.

The window is a share of the curve.  Vectors that point in all directions
alike, with no structure to project on, need about half of it on each of four
curves to find nine neighbours in ten; clustered ones need much less.  No window
is narrower than a few hundred vectors, so few vectors are all compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root
from tidemark.sources.inputs import read_input

CURVES, SHARE = 4, 0.5
# Projected axes, and bits of the index per axis.
AXES, BITS = 3, 10
BLOCK_ROWS, FEWEST_BLOCKS = 4096, 8
# Vectors in a window, at least.
NARROWEST = 400
# Queries that meet one block in one task.
QUERY_ROWS = 20_000


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with whole coordinates below 2**bits.

    Works down the bits of all axes, undoing the turns and reflections the
    curve takes in each sub-cube, and interleaves what remains.
    """
    x = points.astype(np.int64).T.copy()
    side = 1 << (bits - 1)
    while side > 1:
        for i in range(len(x)):
            reflect = (x[i] & side) > 0
            swapped = np.where(reflect, 0, (x[0] ^ x[i]) & (side - 1))
            x[0] ^= np.where(reflect, side - 1, swapped)
            x[i] ^= swapped
        side >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, side = np.zeros_like(x[0]), 1 << (bits - 1)
    while side > 1:
        turn ^= np.where((x[-1] & side) > 0, side - 1, 0)
        side >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> b) & 1)
    return index


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every vector's index on every curve."""
    for batch in batches:
        for size, rows in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(rows["embedding"]).astype(np.float64)
            vectors /= np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1,
                                      keepdims=True) * np.abs(vectors).max(axis=1, keepdims=True)
            for curve in range(CURVES):
                dice = np.random.default_rng([curve, size])
                flat = vectors @ dice.normal(size=(size, AXES))
                # Directions spread like a normal distribution, so its range is cut into even cells.
                cells = 1 / (1 + np.exp(-1.7 * flat)) + dice.random(AXES)
                index = hilbert_index(cells / 2 * (2**BITS - 1))
                yield pd.DataFrame({"vec_id": rows["vec_id"], "embedding": rows["embedding"],
                                    "curve": curve, "size": size, "index": index})


def _best_in_block(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def best(rows: pd.DataFrame) -> pd.DataFrame:
        queries, block, parts = rows[rows["asks"]], rows[~rows["asks"]], []
        if len(queries) and len(block):
            block = block.sort_values("vec_id")
            ids, vectors = block["vec_id"].to_numpy(), np.stack(block["embedding"]).astype(np.float64)
            asked, wanted = queries["vec_id"].to_numpy(), np.stack(queries["embedding"]).astype(np.float64)
            for at in range(0, len(asked), 512):
                rough = wanted[at:at + 512] @ vectors.T
                rough[asked[at:at + 512, None] == ids[None, :]] = -np.inf
                last = (np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k
                        else np.full(len(rough), -np.finfo(float).max))
                # Rounding differs between a product of matrices and one of rows: keep near ties.
                rows, found = np.nonzero(rough >= np.maximum(last - 1e-9 * np.abs(last), -np.finfo(float).max)[:, None])
                score = np.einsum("ij,ij->i", wanted[at + rows], vectors[found])
                order = np.lexsort((ids[found], -score, rows))
                rows, found, score = rows[order], found[order], score[order]
                rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
                top = rank < k
                parts.append(pd.DataFrame({"query_id": asked[at + rows[top]], "vec_id": ids[found[top]],
                                           "score": score[top]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return best


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells queries by
    their ``vec_id``.  Returns ``query_id``, ``rank`` (from 1; ties go to the
    smaller id), ``vec_id`` and ``score``.  Vectors that are null, zero or hold
    null or non-finite values, and rows without an id, take no part; of rows
    with the same id the one with the smallest vector does.  Vectors are
    compared with vectors of their own length.
    """
    shared_root(vectors.sparkSession)
    sound = (vectors.select(F.col("vec_id").cast("long"), "embedding")
             .where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                                                           & (F.abs(v) < float("inf")))
                    & F.exists("embedding", lambda v: v != 0))
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    placed = sound.mapInPandas(_place, "vec_id long, embedding array<double>, curve int, size int, index long")
    # Equal keys are told apart by a hash, so copies of one vector spread over blocks.
    placed = placed.select("vec_id", "embedding", "curve", "size", is_query.alias("asks"), F.struct(
        "index", F.xxhash64("vec_id").alias("tie")).alias("key")).withColumn(
        "key", F.shiftleft("key.index", 62 - AXES * BITS) + F.shiftrightunsigned("key.tie", 2 + AXES * BITS)
    ).checkpoint()
    curves = placed.groupBy("curve", "size").agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("q"))
    most = curves.agg(F.max("n"), F.max("q")).first()
    blocks = max(FEWEST_BLOCKS, -(-(most[0] or 0) // BLOCK_ROWS))
    parts = max(1, -(-(most[1] or 0) // QUERY_ROWS))
    width = F.ceil(F.greatest(F.lit(SHARE), F.least(F.lit(1.0), NARROWEST / F.count("*"))) * blocks)
    cuts = placed.groupBy("curve", "size").agg(F.percentile_approx(
        "key", [i / blocks for i in range(1, blocks)], 20 * blocks).alias("cuts"), width.cast("int").alias("width"))
    placed = placed.join(F.broadcast(cuts), ["curve", "size"]).withColumn(
        "block", F.size(F.filter("cuts", lambda c: c < F.col("key")))).drop("cuts")
    first = F.greatest(F.lit(0), F.least(blocks - F.col("width"), F.col("block") - F.floor(F.col("width") / 2))).cast("int")
    queries = placed.where("asks").select(
        "vec_id", "embedding", "curve", "size", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
        F.explode(F.sequence(first, first + F.col("width") - 1)).alias("block"))
    others = placed.select("vec_id", "embedding", "curve", "size", "block",
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = (queries.withColumn("asks", F.lit(True)).unionByName(others.withColumn("asks", F.lit(False)))
             .groupBy("curve", "size", "block", "part").applyInPandas(
                 _best_in_block(k), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest_vectors(read_input(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
