"""Near-duplicate documents: five-word shingles with a similarity of 0.75 or more.

1. Each text becomes the set of its shingles and a signature of 64 minimum
   hashes.  Texts with equal sets are one class from here on.
2. Every class is posted under its (coordinate, value) pairs.  Two signatures
   that agree in at least ``MATCHES`` coordinates must share a pair among the
   rarest ``COORDINATES - MATCHES + 1`` of each, so the frequent pairs are
   skipped: a passage that many unlike texts quote brings none of them together.
3. Classes that meet under a remaining pair, directly or through others, form
   a neighbourhood.  Neighbourhoods are compared on the full shingle sets, in
   blocks of bounded size, and report the links that join their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mix, shingle_hashes
from tidemark.session import shared_root
from tidemark.sources.inputs import read_input

COORDINATES = 64
# Texts at the similarity bound agree in 48 coordinates on average, with a
# standard deviation of 3.5; fewer than 32 has a chance of two in a million.
MATCHES = 32
# Most texts and shingles in one block of a neighbourhood.
BLOCK_TEXTS = 2000
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**31, size=(COORDINATES, 1),
                                                 dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the signature's coordinates."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(_MULTIPLIERS * short[i:i + 4096]).min(axis=1) for i in range(0, len(short), 4096)]
    return np.minimum.reduce(parts).view(np.int32)


def set_digest(shingles: np.ndarray) -> bytes:
    """Sixteen bytes that are equal for equal sets."""
    other = mix(shingles ^ np.uint64(0xD6E8FEB86659FD93))
    return np.array([shingles.sum(), other.sum()], dtype=np.uint64).tobytes()


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingle_hashes(text)
            rows.append((len(found), set_digest(found), signature(found)) if len(found)
                        else (0, None, None))
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                            "n_shingles": [r[0] for r in rows],
                            "digest": [r[1] for r in rows],
                            "signature": [r[2] for r in rows]})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [shingle_hashes(text) for text in batch["text"]]
        same = [set_digest(s) == d for s, d in zip(found, batch["digest"])]
        out = batch.drop(columns="text")
        out["shingles"] = [s.tobytes() for s in found]
        yield out[same]


def links_between(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets of similarity 0.75 or more, as pairs of positions.

    Overlaps are counted exactly, through the list of sets each shingle occurs
    in.  A pair whose members are already joined by earlier links is left out.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(ids, kind="stable")
    holders, counts = owner[order], np.bincount(ids)
    first = np.cumsum(counts) - counts
    group, links, at = np.arange(len(sets)), [], 0
    for i, size in enumerate(sizes):
        own = ids[at:at + size]
        at += size
        own = own[counts[own] > 1]
        if 100 * len(own) < 75 * size:
            continue
        length = counts[own]
        steps = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        shared = np.bincount(holders[np.repeat(first[own], length) + steps], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= 75 * (size + sizes - shared))
        joined, where = np.unique(group[near], return_index=True)
        for other, j in zip(joined, near[where]):
            if other != group[i]:
                links.append((i, int(j)))
        group[np.isin(group, joined)] = group[i]
    return links


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]]
    digests = block["digest"].tolist()
    links = links_between(sets)
    return pd.DataFrame({"a": [digests[i] for i, _ in links], "b": [digests[j] for _, j in links]})


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """Classes whose signatures may agree in ``MATCHES`` coordinates, by neighbourhood."""
    posted = classes.select("digest", F.posexplode("signature").alias("place", "value")).select(
        "digest", (F.shiftleft(F.col("place").cast("long"), 32)
                   + F.col("value").cast("long")).alias("pair"))
    common = posted.groupBy("pair").count().where("count > 1")
    rarest = (posted.join(common, "pair").groupBy("digest")
              .agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
              .where(F.size("pairs") >= MATCHES)
              .select("digest", F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - (MATCHES - 1)))
                      .alias("posting"))
              .select("digest", "posting.pair").checkpoint())
    first = rarest.groupBy("pair").agg(F.min("digest").alias("a"))
    met = rarest.join(first, "pair").select("a", F.col("digest").alias("b"))
    return connected_components(met)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal or nearly so.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns,
    for every row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links, its own included) and ``kept`` (true for
    the document that bears its group's id).  Null and blank texts have no
    shingles and are linked with nothing.  Repeated rows are returned as often
    as they occur and share one component; a row without ``doc_id`` is grouped
    by its text and kept only if its whole group lacks ids.
    """
    shared_root(docs.sparkSession)
    sketches = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _sketch, "doc_id long, n_shingles long, digest binary, signature array<int>").checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("lowest"), F.first("signature").alias("signature"),
                    F.first("n_shingles").alias("n_shingles")))
    members = _neighbourhoods(classes).join(
        classes.select(F.col("digest").alias("node"), "lowest", "n_shingles"), "node")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS,
                          F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(blocks, "root").select(
        F.col("lowest").alias("doc_id"), F.col("node").alias("digest"), "root", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    # Every two blocks of a neighbourhood meet once; a single block stands alone.
    meetings = F.expr("""
        if(blocks = 1, array(struct(0 as one, 0 as two)),
           transform(filter(sequence(0, blocks - 1), other -> other <> block),
                     other -> struct(least(block, other) as one, greatest(block, other) as two)))""")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    links = (texts.join(members, F.col("id").eqNullSafe(F.col("doc_id"))).drop("id", "doc_id")
             .mapInPandas(_shingle_sets, "digest binary, root binary, blocks int, block int,"
                                         " shingles binary")
             .dropDuplicates(["digest"])
             .withColumn("meeting", F.explode(meetings))
             .select("root", "meeting.one", "meeting.two", "digest", "shingles")
             .groupBy("root", "one", "two").applyInPandas(_links_in_block, "a binary, b binary"))
    linked = connected_components(links).join(
        classes.select(F.col("digest").alias("node"), "lowest"), "node")
    lowest = linked.groupBy("root").agg(F.min("lowest").alias("component_id"))
    joined = linked.join(lowest, "root").select(F.col("node").alias("digest"), "component_id")
    groups = classes.join(joined, "digest", "left").select(
        "digest", F.coalesce("component_id", "lowest").alias("component_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketches.drop("signature").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, one row per document."""
    return near_duplicates(read_input(spark, sf_dir, "documents"))
