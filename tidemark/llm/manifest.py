"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows of a group (a source, say) are the leaves of a tree in which each run of
``FANOUT`` consecutive nodes has one parent.  The tree is built by a slot
pivot: conditional aggregates over the children of one parent put their digests
into ``FANOUT`` columns, slot by slot.  Hashing the columns together gives the
parent; what stands left and right of a node's own slot is its step in the
proof.  A proof and a row's digest are enough to compute the root again, so a
changed row is found without reading any other.

Several levels are built per exchange: ``FANOUT ** LEVELS`` neighbouring leaves
lie in one partition, and only their common ancestor goes on to the next.  A
large group is therefore spread over all tasks, and the number of exchanges
grows with a tenth of the tree's height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root

FANOUT = 3
LEVELS = 6
SLOTS = [f"slot_{i}" for i in range(FANOUT)]


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over a row's values: ``-`` for null, else the value's length in
    UTF-8 bytes, a colon and the value, so that no two rows are written alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[written(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in their group and the group's ``size``.

    No task sorts a whole group: rows are dealt by ranges of group and order,
    written, and numbered within their range after the counts of the ranges
    before it.  Equal rows are told apart by where they were read, so that any
    number of them can be split.  ``group`` must not be null.
    """
    shared_root(rows.sparkSession)
    ranges = (rows.withColumn("_read_at", F.monotonically_increasing_id())
              .repartitionByRange(group, *order, "_read_at")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    counts = ranges.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    # One row per range and group that meet there.
    counts = (counts.withColumn("_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_range")) - F.col("_n"))
              .withColumn("size", F.sum("_n").over(Window.partitionBy(group))).drop("_n"))
    number = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order, "_read_at")) - 1
    return (ranges.withColumn("_number", number).join(counts, [group, "_range"])
            .withColumn("place", F.col("_number") + F.col("_before"))
            .drop("_read_at", "_range", "_number", "_before"))


def _climb(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` (group, place, size, digest) with the digest ``top`` of their
    ancestor ``LEVELS`` levels up, or of the root if that is nearer, and the
    steps of the ``path`` to it."""
    # All windows below lie within a subtree, so this is their only exchange.
    out = (nodes.withColumn("subtree", F.floor(F.col("place") / FANOUT**LEVELS)).repartition(group, "subtree")
           .withColumn("top", F.col("digest")).withColumn("path", F.array().cast("array<struct<left:string,right:string>>")))
    for level in range(LEVELS):
        # Nodes of this level are numbered by place / width; a group's last one stands alone in the end.
        width = FANOUT**level
        slot = F.floor(F.col("place") / width) % FANOUT
        run = Window.partitionBy(group, "subtree", F.floor(F.col("place") / (width * FANOUT)))
        out = out.select("*", *[F.coalesce(F.max(F.when(slot == i, F.col("top"))).over(run), F.lit("")).alias(name)
                                for i, name in enumerate(SLOTS)])
        beside = [F.concat(*[F.when(side(i), F.col(name)).otherwise("") for i, name in enumerate(SLOTS)])
                  for side in (lambda i: slot > i, lambda i: slot < i)]
        goes_on = F.col("size") > width
        step = F.array(F.struct(beside[0].alias("left"), beside[1].alias("right")))
        out = (out.withColumn("path", F.when(goes_on, F.concat("path", step)).otherwise(F.col("path")))
               .withColumn("top", F.when(goes_on, F.sha2(F.concat(*SLOTS), 256)).otherwise(F.col("top")))
               .drop(*SLOTS))
    return out


def build_trees(leaves: DataFrame, group: str) -> DataFrame:
    """Add ``root`` (of the row's group) and ``path`` (steps to it) to numbered leaves.

    ``leaves`` has ``place`` and ``size`` from :func:`number_rows` and ``digest``.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    return _build_trees(leaves, group, largest)


def _build_trees(leaves: DataFrame, group: str, largest: int) -> DataFrame:
    climbed = _climb(leaves, group)
    if largest <= FANOUT**LEVELS:
        return climbed.withColumnRenamed("top", "root").drop("subtree")
    tops = (climbed.groupBy(group, "subtree")
            .agg(F.first("top").alias("digest"), F.ceil(F.first("size") / FANOUT**LEVELS).alias("size"))
            .withColumnRenamed("subtree", "place"))
    above = _build_trees(tops, group, -(-largest // FANOUT**LEVELS)).select(
        group, F.col("place").alias("subtree"), "root", F.col("path").alias("_above"))
    return (climbed.join(above, [group, "subtree"])
            .withColumn("path", F.concat("path", "_above")).drop("_above", "subtree", "top"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its steps lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf up, each run from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(rows: DataFrame, group: str, order: str, columns: list[str], keep: dict[str, Column] | None = None) -> DataFrame:
    """Digests and proofs of ``rows``: a tree per value of ``group``, and one over their roots.

    Leaves stand in ascending order of ``order`` (equal ones by digest), the
    groups' roots in ascending order of ``group``, null first.  Returns, for
    every row, ``group``, ``order``, ``digest`` (see :func:`row_digest`) over
    ``columns``, ``subroot``, ``root`` and ``path``, the steps from the leaf to
    the root; ``keep`` names further columns to take along.  Repeated rows are
    leaves of their own; no rows give no manifest.
    """
    # A struct is never null and equal to another if its value is, null included.
    leaves = rows.select(F.struct(F.col(group).alias("value")).alias("_group"), F.col(order).alias("_order"),
                         row_digest(*columns).alias("digest"), *[c.alias(name) for name, c in (keep or {}).items()])
    trees = build_trees(number_rows(leaves, "_group", ["_order", "digest"]), "_group").withColumnRenamed("root", "subroot")
    tops = trees.groupBy("_group").agg(F.first("subroot").alias("digest")).withColumn("_all", F.lit(0))
    above = build_trees(number_rows(tops, "_all", ["_group"]), "_all").select("_group", "root", F.col("path").alias("_above"))
    return trees.join(above, "_group").select(
        F.col("_group.value").alias(group), F.col("_order").alias(order), "digest", *(keep or {}), "subroot", "root",
        F.concat("path", "_above").alias("path"))
