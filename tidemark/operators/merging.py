"""Merge newly arrived loads into stored keyed tables, and take faulty ones out again.

The tables lie in a :class:`~tidemark.operators.keyed_store.KeyedStore`, one
version per merged load.  A merge writes only the buckets that hold one of its
keys, and they split as the tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import extended_schema
from tidemark.operators import changes as C
from tidemark.operators.keyed_store import MAX_ROWS, KeyedStore

_STORED = [*C.RESOLVED_COLUMNS, "merge_action"]


def stored_tables(spark: SparkSession, changes: DataFrame, path: str, max_rows: int = MAX_ROWS) -> KeyedStore:
    """The tables at ``path``, whose rows have the payload columns of ``changes``."""
    schema = extended_schema(changes.select(*C.RESOLVED_COLUMNS).schema, ("merge_action", "string"))
    return KeyedStore(spark, path, schema, C.KEY, "table_name", max_rows)


def create_tables(spark: SparkSession, rows: DataFrame, path: str, load_id: int, max_rows: int = MAX_ROWS) -> None:
    """Store current rows (as ``changes.resolve`` returns them) as the version of ``load_id``."""
    inserted = rows.withColumn("merge_action", F.lit("inserted")).select(_STORED)
    stored_tables(spark, rows, path, max_rows).merge(load_id, inserted, lambda old, new: new)


def merge_load(spark: SparkSession, changes: DataFrame, path: str, load_id: int, max_rows: int = MAX_ROWS) -> DataFrame:
    """Merge the valid ``changes`` of ``load_id`` into the tables at ``path``.

    Returns all rows afterwards with ``merge_action``: ``inserted``, ``updated``
    or ``kept``.  A load that was merged before changes nothing.
    """
    def result(old, new):
        def row(side, action: str):
            return F.struct(*[side[c].alias(c) for c in C.RESOLVED_COLUMNS], F.lit(action).alias("merge_action"))
        return (F.when(new.isNull(), row(old, "kept"))
                .when(new["op"] == C.DELETE, F.lit(None))
                .when(old.isNull(), row(new, "inserted")).otherwise(row(new, "updated")))

    tables = stored_tables(spark, changes, path, max_rows)
    steps = C.key_steps(changes.where(F.col("load_id") == load_id))
    tables.merge(load_id, steps.select(*C.RESOLVED_COLUMNS, "op"), result)
    # Buckets without a changed key still say what an earlier load did.
    action = F.when(F.col("version") == load_id, F.col("merge_action")).otherwise("kept")
    return tables.read(load_id).withColumn("merge_action", action).select(_STORED)


def withdraw_load(spark: SparkSession, changes: DataFrame, path: str, load_id: int, version: int,
                  max_rows: int = MAX_ROWS) -> DataFrame:
    """Undo ``load_id`` in the tables at ``path``, as their new ``version``.

    ``changes`` are all valid ones that the tables hold.  What the load
    overwrote or deleted comes back, what it added goes, and later changes stay;
    only buckets with such a key are written again.  Returns all rows afterwards
    with ``undo_action``: ``reverted``, ``revived`` (the load had deleted the key)
    or ``kept``.
    """
    def result(old, new):
        def row(side, action):
            return F.struct(*[side[c].alias(c) for c in C.RESOLVED_COLUMNS], action.alias("merge_action"))
        action = F.when(new["undone"] == C.DELETE, "revived").otherwise("reverted")
        return F.when(new.isNull(), row(old, F.lit("kept"))).when(new["op"] == C.UPSERT, row(new, action))

    tables = stored_tables(spark, changes, path, max_rows)
    undone = C.without_load(changes, load_id)
    tables.merge(version, undone.select(*C.RESOLVED_COLUMNS, "op", "undone"), result)
    action = F.when(F.col("version") == version, F.col("merge_action")).otherwise("kept")
    return tables.read(version).select(*C.RESOLVED_COLUMNS, action.alias("undo_action"))
