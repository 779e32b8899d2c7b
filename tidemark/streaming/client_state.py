"""Keep a table of every client's newest message up to date while a topic streams in.

Each micro-batch is reduced to the newest message of each client and merged into
a keyed store, which rewrites only the buckets of clients that sent something.
What is newest is decided by event time and position, never by arrival, so late
messages change nothing and micro-batches may be cut anywhere.  A batch is one
version of the table: one that is replayed after a crash finds its version
written and leaves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.model import extended_schema
from tidemark.operators.keyed_store import MAX_ROWS, KeyedStore
from tidemark.operators.messages import decode_records, kept
from tidemark.session import refuse_new_checkpoint
from tidemark.sources.topic import spread

STATE_SCHEMA = extended_schema(
    StructType(), ("clientId", "long"), ("event_ts", "timestamp_ntz"), ("kpartition", "integer"), ("koffset", "long"),
    ("id", "long"), ("type", "string"), ("message", "string"), ("processId", "long"))
_ORDER = ["event_ts", "koffset", "kpartition"]


def newest_messages(records: DataFrame) -> DataFrame:
    """The newest kept message of each client, one row per client."""
    messages = kept(decode_records(records, event_time_fallback="broker_ts")).where(F.col("clientId").isNotNull())
    newest = F.max_by(F.struct(*STATE_SCHEMA.names), F.struct(*_ORDER))
    return messages.groupBy(F.col("clientId").alias("_client")).agg(newest.alias("_newest")).select("_newest.*")


def _newer(old: Column, new: Column) -> Column:
    """The whole newer row; nulls in it are not filled from the older one."""
    def place(row: Column) -> Column:
        return F.struct(*[row[c] for c in _ORDER])
    return F.when(old.isNull() | (place(new) > place(old)), new).otherwise(old)


def _store(spark: SparkSession, path: str, max_rows: int) -> KeyedStore:
    return KeyedStore(spark, path, STATE_SCHEMA, ["clientId"], max_rows=max_rows)


def start_client_state(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       max_rows: int = MAX_ROWS):
    """Start the stream that maintains the table at ``path`` (default trigger: every 120 seconds).

    Batches are numbered by the checkpoint, so a new one on an existing table is refused.
    """
    spark = records.sparkSession
    refuse_new_checkpoint(spark, checkpoint, path)

    def run(batch: DataFrame, batch_id: int) -> None:
        _store(spark, path, max_rows).merge(batch_id, newest_messages(spread(batch)), _newer)

    return (records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "120 seconds"})).start())


def read_client_state(spark: SparkSession, path: str) -> DataFrame:
    """The table as the last finished micro-batch left it."""
    return _store(spark, path, MAX_ROWS).read().select(*STATE_SCHEMA.names)
