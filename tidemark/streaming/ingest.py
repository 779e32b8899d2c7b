"""Ingest: stream a message topic into the canonical, hour-partitioned table.

Each micro-batch is decoded strictly; kept messages are stamped with the
processing time, checked for their required id and written as zstd Parquet
with bloom filters on ``clientId`` and ``processId``; rejected records go to a
quarantine table with their payload and reason; empty records are dropped.
Nothing is deduplicated and late records are kept (the job is stateless).

Restart safety: every micro-batch writes only below its own
``load_id=<batch id>`` folder and overwrites it.  The checkpoint records the
source offsets of a batch before it runs, so a batch replayed after a crash
reads the same records and rewrites the same folder: no loss, no repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark import model
from tidemark.functions.event_time import epoch_micros, parse_event_time
from tidemark.session import path_has_entries, refuse_new_checkpoint
from tidemark.sources.topic import spread_batch, utc_wall_clock
from tidemark.operators.evolution import Column as SpecColumn
from tidemark.operators.evolution import enforce_required
from tidemark.operators.messages import decode_records, kept, rejected
from tidemark.sources.lake import (MESSAGE_TABLE_LAYOUT, Layout, read_table, write_table,
                                   writer_options)

REQUIRED = [SpecColumn("id", "bigint", True)]
LOAD_COLUMN = "load_id"
HOUR_FIELD = "processedDatetime_hour"


def processing_clock() -> Column:
    """Processing time as a UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    return utc_wall_clock(F.current_timestamp())


def message_rows(records: DataFrame, clock: Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept messages as canonical rows, stamped after the empty check."""
    return stamped_rows(decode_records(records), clock, keep)


def stamped_rows(decoded: DataFrame, clock: Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical rows of decoded records that were kept, with the processing
    time stamped and the required id enforced."""
    stamp = (processing_clock() if clock is None else clock).cast("timestamp_ntz")
    rows = kept(decoded).select(*model.PAYLOAD_COLUMNS, stamp.alias("processedDatetime"), *keep)
    return enforce_required(rows, REQUIRED)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected records with their untouched payload and reason."""
    return rejected(decoded).select("topic", "kpartition", "koffset", "broker_ts", "value", "reason")


def decode_batch(batch: DataFrame, *keep: str, event_time_fallback: str | None = None) -> DataFrame:
    """Decode a micro-batch for several writes: its position, the columns ``keep`` and, of rejected records, the payload.

    Only that is kept in memory.
    """
    records = spread_batch(batch.select("topic", "kpartition", "koffset", *keep, "value"))
    return decode_records(records, event_time_fallback=event_time_fallback).withColumn(
        "value", F.when(F.col("outcome") == model.REJECTED, F.col("value")))


def write_batch(batch: DataFrame, load_id: int, table_path: str, quarantine_path: str,
                clock: Column | None = None, layout: Layout = MESSAGE_TABLE_LAYOUT,
                reports_path: str | None = None) -> None:
    """Write one micro-batch; idempotent for a given ``load_id``.  The batch
    is decoded once and kept for its writes (table, quarantine and report)."""
    decoded = decode_batch(batch, "broker_ts", event_time_fallback="broker_ts" if reports_path else None).persist()
    try:
        write_table(stamped_rows(decoded, clock), f"{table_path}/{LOAD_COLUMN}={load_id}", layout,
                    mode="overwrite")
        (quarantine_rows(decoded).write.mode("overwrite").options(**writer_options(Layout()))
         .parquet(f"{quarantine_path}/{LOAD_COLUMN}={load_id}"))
        if reports_path:
            (batch_report(decoded, load_id, reports_path).write.mode("overwrite")
             .parquet(f"{reports_path}/{LOAD_COLUMN}={load_id}"))
    finally:
        decoded.unpersist()


REPORT_SCHEMA = ("first_broker_ts timestamp_ntz, n_records bigint, n_kept bigint, n_empty bigint, n_rejected bigint, "
                 "watermark timestamp_ntz, n_late bigint, newest_event timestamp_ntz, load_id bigint")


def batch_report(decoded: DataFrame, load_id: int, reports_path: str, delay_seconds: int = 5) -> DataFrame:
    """One row on a micro-batch: its records by outcome and how many kept ones are late.

    Late means behind the watermark, the newest event time of all earlier
    batches less the delay (null, and nothing late, before the first kept
    message).  It is read from their reports, so a replayed batch reports the same.
    """
    newest = newest_event_before(decoded.sparkSession, load_id, reports_path, delay_seconds)
    watermark = F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    outcome = F.col("outcome")
    is_kept = outcome == model.KEPT
    return decoded.agg(
        F.min("broker_ts").alias("first_broker_ts"), F.count("*").alias("n_records"),
        *[F.count_if(outcome == o).alias(f"n_{o}") for o in (model.KEPT, model.EMPTY, model.REJECTED)],
        watermark.alias("watermark"),
        F.count_if(is_kept & F.coalesce(F.col("event_ts") < watermark, F.lit(False))).alias("n_late"),
        F.max(F.when(is_kept, F.col("event_ts"))).alias("newest_event"))


def newest_event_before(spark: SparkSession, load_id: int, reports_path: str, delay_seconds: int) -> str | None:
    """The newest event time of all batches before ``load_id``, as text.

    The report just before knows it: its watermark stands for all batches
    before that one.  All reports are read only where that one is missing, as
    when reports were left out for a while.
    """
    last = f"{reports_path}/{LOAD_COLUMN}={load_id - 1}"
    if path_has_entries(spark, last):
        earlier = read_reports(spark, last)
    elif path_has_entries(spark, reports_path):
        earlier = read_reports(spark, reports_path).where(F.col(LOAD_COLUMN) < load_id)
    else:
        return None
    seen = F.greatest("newest_event", F.col("watermark") + F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    return earlier.agg(F.max(seen).cast("string")).first()[0]


def read_reports(spark: SparkSession, reports_path: str) -> DataFrame:
    """The reports of all micro-batches so far, one row each."""
    return spark.read.schema(REPORT_SCHEMA).option("basePath", reports_path).parquet(reports_path)


def with_event_watermark(records: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Track event time with a bounded delay: the payload's rawDatetime when it
    reads exactly, else the broker time.  The ingest keeps no state, so the
    watermark only reports progress; records behind it are still written."""
    raw = F.get_json_object(F.col("value"), "$.rawDatetime")
    event = F.coalesce(parse_event_time(raw), F.col("broker_ts"))
    return (records.withColumn("_event_time", F.timestamp_micros(epoch_micros(event)))
            .withWatermark("_event_time", delay))


def start_ingest(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None, clock: Column | None = None,
                 watermark_delay: str | None = None, reports_path: str | None = None,
                 after_batch: Callable[[int], None] | None = None):
    """Start the ingest stream (default trigger: every 120 seconds).

    ``reports_path`` takes a row on every micro-batch (see :func:`batch_report`).
    ``after_batch`` is called with a batch's number when its files are written
    and before it is committed; if it raises, the stream stops there and the
    next start writes the batch again.  Spark's own watermark costs a second
    look into every payload and is left out unless ``watermark_delay`` is given.

    Micro-batches are numbered by the checkpoint, so a new checkpoint on a
    table that already holds loads would overwrite them; that is refused.
    """
    spark = records.sparkSession
    refuse_new_checkpoint(spark, checkpoint, table_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("_event_time"), batch_id, table_path, quarantine_path, clock,
                    reports_path=reports_path)
        if after_batch:
            after_batch(batch_id)

    if watermark_delay:
        records = with_event_watermark(records, watermark_delay)
    return (records.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "120 seconds"}))
            .start())


def read_message_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table: canonical columns plus load_id and the hour field.

    A filter on ``processedDatetime_hour`` prunes partition folders; one on
    ``clientId`` or ``processId`` can skip row groups through bloom filters.
    """
    schema = StructType(list(model.CANONICAL_SCHEMA.fields)
                        + [StructField(LOAD_COLUMN, LongType(), True)])
    return read_table(spark, table_path, schema, [HOUR_FIELD])


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine table: rejected records with payload and reason."""
    schema = ("topic string, kpartition int, koffset bigint, broker_ts timestamp_ntz, "
              "value string, reason string, load_id bigint")
    return spark.read.schema(schema).option("basePath", quarantine_path).parquet(quarantine_path)


def count_in_both(one: DataFrame, other: DataFrame, n_one: str = "n_one", n_other: str = "n_other") -> DataFrame:
    """How often each combination of payload values stands in either of two message tables."""
    columns = list(model.PAYLOAD_COLUMNS)
    both = one.select(*columns, F.lit(1).alias("_side")).unionByName(other.select(*columns, F.lit(2).alias("_side")))
    return both.groupBy(*columns).agg(F.count_if(F.col("_side") == 1).alias(n_one),
                                      F.count_if(F.col("_side") == 2).alias(n_other))
