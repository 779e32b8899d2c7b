"""Continuous per-minute message counts by event time, late rows included.

Spark's windowed streaming aggregation drops rows behind the watermark and,
without one, keeps every window in state forever.  Here each micro-batch
instead adds its own partial counts per (minute, type) to a results table,
and readers sum the partials.  State never grows, a late row is counted in
its own window whenever it arrives, and a replayed batch overwrites its own
partials, so a restart from the checkpoint keeps the counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.event_time import trunc_minute
from tidemark.session import refuse_new_checkpoint
from tidemark.sources.topic import spread
from tidemark.operators.messages import decode_records, kept

PARTIALS_SCHEMA = "window_start timestamp_ntz, type string, n_messages bigint, batch_id bigint"


def batch_partials(records: DataFrame) -> DataFrame:
    """Per-minute, per-type counts of the kept messages of one batch."""
    msgs = kept(decode_records(records, event_time_fallback="broker_ts"))
    return (msgs.groupBy(trunc_minute(F.col("event_ts")).alias("window_start"), "type")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def start_minute_counts(records: DataFrame, results_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Start the stream that adds each micro-batch's partial counts.

    A new checkpoint on existing results is refused.
    """
    refuse_new_checkpoint(records.sparkSession, checkpoint, results_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        (batch_partials(spread(batch)).write.mode("overwrite")
         .parquet(f"{results_path}/batch_id={batch_id}"))

    return (records.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"}))
            .start())


def read_minute_counts(spark: SparkSession, results_path: str) -> DataFrame:
    """Current counts: the sum of all partials per window and type."""
    partials = (spark.read.schema(PARTIALS_SCHEMA).option("basePath", results_path)
                .parquet(results_path))
    return (partials.groupBy("window_start", "type")
            .agg(F.sum("n_messages").cast("bigint").alias("n_messages")))
