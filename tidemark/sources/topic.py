"""Message topics as DataFrames: batch scans and streams.

A topic arrives either from a broker (Spark's ``kafka`` source, when the
connector is deployed) or from a capture: Parquet rows with ``topic,
kpartition, koffset, broker_ts, record_key, value, headers``, one row per
delivered record.  Both give the same columns, so every job downstream works
on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.event_time import ntz_literal
from tidemark.session import is_folder
from tidemark.sources.inputs import TOPIC_RECORDS, read_input, table_path

CAPTURE_SCHEMA = (
    "topic string, kpartition int, koffset bigint, broker_ts timestamp_ntz, record_key string, "
    "value string, headers array<struct<key:string,value:string>>")

# Decoded rows take up several times the bytes of their scan, so a split of full size goes to several tasks.
SPREAD = 4


def read_capture(spark: SparkSession, root: str, topic: str | None = None,
                 for_decoding: bool = False) -> DataFrame:
    """Batch scan of the capture, optionally one topic (the filter reaches the scan).

    Decoding is CPU-heavy per record, so with ``for_decoding`` a capture
    that its scan may deal unevenly is spread over the cluster's cores;
    cheap scans are left as they are.
    """
    df = read_input(spark, root, TOPIC_RECORDS)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return spread(df) if for_decoding else df


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` anew, in even partitions of bounded size, unless
    its scan has many splits.

    A small scan is cut into about one split per core by bytes, and all rows of
    a row group go to one of them, so most splits may be empty.  With twice as
    many splits as cores they are of full size and each holds rows.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):  # sessions without RDD access (Spark Connect) keep the input as is
        return df
    return df if parts >= 2 * cores else df.hint("rebalance")


def spread_batch(batch: DataFrame) -> DataFrame:
    """Deal the rows of a micro-batch evenly, however few files or row groups it
    comes from, into tasks that do not grow with it.  Adaptive execution does
    not size the partitions of a batch that is kept in memory, so their number
    follows the scan's."""
    try:
        cores = batch.sparkSession.sparkContext.defaultParallelism
        parts = batch.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        return batch.hint("rebalance")
    return batch.repartition(max(cores, SPREAD * parts))


def read_topic_values(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """One topic from the earliest offset, values only, as plain strings."""
    return read_capture(spark, root, topic).select("kpartition", "koffset", "value")


def stream_capture(spark: SparkSession, path: str, topic: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of captured records of one topic.

    ``path`` is a folder of capture files or a single capture file; new files
    dropped into the folder are picked up as they arrive.
    """
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder or "."
    return reader.parquet(path).where(F.col("topic") == topic)


def stream_capture_table(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Stream the capture table of a lake folder."""
    return stream_capture(spark, table_path(root, TOPIC_RECORDS), topic)


def utc_wall_clock(instant: F.Column) -> F.Column:
    """UTC wall-clock TIMESTAMP_NTZ of an instant, whatever the session zone."""
    import datetime as dt
    seconds = (F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)")
    return ntz_literal(dt.datetime(1970, 1, 1)) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds)


def stream_broker(spark: SparkSession, bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Streaming read of a broker topic with the ``kafka`` source.

    Values are cast to strings; keys and headers are not used downstream.
    ``starting_offsets`` may be ``earliest`` or a JSON offset map (see
    :func:`tidemark.operators.offsets.starting_offsets_json`).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return (reader.load()
            .select(F.col("topic"), F.col("partition").alias("kpartition"),
                    F.col("offset").alias("koffset"),
                    utc_wall_clock(F.col("timestamp")).alias("broker_ts"),
                    F.col("key").cast("string").alias("record_key"),
                    F.col("value").cast("string").alias("value")))
