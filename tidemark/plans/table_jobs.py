"""Jobs that write lake tables and read them back: ingest, relay, backfill,
layout changes, compaction, lookups and change application.

Each job writes below a fresh folder in the session's shared work area
(``spark.checkpoint.dir``) and returns the written table as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import model
from tidemark.functions.event_time import ntz_literal
from tidemark.functions.partitioning import field_name
from tidemark.operators import changes as C
from tidemark.operators import maintenance as MT
from tidemark.operators import offsets as O
from tidemark.operators import rewritable_files as RF
from tidemark.operators.messages import decode_records, kept
from tidemark.operators.quarantine import replay_quarantine
from tidemark.plans import legacy_loads, topic_reports
from tidemark.session import new_work_dir, path_has_entries, shared_root
from tidemark.sources import inputs
from tidemark.sources.lake import MESSAGE_TABLE_LAYOUT, Layout, write_table
from tidemark.sources.topic import read_capture, spread, stream_capture_table
from tidemark.streaming import client_state as CS
from tidemark.streaming import counts as SC
from tidemark.streaming import ingest as SI
from tidemark.streaming import relay as SR

DAY_LAYOUT = Layout(partition_fields=(("processedDatetime", "day"),),
                    bloom_filters=MESSAGE_TABLE_LAYOUT.bloom_filters)
HOUR_LAYOUT = MESSAGE_TABLE_LAYOUT
COMPACTION_TARGET_BYTES = 512_000
# When the message table took up hourly partitions.
LAYOUT_SWITCH = dt.datetime(2026, 3, 8)
CANONICAL = list(model.CANONICAL_COLUMNS)


def broker_time_rows(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ingest's rows, stamped with the broker time instead of the wall clock."""
    records = read_capture(spark, root, model.MESSAGE_TOPIC, for_decoding=True)
    return SI.message_rows(records, clock=F.col("broker_ts"), keep=keep)


def ingest_messages_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message topic into the hour-partitioned canonical table and
    read the table back (processing time is the wall clock)."""
    work = new_work_dir(spark, "ingest")
    query = SI.start_ingest(stream_capture_table(spark, root, model.MESSAGE_TOPIC),
                            f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint",
                            trigger={"availableNow": True})
    query.awaitTermination()
    return SI.read_message_table(spark, f"{work}/table").select(*CANONICAL)


def replay_quarantined_messages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load quarantined messages that relaxed rules can read; the rest stays in quarantine.

    The table and the new quarantine lie below ``work``."""
    work = work or new_work_dir(spark, "replay")
    quarantine = topic_reports.quarantine_rejected_messages(spark, root)
    return replay_quarantine(quarantine, f"{work}/table", f"{work}/quarantine").select(
        "kpartition", "koffset", "old_reason", "outcome", "reason", *model.PAYLOAD_COLUMNS)


WIRE_ROW_SCHEMA = ("id bigint, type string, message string, rawDatetime string, "
                   "process_id bigint, client_id bigint")


def relay_clean_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message topic through the relay; the published values are
    read back from the output folder next to the fields they carry (a plain
    JSON read, so a null stays null)."""
    work = new_work_dir(spark, "relay")
    query = SR.start_relay(stream_capture_table(spark, root, model.MESSAGE_TOPIC),
                           f"{work}/out", f"{work}/rejects", f"{work}/checkpoint",
                           trigger={"availableNow": True})
    query.awaitTermination()
    published = spark.read.text(f"{work}/out")
    return published.select("value", F.from_json("value", WIRE_ROW_SCHEMA).alias("m")).select(
        "value", "m.*")


INGEST_GROUP, RELAY_GROUP = "ingest-raw-zone", "relay-clean"
_POSITION = ("kpartition", "koffset")
# What each consumer group delivers of the records it reads.
_DELIVERIES = {
    INGEST_GROUP: lambda records: SI.message_rows(records, keep=_POSITION),
    RELAY_GROUP: lambda records: SR.relay_records(records).select(*_POSITION, "value"),
}


def resume_ingest_from_commits(spark: SparkSession, root: str) -> DataFrame:
    """Write what the stopped ingest has not read yet to its table, commit its offsets and read the rows back."""
    work = new_work_dir(spark, "resume")
    resume_consumers_and_commit(spark, root, work, (INGEST_GROUP,))
    schema = model.extended_schema(model.CANONICAL_SCHEMA, ("kpartition", "integer"), ("koffset", "long"))
    return spark.read.schema(schema).parquet(f"{work}/{INGEST_GROUP}").select(*_POSITION, *model.PAYLOAD_COLUMNS)


def relay_resume_from_commits(spark: SparkSession, root: str) -> DataFrame:
    """Publish what the stopped relay has not read yet, commit its offsets and read the messages back."""
    work = new_work_dir(spark, "resume")
    resume_consumers_and_commit(spark, root, work, (RELAY_GROUP,))
    published = spark.read.schema("kpartition int, koffset bigint, value string").parquet(f"{work}/{RELAY_GROUP}")
    return published.select(*_POSITION, "value", F.from_json("value", WIRE_ROW_SCHEMA).alias("m")).select(
        *_POSITION, "value", "m.*")


def resume_consumers_and_commit(spark: SparkSession, root: str, work: str | None = None,
                                groups: tuple[str, ...] = (INGEST_GROUP, RELAY_GROUP)) -> DataFrame:
    """Deliver what stopped consumers have not read yet, then commit their new offsets.

    Output and new commits lie below ``work``; a further run with the same
    folder starts from them.  A run is named by the last commit before it, so
    one that stops before its commits is repeated over its own output.
    """
    work = work or new_work_dir(spark, "resume")
    shared_root(spark)
    records = read_capture(spark, root, model.MESSAGE_TOPIC)
    commits = inputs.read_input(spark, root, inputs.OFFSET_COMMITS)
    schema = commits.schema
    if path_has_entries(spark, f"{work}/commits"):
        commits = commits.unionByName(spark.read.schema(schema).parquet(f"{work}/commits"))
    last_id, last_time = commits.agg(F.max("commit_id"), F.max("committed_at").cast("string")).first()
    results = []
    for group in groups:
        positions = O.consumer_positions(records, commits, group, model.MESSAGE_TOPIC).checkpoint()
        remaining = _DELIVERIES[group](spread(O.from_resume_positions(records, positions.drop("new_offset"))))
        folder = f"{work}/{group}/after_commit={last_id or 0}"
        write_table(remaining, folder, HOUR_LAYOUT if "processedDatetime" in remaining.columns else Layout(),
                    mode="overwrite")
        delivered = (spark.read.schema(remaining.schema).parquet(folder)
                     .groupBy("kpartition").agg(F.count(F.lit(1)).alias("n_delivered")))
        results.append(positions.join(delivered, "kpartition", "left").select(
            F.lit(group).alias("group_id"), "kpartition", "resume_offset",
            F.coalesce("n_delivered", F.lit(0)).cast("bigint").alias("n_delivered"), "new_offset"))
    result = reduce(DataFrame.unionByName, results).checkpoint()
    # Two rows per topic partition at most.
    number = F.row_number().over(Window.orderBy("group_id", "kpartition"))
    moved = result.where("new_offset > resume_offset").select(
        (F.lit(last_id or 0) + number).alias("commit_id"), "group_id", F.lit(model.MESSAGE_TOPIC).alias("topic"),
        "kpartition", F.col("new_offset").alias("committed_offset"),
        F.greatest(SI.processing_clock(), F.lit(last_time).cast("timestamp_ntz")).alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"))
    moved.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("append").parquet(f"{work}/commits")
    return result


def stream_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute counts by event time and type, maintained by a stream."""
    work = new_work_dir(spark, "minute_counts")
    query = SC.start_minute_counts(stream_capture_table(spark, root, model.MESSAGE_TOPIC),
                                   f"{work}/partials", f"{work}/checkpoint",
                                   trigger={"availableNow": True})
    query.awaitTermination()
    return SC.read_minute_counts(spark, f"{work}/partials")


def stream_client_state(spark: SparkSession, root: str) -> DataFrame:
    """Every client's newest message, kept up to date by a stream over the topic."""
    work = new_work_dir(spark, "client_state")
    query = CS.start_client_state(stream_capture_table(spark, root, model.MESSAGE_TOPIC),
                                  f"{work}/table", f"{work}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return CS.read_client_state(spark, f"{work}/table")


def ingest_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids per hourly partition folder the ingest writes."""
    path = f"{new_work_dir(spark, 'hourly')}/table"
    write_table(broker_time_rows(spark, root), path, HOUR_LAYOUT)
    schema = model.extended_schema(model.CANONICAL_SCHEMA, (SI.HOUR_FIELD, "string"))
    table = spark.read.schema(schema).parquet(path)
    return (table.groupBy(SI.HOUR_FIELD)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")))


def _hourly_table(spark: SparkSession, root: str, name: str) -> tuple[str, DataFrame]:
    path = f"{new_work_dir(spark, name)}/table"
    write_table(broker_time_rows(spark, root), path, HOUR_LAYOUT)
    schema = model.extended_schema(model.CANONICAL_SCHEMA, (SI.HOUR_FIELD, "string"))
    return path, spark.read.schema(schema).option("basePath", path).parquet(path)


def point_lookup_by_client(spark: SparkSession, root: str,
                           client_id: int = 1900000007) -> DataFrame:
    """All messages of one client from the bloom-filtered message table."""
    _, table = _hourly_table(spark, root, "lookup")
    return table.where(F.col("clientId") == F.lit(client_id).cast("bigint")).select(*CANONICAL)


def table_scan_time_range(spark: SparkSession, root: str,
                          start: dt.datetime = dt.datetime(2026, 3, 3, 0, 0, 0),
                          end: dt.datetime = dt.datetime(2026, 3, 3, 6, 0, 0)) -> DataFrame:
    """Rows with processedDatetime in [start, end), reading only the hourly
    partitions that can hold them (the partition filter prunes folders)."""
    _, table = _hourly_table(spark, root, "time_range")
    return scan_time_range(table, start, end)


def scan_time_range(table: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of an hourly table in [start, end), pruning partitions by hour text."""
    first = start.strftime("%Y-%m-%d-%H")
    last = (end - dt.timedelta(microseconds=1)).strftime("%Y-%m-%d-%H")
    ts = F.col("processedDatetime")
    return (table.where((F.col(SI.HOUR_FIELD) >= first) & (F.col(SI.HOUR_FIELD) <= last))
            .where((ts >= ntz_literal(start)) & (ts < ntz_literal(end)))
            .select(*CANONICAL))


def compact_message_table(spark: SparkSession, landed: str, work: str,
                          target_bytes: int = COMPACTION_TARGET_BYTES) -> DataFrame:
    """Compact a day-partitioned message table toward the byte target.

    Each day is rewritten into about ``bytes / target`` files (never more
    than it had) in a new folder, which is returned as the compacted table.
    """
    names = [field_name(s, t) for s, t in DAY_LAYOUT.partition_fields]
    out = f"{work}/compacted"
    MT.compact_files(spark, landed, out, model.CANONICAL_SCHEMA, names, target_bytes, DAY_LAYOUT)
    return spark.read.schema(model.CANONICAL_SCHEMA).parquet(out).select(*CANONICAL)


def compaction_file_counts(spark: SparkSession, landed: str, work: str,
                           target_bytes: int = COMPACTION_TARGET_BYTES) -> DataFrame:
    """Rows, files and bytes of each day of a message table before and after its compaction,
    counted in the stored files."""
    names = [field_name(s, t) for s, t in DAY_LAYOUT.partition_fields]
    compact_message_table(spark, landed, work, target_bytes)

    def census(folder: str, when: str) -> DataFrame:
        return MT.count_files(spark, folder, names, model.CANONICAL_SCHEMA).select(
            *names, *[F.col(c).alias(f"{c[2:]}_{when}") for c in ("n_files", "n_bytes")], F.col("n_rows").alias(f"n_rows_{when}"))
    before, after = census(landed, "before"), census(f"{work}/compacted", "after")
    return before.join(after, names, "full_outer").select(
        *names, "n_rows_before", "n_rows_after", "files_before", "files_after", "bytes_before", "bytes_after")


def evolve_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Move the message table from day to hour partitions; rows unchanged.

    As in a table in use, the last rows already came in under the new layout."""
    work = new_work_dir(spark, "evolve")
    rows = broker_time_rows(spark, root).withColumn("late", F.col("processedDatetime") >= ntz_literal(LAYOUT_SWITCH))
    parts = [(f"{work}/by_day", DAY_LAYOUT), (f"{work}/by_hour", HOUR_LAYOUT)]
    for (folder, layout), late in zip(parts, (False, True)):
        write_table(rows.where(F.coalesce("late", F.lit(False)) == late).drop("late"), folder, layout)
    table = MT.evolve_partitions(spark, parts, model.CANONICAL_SCHEMA, f"{work}/table", HOUR_LAYOUT)
    return table.select(*CANONICAL, SI.HOUR_FIELD)


def delete_client_messages(spark: SparkSession, root: str, client_id: int = 1900000007) -> DataFrame:
    """Delete one client's messages from the hourly message table; returns the rows left."""
    path = f"{new_work_dir(spark, 'erasure')}/table"
    table = RF.RewritableTable(spark, path, model.CANONICAL_SCHEMA, HOUR_LAYOUT)
    table.append(broker_time_rows(spark, root))
    table.delete(F.col("clientId") == F.lit(client_id).cast("bigint"))
    return table.read().select(*CANONICAL)


def apply_changes_copy_on_write(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every keyed table, applied load by load copy-on-write."""
    changes = C.valid_changes(inputs.read_input(spark, root, inputs.CHANGE_LOG))
    return MT.apply_changes_copy_on_write(spark, changes, new_work_dir(spark, "cow"))


# --- landed JSON-lines objects ---------------------------------------------

def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed JSON-lines objects, one row per line."""
    return inputs.read_input(spark, root, inputs.LANDED_LINES)


def text_lines_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines exactly as stored: nothing decoded, trimmed or dropped."""
    return landed_lines(spark, root).select("object_key", "line_no", "line")


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text objects under ``path``, unchanged, with their object."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("object_key"),
                                        F.col("value").alias("line"))


def decoded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each landed line decoded by the ingest's rules (one trailing CR removed)."""
    lines = landed_lines(spark, root).withColumn(
        "value", F.regexp_replace("line", "\r$", ""))
    return decode_records(lines)


def backfill_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Batch-load landed objects into the canonical table and quarantine bad
    lines; returns the rows appended to the table."""
    work = new_work_dir(spark, "backfill")
    # Decoded once for both tables.
    decoded = decoded_lines(spark, root).persist()
    rows = kept(decoded).select("object_key", "line_no", *model.PAYLOAD_COLUMNS,
                                F.col("object_modified").alias("processedDatetime"))
    write_table(rows, f"{work}/table", HOUR_LAYOUT, mode="append")
    (decoded.where(F.col("outcome") == model.REJECTED)
     .select("object_key", "line_no", "line", "reason").write.mode("append")
     .parquet(f"{work}/quarantine"))
    decoded.unpersist()
    return spark.read.schema(rows.schema).parquet(f"{work}/table")


def landed_object_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed object: lines kept, empty and rejected, by reason."""
    decoded = decoded_lines(spark, root)
    o, r = F.col("outcome"), F.col("reason")
    return (decoded.groupBy("object_key")
            .agg(F.max("object_modified").alias("object_modified"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(o == model.KEPT, 1)).alias("n_kept"),
                 F.count(F.when(o == model.EMPTY, 1)).alias("n_empty"),
                 F.count(F.when(o == model.REJECTED, 1)).alias("n_rejected"),
                 *[F.count(F.when(r == reason, 1)).alias(f"n_{reason}")
                   for reason in model.REJECT_REASONS]))


def unified_message_table(spark: SparkSession, root: str) -> DataFrame:
    """Streamed, backfilled and legacy messages in one table under one schema."""
    path = f"{new_work_dir(spark, 'unified')}/table"
    parts = [
        broker_time_rows(spark, root).withColumn("source", F.lit("stream")),
        kept(decoded_lines(spark, root)).select(
            *model.PAYLOAD_COLUMNS, F.col("object_modified").alias("processedDatetime"))
        .withColumn("source", F.lit("landed")),
        legacy_loads.canonical_rows(spark, root).withColumn("source", F.lit("legacy")),
    ]
    for part in parts:
        part.select(*CANONICAL, "source").write.mode("append").partitionBy("source").parquet(path)
    schema = model.extended_schema(model.CANONICAL_SCHEMA, ("source", "string"))
    return spark.read.schema(schema).parquet(path)


# Reference SQL (DuckDB) for the pass-through scan of landed objects.
LANDED_LINES_SQL = """
SELECT object_key, line_no, line FROM landed_lines
"""
