"""Jobs over the captured message topic: decoding, quality and traffic reports.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing runs until the caller acts on it.  The decode step is
row-local and shared; every report after it is a grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import model
from tidemark.operators import messages as M
from tidemark.operators import offsets as O
from tidemark.session import shared_root
from tidemark.session import new_work_dir
from tidemark.sources import inputs
from tidemark.sources.topic import read_capture

_POSITION = ["kpartition", "koffset"]


def decoded_topic(spark: SparkSession, root: str, topic: str = model.MESSAGE_TOPIC,
                  with_event_time: bool = False) -> DataFrame:
    """Every captured record of ``topic`` with its decode outcome (and event time)."""
    return M.decode_records(read_capture(spark, root, topic, for_decoding=True),
                            event_time_fallback="broker_ts" if with_event_time else None)


def kept_messages(spark: SparkSession, root: str, topic: str = model.MESSAGE_TOPIC) -> DataFrame:
    """Kept messages of ``topic`` with event_ts and from_payload; every
    captured row counts (retries and replays included)."""
    return M.kept(decoded_topic(spark, root, topic, with_event_time=True))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode every record of the message topic under strict JSON rules."""
    return decoded_topic(spark, root).select(*_POSITION, *M.DECODED_COLUMNS)


def extract_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every record: the payload's rawDatetime, else broker time."""
    return decoded_topic(spark, root, with_event_time=True).select(
        *_POSITION, "event_ts", "from_payload")


def read_topic_values(spark: SparkSession, root: str) -> DataFrame:
    """The message topic from the earliest offset, values only."""
    return read_capture(spark, root, model.MESSAGE_TOPIC).select(*_POSITION, "value")


def quarantine_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected records with their untouched payload and reason to a quarantine table; returns it."""
    rows = M.rejected(decoded_topic(spark, root)).select("topic", *_POSITION, "broker_ts", "value", "reason")
    path = f"{new_work_dir(spark, 'quarantine')}/table"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def message_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Decode outcomes per topic: every record is kept, empty or rejected."""
    return M.message_outcome_counts(M.decode_records(read_capture(spark, root, for_decoding=True)))


def daily_messages_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages and distinct clients per event day and message type."""
    return M.daily_messages_by_type(kept_messages(spark, root))


def hourly_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages and distinct ids per event hour."""
    return M.hourly_message_counts(kept_messages(spark, root))


def messages_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Each client's valid messages, time range and number of types."""
    return M.messages_per_client(kept_messages(spark, root))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    """The ten clients with the most valid messages."""
    return M.top_clients(kept_messages(spark, root))


def client_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's sessions of activity, split by pauses of more than half an hour."""
    return M.client_sessions(kept_messages(spark, root), gap_seconds)


def reject_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rejected and empty records per broker hour."""
    return M.reject_rate_by_hour(decoded_topic(spark, root))


def duplicate_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Message ids delivered more than once."""
    return M.duplicate_message_ids(M.kept(decoded_topic(spark, root)))


def processing_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How far broker time trails event time, per broker hour."""
    return M.processing_lag_by_hour(kept_messages(spark, root))


def approx_distinct_clients_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients per event hour, estimated within 5%."""
    return M.approx_distinct_clients_per_hour(kept_messages(spark, root))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile lag per broker day, sketched."""
    return M.approx_lag_quantiles(kept_messages(spark, root))


def first_seen_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    """New and active clients per event day."""
    return M.first_seen_clients_per_day(kept_messages(spark, root))


def process_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages and clients per process and event day."""
    return M.process_activity_by_day(kept_messages(spark, root))


def event_time_fallback_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose event time fell back to broker time, per day."""
    return M.event_time_fallback_counts(kept_messages(spark, root))


def payload_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Payload sizes per topic and broker day."""
    return M.payload_size_stats(read_capture(spark, root))


def replayed_capture_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records the capture holds more than once."""
    return M.replayed_capture_rows(read_capture(spark, root))


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, records, replays, tombstones, ranges and keys per topic partition."""
    return M.topic_partition_summary(read_capture(spark, root))


def record_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Kept messages whose producer key disagrees with the payload client id."""
    return M.record_key_mismatch(M.kept(decoded_topic(spark, root)))


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per message id, from its first delivery."""
    return M.dedupe_redelivered(M.kept(decoded_topic(spark, root)))


def message_type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which message type follows which in the clients' activity, how often and after what time."""
    shared_root(spark)
    msgs = kept_messages(spark, root).select(*_POSITION, "id", "clientId", "type", "event_ts")
    first = M.dedupe_redelivered(msgs, keep=("event_ts",))
    # Both kinds of steps read these columns; checkpointed, payloads are decoded once.
    return M.type_transitions(first.select("clientId", "id", "type", "event_ts").checkpoint())


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Kept messages behind the 5-second watermark of their topic partition."""
    msgs = M.drop_replays(kept_messages(spark, root))
    # The watermark needs the decoded stream twice (block maxima and the
    # running maximum); three narrow columns are materialised once in the
    # shared checkpoint folder instead of decoding every payload twice.
    shared_root(spark)
    narrow = msgs.select("kpartition", "koffset", "event_ts").checkpoint(eager=True)
    return O.late_records(narrow, delay_seconds=5)


def consumer_lag_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per group and topic partition: last commit, end offset, records behind."""
    commits = inputs.read_input(spark, root, inputs.OFFSET_COMMITS)
    return O.consumer_lag(commits, read_capture(spark, root))


def offset_commit_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved an offset backwards, and records read again."""
    commits = inputs.read_input(spark, root, inputs.OFFSET_COMMITS)
    return O.commit_regressions(commits, read_capture(spark, root))


# Reference SQL (DuckDB) for the jobs that need no payload decoding.
TOPIC_VALUES_SQL = """
SELECT kpartition, koffset, value FROM topic_records WHERE topic = 'bench.messages'
"""

REPLAYED_ROWS_SQL = """
SELECT topic, kpartition, koffset, count(*) AS n_copies
FROM topic_records GROUP BY ALL HAVING count(*) > 1
"""

PAYLOAD_SIZES_SQL = """
SELECT topic, strftime(broker_ts, '%Y-%m-%d') AS day, count(*) AS n, sum(strlen(value)) AS total_bytes,
       max(strlen(value)) AS max_bytes, avg(strlen(value)) AS avg_bytes,
       count(*) FILTER (WHERE strlen(value) > 4096) AS n_over_4k
FROM topic_records WHERE value IS NOT NULL GROUP BY ALL
"""

PARTITION_SUMMARY_SQL = """
SELECT topic, kpartition, count(*) AS n_rows, count(DISTINCT koffset) AS n_records,
       count(*) - count(DISTINCT koffset) AS n_replayed,
       count(DISTINCT koffset) FILTER (WHERE value IS NULL) AS n_tombstones,
       min(koffset) AS min_offset, max(koffset) AS max_offset,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts, count(DISTINCT record_key) AS n_keys
FROM topic_records GROUP BY topic, kpartition
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, kpartition
                                               ORDER BY committed_at DESC, commit_id DESC) AS rn
                 FROM offset_commits) WHERE rn = 1),
pos AS (SELECT DISTINCT topic, kpartition, koffset FROM topic_records)
SELECT l.group_id, l.topic, l.kpartition, l.committed_offset,
       (SELECT max(koffset) + 1 FROM pos p WHERE p.topic = l.topic AND p.kpartition = l.kpartition)
           AS end_offset,
       (SELECT count(*) FROM pos p WHERE p.topic = l.topic AND p.kpartition = l.kpartition
           AND p.koffset >= l.committed_offset) AS records_behind
FROM latest l
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, kpartition
                                                 ORDER BY committed_at, commit_id) AS previous_offset
           FROM offset_commits),
pos AS (SELECT DISTINCT topic, kpartition, koffset FROM topic_records)
SELECT commit_id, group_id, topic, kpartition, previous_offset, committed_offset,
       (SELECT count(*) FROM pos p WHERE p.topic = c.topic AND p.kpartition = c.kpartition
           AND p.koffset >= c.committed_offset AND p.koffset < c.previous_offset) AS n_reread
FROM c WHERE committed_offset < previous_offset
"""
