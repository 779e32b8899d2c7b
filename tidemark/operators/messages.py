"""Message decoding over DataFrames and the reports built on decoded topics.

Every function here is a DataFrame-to-DataFrame transform made of built-in
expressions, so it runs the same on batch and (where noted) streaming input.
Decoding is row-local: it never shuffles.  Reports aggregate with partial
(map-side) aggregation, so a client or type that holds a large share of the
rows is collapsed inside each task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark import model
from tidemark.functions.decode import decode_frame, parse_payload, without_mark
from tidemark.functions.event_time import (day_text, epoch_micros, micros_between,
                                           payload_event_time, seconds_between, trunc_hour)

DECODED_COLUMNS = ("outcome", "reason") + model.PAYLOAD_COLUMNS


def decode_records(df: DataFrame, value: str = "value",
                   event_time_fallback: str | Column | None = None) -> DataFrame:
    """Append the decode outcome, reason and canonical fields to each row.

    With ``event_time_fallback`` (a column name or expression), also append
    ``event_ts`` (payload event time, else the fallback) and ``from_payload``.
    The payload is parsed once and shared by both.
    """
    parsed = df.withColumn("_parsed", parse_payload(F.col(value)))
    extra = {}
    if event_time_fallback is not None:
        fallback = (F.col(event_time_fallback) if isinstance(event_time_fallback, str)
                    else event_time_fallback)
        ts = payload_event_time(F.col("_parsed"))
        extra = {"event_ts": F.coalesce(ts, fallback), "from_payload": ts.isNotNull()}
    return decode_frame(parsed, value, parsed="_parsed", extra=extra)


def decode_relaxed(df: DataFrame, value: str = "value") -> DataFrame:
    """Like :func:`decode_records`, but one leading byte-order mark is skipped and
    unknown keys and the processing time are ignored, whatever they hold."""
    return decode_frame(df.withColumn("_sound", without_mark(F.col(value))), "_sound", relaxed=True).drop("_sound")


def kept(df: DataFrame) -> DataFrame:
    """Rows whose decode outcome is kept."""
    return df.where(F.col("outcome") == model.KEPT)


def rejected(df: DataFrame) -> DataFrame:
    """Rows whose decode outcome is rejected."""
    return df.where(F.col("outcome") == model.REJECTED)


def drop_replays(df: DataFrame) -> DataFrame:
    """One row per captured record: replayed capture rows are identical copies
    of one (topic, kpartition, koffset), so keeping one row per position
    removes them without comparing whole rows."""
    return df.dropDuplicates(["topic", "kpartition", "koffset"])


# --- reports over kept messages with event_ts --------------------------------

def daily_messages_by_type(msgs: DataFrame) -> DataFrame:
    """Messages and distinct clients per event day and message type."""
    return (msgs.groupBy(day_text(F.col("event_ts")).alias("day"), "type")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct("clientId").alias("n_clients")))


def hourly_message_counts(msgs: DataFrame) -> DataFrame:
    """Messages and distinct ids per event hour."""
    return (msgs.groupBy(trunc_hour(F.col("event_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.countDistinct("id").alias("n_ids")))


def messages_per_client(msgs: DataFrame) -> DataFrame:
    """Per client: messages, first and last event time, distinct types."""
    return (msgs.groupBy("clientId")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.min("event_ts").alias("first_event"),
                 F.max("event_ts").alias("last_event"),
                 F.countDistinct("type").alias("n_types")))


def top_clients(msgs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients.  The top-k is a distributed take-ordered;
    the grand total is a scalar subquery, not a join."""
    counts = (msgs.where(F.col("clientId").isNotNull())
              .groupBy("clientId").agg(F.count(F.lit(1)).alias("n_messages")))
    total = counts.agg(F.sum("n_messages")).scalar()
    top = counts.orderBy(F.desc("n_messages"), F.asc("clientId")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_messages"), F.asc("clientId")))
    return top.select(rank.cast("int").alias("rank"), "clientId", "n_messages",
                      (F.col("n_messages") / total).cast("double").alias("share"))


def client_sessions(msgs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Runs of a client's messages without a pause longer than ``gap_seconds``.

    Messages are first reduced to slots of time as long as the gap: those of
    one slot always share a session.  The windows then see one row per slot
    and type, so a client with a large share of all messages fits in a task.
    """
    slot = F.floor(epoch_micros(F.col("event_ts")) / F.lit(gap_seconds * 1_000_000)).cast("bigint")
    slots = (msgs.where(F.col("clientId").isNotNull()).groupBy("clientId", slot.alias("_slot"), "type")
             .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
                  F.count(F.lit(1)).alias("_n")))
    by_slot = Window.partitionBy("clientId").orderBy("_slot")
    last_before = F.max("_last").over(by_slot.rangeBetween(Window.unboundedPreceding, -1))
    first_in_slot = F.min("_first").over(Window.partitionBy("clientId", "_slot"))
    pause = micros_between(F.col("_before"), F.col("_start"))
    return (slots.withColumn("_before", last_before).withColumn("_start", first_in_slot)
            .withColumn("_opens", F.when(F.col("_before").isNull() | (pause > gap_seconds * 1_000_000),
                                         F.col("_start")))
            .withColumn("session_start", F.max("_opens").over(
                by_slot.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("clientId", "session_start")
            .agg(F.max("_last").alias("session_end"), F.sum("_n").alias("n_messages"),
                 F.countDistinct("type").alias("n_types")))


def processing_lag(msgs: DataFrame) -> DataFrame:
    """Rows whose event time came from the payload, with ``lag_s``."""
    return (msgs.where(F.col("from_payload"))
            .withColumn("lag_s", seconds_between(F.col("event_ts"), F.col("broker_ts"))))


def processing_lag_by_hour(msgs: DataFrame) -> DataFrame:
    """Broker-minus-event lag per broker hour: count, min, mean and max."""
    return (processing_lag(msgs).groupBy(trunc_hour(F.col("broker_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("lag_s").alias("min_lag_s"),
                 F.avg("lag_s").alias("avg_lag_s"), F.max("lag_s").alias("max_lag_s")))


def approx_distinct_clients_per_hour(msgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; ``rsd`` 0.01 keeps estimates well inside 5%."""
    return (msgs.groupBy(trunc_hour(F.col("event_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.approx_count_distinct("clientId", rsd).cast("double").alias("n_clients_est")))


def approx_lag_quantiles(msgs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna sketch quantiles; rank error is at most 1/accuracy."""
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return (processing_lag(msgs).groupBy(day_text(F.col("broker_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("day", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s")))


def first_seen_clients_per_day(msgs: DataFrame) -> DataFrame:
    """Active and new clients per day.  Days per client are aggregated first,
    so the per-client window sees at most one row per day even for the
    busiest client."""
    client_days = (msgs.where(F.col("clientId").isNotNull())
                   .select("clientId", day_text(F.col("event_ts")).alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("clientId"))
    return (client_days.withColumn("first_day", first)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_active"),
                 F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("n_new")))


def process_activity_by_day(msgs: DataFrame) -> DataFrame:
    """Messages and distinct clients per producing process and event day."""
    return (msgs.groupBy("processId", day_text(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct("clientId").alias("n_clients")))


def event_time_fallback_counts(msgs: DataFrame) -> DataFrame:
    """Per broker day, messages whose event time fell back to broker time."""
    return (msgs.groupBy(day_text(F.col("broker_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(~F.col("from_payload"), 1)).alias("n_fallback"))
            .withColumn("fallback_share", (F.col("n_fallback") / F.col("n_messages")).cast("double")))


# --- reports over decoded records --------------------------------------------

def reject_rate_by_hour(decoded: DataFrame) -> DataFrame:
    """Per broker hour, records kept, empty and rejected, and the reject share."""
    o = F.col("outcome")
    return (decoded.groupBy(trunc_hour(F.col("broker_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(o == model.KEPT, 1)).alias("n_kept"),
                 F.count(F.when(o == model.EMPTY, 1)).alias("n_empty"),
                 F.count(F.when(o == model.REJECTED, 1)).alias("n_rejected"))
            .withColumn("reject_share", (F.col("n_rejected") / F.col("n_records")).cast("double")))


def message_outcome_counts(decoded: DataFrame) -> DataFrame:
    """Records per topic, decode outcome and reject reason."""
    return decoded.groupBy("topic", "outcome", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def duplicate_message_ids(msgs: DataFrame) -> DataFrame:
    """Ids seen in more than one captured row, with how many distinct
    positions and payload texts they have.  Digests stand for the texts, so no
    payload is shuffled."""
    return (msgs.select("id", "kpartition", "koffset", F.sha2("value", 256).alias("digest")).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("kpartition", "koffset").alias("n_offsets"),
                 F.countDistinct("digest").alias("n_payloads"),
                 F.min("koffset").alias("first_offset"),
                 F.max("koffset").alias("last_offset"))
            .where(F.col("n_rows") > 1))


def dedupe_redelivered(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per id: its first delivery (lowest koffset, then kpartition), with
    the payload columns that ``msgs`` has and the further columns ``keep`` of that record.

    ``min`` is a partial aggregate, so a heavily repeated id is reduced
    inside each task before the exchange.  Its record is shuffled as a whole:
    select the payload columns that are needed first."""
    payload = [c for c in model.PAYLOAD_COLUMNS if c != "id" and c in msgs.columns] + list(keep)
    # The position leads, so the least record is the first delivery.
    first = F.min(F.struct("koffset", "kpartition", *payload))
    return (msgs.groupBy("id").agg(first.alias("f"), F.count(F.lit(1)).alias("n_deliveries"))
            .select("id", *[F.col("f")[c].alias(c) for c in ("kpartition", "koffset", *payload)], "n_deliveries"))


def type_transitions(msgs: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Which type follows which among each client's messages, and after what time.

    ``msgs`` has one row per ``id``; they are taken in order of ``event_ts``, then
    ``id``.  Steps within a slot of time and steps from one slot to the next are
    found apart, so a client with a large share of all messages is spread over
    its hours.  Both read the rows from one shuffle by client and slot.
    """
    at = epoch_micros(F.col("event_ts"))
    rows = (msgs.where(F.col("clientId").isNotNull())
            .select("clientId", "id", F.struct("type", at.alias("at")).alias("_now"),
                    F.floor(at / F.lit(slot_seconds * 1_000_000)).alias("_slot"))
            .repartition("clientId", "_slot"))
    order = [F.col("_now.at"), F.col("id")]
    inside = rows.select("clientId", F.lag("_now").over(
        Window.partitionBy("clientId", "_slot").orderBy(*order)).alias("_last"), "_now")
    ends = rows.groupBy("clientId", "_slot").agg(F.min_by("_now", F.struct(*order)).alias("_now"),
                                                 F.max_by("_now", F.struct(*order)).alias("_end"))
    across = ends.select("clientId", F.lag("_end").over(
        Window.partitionBy("clientId").orderBy("_slot")).alias("_last"), "_now")
    gap = F.col("_now.at") - F.col("_last.at")
    return (inside.unionByName(across).where(F.col("_last").isNotNull())
            .groupBy(F.col("_last.type").alias("from_type"), F.col("_now.type").alias("to_type"))
            .agg(F.count(F.lit(1)).alias("n_steps"), F.countDistinct("clientId").alias("n_clients"),
                 (F.avg(gap) / 1e6).alias("avg_gap_s"), (F.max(gap) / 1e6).alias("max_gap_s")))


def record_key_mismatch(msgs: DataFrame) -> DataFrame:
    """Kept records whose producer key disagrees with the payload client id."""
    key = F.col("record_key")
    client_text = F.col("clientId").cast("string")
    return drop_replays(msgs.where(key.isNotNull() & (client_text.isNull() | (key != client_text)))
                        ).select("kpartition", "koffset", "record_key", "clientId")


def payload_size_stats(records: DataFrame, big_bytes: int = 4096) -> DataFrame:
    """Payload byte sizes per topic and broker day."""
    size = F.octet_length("value").cast("bigint")
    return (records.where(F.col("value").isNotNull()).withColumn("size", size)
            .groupBy("topic", day_text(F.col("broker_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total_bytes"),
                 F.max("size").alias("max_bytes"), F.avg("size").alias("avg_bytes"),
                 F.count(F.when(F.col("size") > big_bytes, 1)).alias("n_over_4k")))


def replayed_capture_rows(records: DataFrame) -> DataFrame:
    """Record positions the capture holds more than once."""
    return (records.groupBy("topic", "kpartition", "koffset")
            .agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1))


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, replays, tombstones, ranges, keys.

    Copies of a record are identical, so the first aggregation (on the
    record position, evenly spread) collapses them; the second works on one
    row per record and only a few distinct groups.
    """
    per_record = (records.groupBy("topic", "kpartition", "koffset")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.max(F.col("value").isNull().cast("int")).alias("tombstone"),
                       F.min("broker_ts").alias("first_ts"), F.max("broker_ts").alias("last_ts"),
                       F.max("record_key").alias("record_key")))
    return (per_record.groupBy("topic", "kpartition")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
                 F.sum("tombstone").cast("bigint").alias("n_tombstones"),
                 F.min("koffset").alias("min_offset"), F.max("koffset").alias("max_offset"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.countDistinct("record_key").alias("n_keys"))
            .select("topic", "kpartition", "n_rows", "n_records",
                    (F.col("n_rows") - F.col("n_records")).alias("n_replayed"),
                    "n_tombstones", "min_offset", "max_offset", "first_ts", "last_ts", "n_keys"))
