"""Consumer offsets: lag, backward commits, resume points and late arrivals.

Topic partitions are few (a dozen) but long, so nothing here windows or
joins over a whole topic partition in one task.  Positions are grouped into
fixed blocks of offsets; per-block counts and maxima are small, their
prefix sums are cheap, and the exact answer inside one block is an equi-join
on (topic, kpartition, block) that spreads evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.event_time import micros_between
from tidemark.operators.prefix import running_max_before

# Offsets per block: bounds the rows any one task handles in the exact step.
BLOCK_OFFSETS = 1 << 16

_PART = ["topic", "kpartition"]


def _block(col: str) -> F.Column:
    return F.floor(F.col(col) / F.lit(BLOCK_OFFSETS)).cast("bigint")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, kpartition) by committed_at, ties
    to the higher commit_id."""
    latest = F.max_by(F.struct("committed_offset", "commit_id", "committed_at"),
                      F.struct("committed_at", "commit_id"))
    return (commits.groupBy("group_id", "topic", "kpartition").agg(latest.alias("c"))
            .select("group_id", "topic", "kpartition", "c.committed_offset", "c.commit_id",
                    "c.committed_at"))


def record_positions(records: DataFrame) -> DataFrame:
    """Distinct (topic, kpartition, koffset) of captured records."""
    return records.select(*_PART, "koffset").distinct()


def positions_below(positions: DataFrame, points: DataFrame, at: str, out: str,
                    keys: list[str]) -> DataFrame:
    """For each row of ``points`` (with topic, kpartition, offset column ``at``
    and unique ``keys``), count the distinct positions strictly below it, as
    ``out``.

    The count is the sum of whole blocks below the point's block, found with
    a running sum over the small block table, plus the positions of the
    point's own block below it, found with an equi-join on the block.
    """
    pid = F.struct(*keys)
    pts = points.withColumn("_pid", pid).withColumn("_blk", _block(at))
    blocks = (positions.withColumn("_blk", _block("koffset"))
              .groupBy(*_PART, "_blk").agg(F.count(F.lit(1)).alias("_n")))
    # Block rows (kind 1) and point rows (kind 0) in one ordered list per topic
    # partition: a point sees the running count of the blocks before its own.
    merged = (blocks.select(*_PART, "_blk", F.lit(1).alias("_kind"), "_n",
                            F.lit(None).cast(pts.schema["_pid"].dataType).alias("_pid"))
              .unionByName(pts.select(*_PART, "_blk", F.lit(0).alias("_kind"),
                                      F.lit(0).cast("bigint").alias("_n"), "_pid")))
    running = F.sum("_n").over(
        Window.partitionBy(*_PART).orderBy("_blk", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (merged.withColumn("_before", running).where(F.col("_kind") == 0)
              .select("_pid", "_before"))
    inside = (pts.select(*_PART, "_blk", "_pid", F.col(at).alias("_at"))
              .join(positions.withColumn("_blk", _block("koffset")), [*_PART, "_blk"])
              .where(F.col("koffset") < F.col("_at"))
              .groupBy("_pid").agg(F.count(F.lit(1)).alias("_inside")))
    return (pts.join(before, "_pid", "left").join(inside, "_pid", "left")
            .withColumn(out, (F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0)))
                        .cast("bigint"))
            .drop("_pid", "_blk", "_before", "_inside"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic partition: last committed offset, end offset and
    the number of captured records at or beyond the commit."""
    positions = record_positions(records)
    ends = positions.groupBy(*_PART).agg(
        (F.max("koffset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("_total"))
    latest = latest_commits(commits)
    below = positions_below(positions, latest, "committed_offset", "_below",
                            ["group_id", "topic", "kpartition"])
    return (below.join(ends, _PART, "left")
            .select("group_id", "topic", "kpartition", "committed_offset", "end_offset",
                    (F.coalesce("_total", F.lit(0)) - F.col("_below")).cast("bigint")
                    .alias("records_behind")))


def commit_regressions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Commits that moved a group's offset backwards and how many records
    the group will read again because of them."""
    order = Window.partitionBy("group_id", "topic", "kpartition").orderBy("committed_at", "commit_id")
    back = (commits.withColumn("previous_offset", F.lag("committed_offset").over(order))
            .where(F.col("committed_offset") < F.col("previous_offset")))
    positions = record_positions(records)
    counted = positions_below(positions, back, "previous_offset", "_below_prev", ["commit_id"])
    counted = positions_below(positions, counted, "committed_offset", "_below_now", ["commit_id"])
    return counted.select("commit_id", "group_id", "topic", "kpartition", "previous_offset",
                          "committed_offset",
                          (F.col("_below_prev") - F.col("_below_now")).alias("n_reread"))


def resume_positions(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Per kpartition, the offset a restarted consumer of ``group_id`` reads from.

    The latest commit wins even when it moved backwards.  The result has one
    row per committed partition of one topic, so it is bounded by the topic's
    partition count.
    """
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return latest_commits(mine).select("kpartition", F.col("committed_offset").alias("resume_offset"))


def consumer_positions(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Per partition with records: where ``group_id`` resumes (its latest commit, else
    the first record) and the offset it holds once everything is read."""
    held = records.groupBy("kpartition").agg(F.min("koffset").alias("_first"),
                                             (F.max("koffset") + 1).alias("_end"))
    resume = F.coalesce("resume_offset", "_first")
    return (held.join(resume_positions(commits, group_id, topic), "kpartition", "left")
            .select("kpartition", resume.alias("resume_offset"),
                    F.greatest(F.col("_end"), resume).alias("new_offset")))


def from_resume_positions(records: DataFrame, resume: DataFrame) -> DataFrame:
    """Records at or beyond their partition's resume offset; partitions with
    no commit start at their earliest offset.  The resume table is one row
    per partition, so it is broadcast."""
    return (records.join(F.broadcast(resume), "kpartition", "left")
            .where(F.col("resume_offset").isNull() | (F.col("koffset") >= F.col("resume_offset")))
            .drop("resume_offset"))


def starting_offsets_json(resume_rows: list[tuple[int, int]], topic: str) -> str:
    """Broker ``startingOffsets`` JSON for a topic from (kpartition, offset) pairs."""
    import json
    return json.dumps({topic: {str(p): int(o) for p, o in resume_rows}})


def late_records(msgs: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Records behind the event-time watermark of their topic partition.

    The watermark of a record is the largest event time among earlier
    records (by koffset) of its partition, minus ``delay_seconds``; the
    running maximum is computed block-wise (see ``operators.prefix``).
    """
    rows = running_max_before(msgs.select("kpartition", "koffset", "event_ts"),
                              ["kpartition"], "koffset", "event_ts", "_seen")
    watermark = F.col("_seen") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                     F.lit(delay_seconds))
    return (rows.withColumn("watermark", watermark)
            .where(F.col("event_ts") < F.col("watermark"))
            .select("kpartition", "koffset", "event_ts", "watermark",
                    micros_between(F.col("event_ts"), F.col("watermark"))
                    .alias("lateness_us")))
