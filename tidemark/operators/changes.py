"""Keyed change logs: resolution, time travel, history and its expiry.

A change log row carries ``table_name, id, op, seq, load_id, loaded_at`` and
the message payload.  A row is valid when ``id`` is set and ``op`` (trimmed,
upper-cased) is ``U`` (upsert) or ``D`` (delete); identical repeated rows
are one change (copies share their ``change_id``).  Per table and key the
winning change is the one with the highest ``(load_id, seq, change_id)``.

Resolution is a ``groupBy`` with ``max_by``, a partial aggregate: a hot key
that is changed in every load is reduced inside each task before the
exchange, where a ``row_number`` window would send all of its changes to one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.encode import encode_message
from tidemark.functions.event_time import ntz_literal, wall_clock_text
from tidemark.functions.partitioning import TIME_FORMATS
from tidemark.operators.prefix import running_max_before

KEY = ["table_name", "id"]
PAYLOAD = ["type", "message", "rawDatetime", "processId", "clientId", "processedDatetime"]
LOG_COLUMNS = ["change_id", "table_name", "id", "op", "seq", "load_id", "loaded_at"]
RESOLVED_COLUMNS = KEY + PAYLOAD + ["load_id", "seq"]
UPSERT, DELETE = "U", "D"

_ORDER = ["load_id", "seq", "change_id"]


def normalized_op(op: Column | None = None) -> Column:
    """The change operation trimmed and upper-cased (U, D or anything else)."""
    return F.upper(F.trim(F.col("op") if op is None else op))


def distinct_changes(log: DataFrame) -> DataFrame:
    """Identical repeated rows once (rows sharing a change_id are copies).

    All columns are compared, so filters on any of them still reach the scan.
    """
    return log.distinct()


def valid_changes(log: DataFrame) -> DataFrame:
    """Valid, distinct changes with ``op`` normalised to U or D; ``stored_op``
    keeps it as it was delivered."""
    return applicable_changes(distinct_changes(log))


def applicable_changes(log: DataFrame) -> DataFrame:
    """Like :func:`valid_changes`, but with repeated rows left in.

    A key's winner is the same with and without copies, so what only asks for
    winners or for which loads there are saves an exchange of the whole log.
    """
    return (log.withColumn("stored_op", F.col("op"))
            .withColumn("op", normalized_op())
            .where(F.col("id").isNotNull() & F.col("op").isin(UPSERT, DELETE)))


def invalid_changes(log: DataFrame) -> DataFrame:
    """Rows that cannot be applied (repeats included), with the reason."""
    reason = (F.when(F.col("id").isNull(), F.lit("null_id"))
              .when(normalized_op().isNull() | ~normalized_op().isin(UPSERT, DELETE),
                    F.lit("bad_op")))
    return (log.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*LOG_COLUMNS, "reason"))


def winners(changes: DataFrame, count_as: str | None = None) -> DataFrame:
    """The winning change per table and key (all change columns kept)."""
    cols = [c for c in changes.columns if c not in KEY]
    aggs = [F.max_by(F.struct(*cols), F.struct(*_ORDER)).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    extra = [count_as] if count_as else []
    return (changes.groupBy(*KEY).agg(*aggs)
            .select(*KEY, *[F.col("_w")[c].alias(c) for c in cols], *extra))


def resolve(changes: DataFrame) -> DataFrame:
    """Merge-on-read: current rows from appended valid changes."""
    return (winners(changes).where(F.col("op") == UPSERT).select(*RESOLVED_COLUMNS))


def as_of_load(changes: DataFrame, load_id: int) -> DataFrame:
    """Rows as they stood right after ``load_id``."""
    return resolve(changes.where(F.col("load_id") <= load_id))


def as_of_time(changes: DataFrame, at: dt.datetime) -> DataFrame:
    """Rows as they stood at ``at``, from loads committed by then."""
    return resolve(changes.where(F.col("loaded_at") <= ntz_literal(at)))


def changes_since(changes: DataFrame, since_load: int) -> DataFrame:
    """Net change per key over loads after ``since_load``."""
    return (winners(changes.where(F.col("load_id") > since_load))
            .select(*KEY, "op", "load_id", "seq", *PAYLOAD))


def deleted_keys(changes: DataFrame) -> DataFrame:
    """Keys whose winning change is a delete, with its load and the key's change count."""
    return (winners(changes, count_as="n_changes").where(F.col("op") == DELETE)
            .select(*KEY, F.col("load_id").alias("deleted_in_load"), "n_changes"))


def hot_change_keys(changes: DataFrame, k: int = 5, spread: int = 64) -> DataFrame:
    """The ``k`` most changed keys per table (ties to the smaller id).

    Exact two-stage top-k: first the top ``k`` within each of ``spread``
    hash slices of a table's keys, then the top ``k`` of those candidates.
    No task ever ranks all keys of a large table.
    """
    counts = changes.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_changes"))
    order = [F.desc("n_changes"), F.asc("id")]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(spread)))
    local = (sliced.withColumn("_r", F.row_number().over(
        Window.partitionBy("table_name", "_slice").orderBy(*order)))
             .where(F.col("_r") <= k))
    return (local.withColumn("rank", F.row_number().over(
        Window.partitionBy("table_name").orderBy(*order)).cast("int"))
            .where(F.col("rank") <= k).select("table_name", "rank", "id", "n_changes"))


def key_steps(changes: DataFrame, count_as: str | None = None) -> DataFrame:
    """The change that decides each key's state in each load: the one with the
    highest ``(seq, change_id)``; ``count_as`` names a count of all of them."""
    rest = [c for c in changes.columns if c not in KEY + ["load_id"]]
    aggs = [F.max_by(F.struct(*rest), F.struct("seq", "change_id")).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return (changes.groupBy(*KEY, "load_id").agg(*aggs)
            .select(*KEY, "load_id", "_w.*", *([count_as] if count_as else [])))


def row_versions(changes: DataFrame) -> DataFrame:
    """Every state each row had, with the load that wrote it and the load that
    ended it (null while it is current).  A delete ends a state and is none.

    The window sees at most one row per load of a key.
    """
    after = F.lead(F.struct("load_id", "loaded_at")).over(Window.partitionBy(*KEY).orderBy("load_id"))
    return (key_steps(changes).withColumn("_next", after).where(F.col("op") == UPSERT)
            .select(*KEY, *PAYLOAD, F.col("load_id").alias("from_load"),
                    F.col("_next.load_id").alias("to_load"), F.col("loaded_at").alias("valid_from"),
                    F.col("_next.loaded_at").alias("valid_to")))


def rewritten_files(changes: DataFrame, n_buckets: int = 64) -> DataFrame:
    """Files that copy-on-write writes when each table keeps one per bucket of
    ``id``: a load rewrites a bucket if it upserts a key there or deletes a live one.

    ``n_changes`` is what merge-on-read would append instead; ``rows_carried``
    are rows written again although the load did not change them.
    """
    upsert = (F.col("op") == UPSERT).cast("int")
    was_live = F.lag("_live", 1, 0).over(Window.partitionBy(*KEY).orderBy("load_id"))
    steps = (key_steps(changes, count_as="_n").withColumn("_live", upsert)
             .withColumn("_was", was_live)
             .withColumn("bucket", F.pmod("id", F.lit(n_buckets)).cast("int")))
    by_bucket = Window.partitionBy("table_name", "bucket").orderBy("load_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (steps.groupBy("table_name", "bucket", "load_id")
            .agg(F.sum("_n").alias("n_changes"), F.sum("_live").alias("_upserted"),
                 F.sum(F.col("_live") - F.col("_was")).alias("_delta"),
                 F.max(F.greatest("_live", "_was")).alias("_rewrites"))
            .withColumn("rows_written", F.sum("_delta").over(by_bucket))
            .where(F.col("_rewrites") == 1)
            .select("table_name", "bucket", "load_id", "n_changes", "rows_written",
                    (F.col("rows_written") - F.col("_upserted")).alias("rows_carried")))


def _per_key_load(changes: DataFrame) -> DataFrame:
    """Winner of each key within each load (at most one row per key and load)."""
    w = F.max_by(F.col("op"), F.struct("seq", "change_id"))
    return changes.groupBy(*KEY, "load_id").agg(w.alias("op"))


def load_history(changes: DataFrame) -> DataFrame:
    """Per table and load: time, change counts, running total and live rows.

    Live rows are a running sum of per-load deltas: a key contributes +1 when
    a load leaves it alive after it was not, -1 for the reverse.  The per-key
    window sees at most one row per load the key changed in.
    """
    per_load = (changes.groupBy("table_name", "load_id")
                .agg(F.max("loaded_at").alias("loaded_at"),
                     F.count(F.lit(1)).alias("n_changes"),
                     F.count(F.when(F.col("op") == UPSERT, 1)).alias("n_upserts"),
                     F.count(F.when(F.col("op") == DELETE, 1)).alias("n_deletes")))
    key_loads = _per_key_load(changes).withColumn("_alive", (F.col("op") == UPSERT).cast("int"))
    before = F.lag("_alive", 1, 0).over(Window.partitionBy(*KEY).orderBy("load_id"))
    deltas = (key_loads.withColumn("_delta", F.col("_alive") - before)
              .groupBy("table_name", "load_id").agg(F.sum("_delta").alias("_delta")))
    by_table = Window.partitionBy("table_name").orderBy("load_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_load.join(deltas, ["table_name", "load_id"], "left")
            .withColumn("running_changes", F.sum("n_changes").over(by_table))
            .withColumn("live_rows", F.sum(F.coalesce("_delta", F.lit(0))).over(by_table)
                        .cast("bigint"))
            .select("table_name", "load_id", "loaded_at", "n_changes", "n_upserts",
                    "n_deletes", "running_changes", "live_rows"))


def table_loads(changes: DataFrame) -> DataFrame:
    """Distinct loads per table (one row per table and load)."""
    return changes.groupBy("table_name", "load_id").agg(F.max("loaded_at").alias("loaded_at"))


def surviving_loads(changes: DataFrame, now: dt.datetime, max_age: dt.timedelta,
                    min_keep: int) -> DataFrame:
    """Loads kept by expiry: younger than ``max_age`` or among the newest ``min_keep``."""
    cutoff = ntz_literal(now - max_age)
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("load_id")))
    return (table_loads(changes).withColumn("newest_rank", rank.cast("int"))
            .where((F.col("loaded_at") >= cutoff) | (F.col("newest_rank") <= min_keep))
            .select("table_name", "load_id", "loaded_at", "newest_rank"))


def expire_history(changes: DataFrame, now: dt.datetime, max_age: dt.timedelta,
                   min_keep: int) -> DataFrame:
    """The change log after expiry.

    Changes of surviving loads stay as they are.  Everything up to the newest
    expired load is folded into one baseline upsert per live key, stamped
    with the oldest surviving load, so every surviving version still reads
    the same and expired loads can no longer be read.
    """
    survivors = surviving_loads(changes, now, max_age, min_keep)
    loads = table_loads(changes).join(survivors.select("table_name", "load_id",
                                                       F.lit(True).alias("_keep")),
                                      ["table_name", "load_id"], "left")
    # One row per table: bounded by the number of tables.
    bounds = (loads.groupBy("table_name")
              .agg(F.max(F.when(F.col("_keep").isNull(), F.col("load_id"))).alias("_expired_upto"),
                   F.min_by(F.struct("load_id", "loaded_at"),
                            F.when(F.col("_keep"), F.col("load_id"))).alias("_oldest")))
    kept = (changes.join(survivors.select("table_name", "load_id"), ["table_name", "load_id"],
                         "left_semi")
            .withColumn("op", F.col("stored_op"))
            .select(*LOG_COLUMNS, *PAYLOAD, F.lit(False).alias("is_baseline")))
    folded = winners(changes.join(F.broadcast(bounds.select("table_name", "_expired_upto")),
                                  "table_name")
                     .where(F.col("load_id") <= F.col("_expired_upto"))
                     .drop("_expired_upto"))
    baseline = (folded.where(F.col("op") == UPSERT)
                .join(F.broadcast(bounds.select("table_name", "_oldest")), "table_name")
                .select("change_id", "table_name", "id", F.lit(UPSERT).alias("op"),
                        F.lit(-1).cast("bigint").alias("seq"),
                        F.col("_oldest.load_id").alias("load_id"),
                        F.col("_oldest.loaded_at").alias("loaded_at"),
                        *PAYLOAD, F.lit(True).alias("is_baseline")))
    return kept.unionByName(baseline)


def diff_between_loads(changes: DataFrame, from_load: int, to_load: int) -> DataFrame:
    """Keys added, removed or updated between the states after two loads."""
    before = as_of_load(changes, from_load).select(*KEY, F.struct(*PAYLOAD).alias("_a"))
    after = as_of_load(changes, to_load).select(*KEY, F.struct(*PAYLOAD).alias("_b"))
    change = (F.when(F.col("_a").isNull(), F.lit("added"))
              .when(F.col("_b").isNull(), F.lit("removed"))
              .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("updated")))
    return (before.join(after, KEY, "full_outer").withColumn("change", change)
            .where(F.col("change").isNotNull()).select(*KEY, "change"))


def branch_lines(changes: DataFrame, base_load: int, main_load: int) -> DataFrame:
    """Rows of the tables in three states, told apart by ``line``.

    ``base`` holds the loads up to ``base_load`` and ``main`` those up to
    ``main_load``; on ``branch`` all later ones were applied to the base instead.
    """
    load, order = F.col("load_id"), F.struct(*_ORDER)
    loads = {"base": load <= base_load, "main": load <= main_load,
             "branch": (load <= base_load) | (load > main_load)}
    states = [F.struct(F.lit(line).alias("line"), F.max_by(F.struct("op", *PAYLOAD), F.when(took, order)).alias("row"))
              for line, took in loads.items()]
    return (changes.groupBy(*KEY).agg(F.array(*states).alias("_states")).select(*KEY, F.inline("_states"))
            .where(F.col("row.op") == UPSERT).select("line", *KEY, *[F.col("row")[c].alias(c) for c in PAYLOAD]))


def merge_branch(lines: DataFrame) -> DataFrame:
    """Merge the branch of :func:`branch_lines` into the main line.

    A row comes from the side that changed it since the base.  If both did,
    and not alike, it is a ``conflict`` and the main line's state stays.  Rows
    that the merged tables lack are returned too, with ``present`` false.
    """
    def state(line: str) -> Column:
        return F.first(F.when(F.col("line") == line, F.struct(*PAYLOAD)), ignorenulls=True).alias(line)
    main, branch = F.col("main"), F.col("branch")
    on_main, on_branch = ~main.eqNullSafe(F.col("base")), ~branch.eqNullSafe(F.col("base"))
    result = (F.when(~on_main & ~on_branch, "unchanged").when(~on_branch, "main").when(~on_main, "branch")
              .when(main.eqNullSafe(branch), "both").otherwise("conflict"))
    return (lines.groupBy(*KEY).agg(*[state(line) for line in ("base", "main", "branch")])
            .withColumn("_row", F.when(on_main, main).otherwise(branch))
            .select(*KEY, result.alias("merge_result"), F.col("_row").isNotNull().alias("present"),
                    *[F.col("_row")[c].alias(c) for c in PAYLOAD]))


def without_load(changes: DataFrame, load_id: int) -> DataFrame:
    """Keys whose state a load decides, with the change that decides them without it.

    ``op`` and all that follows is null where there is none; ``undone`` is what
    the load did to the key.
    """
    rest = ["op", *PAYLOAD, "load_id", "seq"]
    order = F.struct(*_ORDER)
    return (changes.groupBy(*KEY).agg(
        F.max_by(F.struct("load_id", "op"), order).alias("_last"),
        F.max_by(F.struct(*rest), F.when(F.col("load_id") != load_id, order)).alias("_before"))
        .where(F.col("_last.load_id") == load_id)
        .select(*KEY, F.col("_last.op").alias("undone"), *[F.col("_before")[c].alias(c) for c in rest]))


def out_of_order_changes(log: DataFrame) -> DataFrame:
    """Changes whose seq is below the largest seq of earlier changes (by
    change_id) of the same load.  The running maximum is block-wise, so a
    large load is not sorted by one task."""
    rows = distinct_changes(log).select("change_id", "load_id", "seq")
    return (running_max_before(rows, ["load_id"], "change_id", "seq", "max_prior_seq")
            .where(F.col("seq") < F.col("max_prior_seq"))
            .select("change_id", "load_id", "seq", "max_prior_seq"))


def partition_values_all_transforms(log: DataFrame, col: str = "processedDatetime") -> DataFrame:
    """Each row's partition values under the year, month, day, hour and void transforms."""
    ts = F.col(col)
    return log.select("change_id", ts.alias(col),
                      *[wall_clock_text(ts, name).alias(name) for name in TIME_FORMATS],
                      F.lit(None).cast("string").alias("void"))


def export_rows_as_json(rows: DataFrame) -> DataFrame:
    """Current rows as JSON messages under the wire names."""
    value = encode_message(**{c: F.col(c) for c in ["id", "type", "message", "rawDatetime",
                                                   "processId", "clientId"]})
    return rows.select("table_name", "id", value.alias("value"))
