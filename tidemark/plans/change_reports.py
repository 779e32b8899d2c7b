"""Jobs over the change log of keyed tables: current state, time travel,
history, expiry and data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.session import new_work_dir
from tidemark.sources import inputs
from tidemark.sources.lake import folder_beside, publish_folder

# History retention of the message tables: one hour, at least three versions.
MAX_AGE = dt.timedelta(hours=1)
MIN_KEEP = 3


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw change log."""
    return inputs.read_input(spark, root, inputs.CHANGE_LOG)


def valid_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid, distinct changes with normalised operations."""
    return C.valid_changes(change_log(spark, root))


def applicable_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid changes, repeated rows included: enough for winners and lists of loads."""
    return C.applicable_changes(change_log(spark, root))


def resolve_changes_merge_on_read(spark: SparkSession, root: str) -> DataFrame:
    """Append every load's changes unchanged to a stored log and resolve the current rows as it is read."""
    log, path = change_log(spark, root), f"{new_work_dir(spark, 'change_log')}/changes"
    log.hint("rebalance", "load_id").write.mode("append").partitionBy("load_id").parquet(path)
    return C.resolve(C.applicable_changes(spark.read.schema(log.schema).parquet(path)))


def scan_as_of_load(spark: SparkSession, root: str, as_of_load: int = 23) -> DataFrame:
    """Every table's rows right after ``as_of_load``."""
    return C.as_of_load(applicable_change_log(spark, root), as_of_load)


def scan_as_of_time(spark: SparkSession, root: str,
                    at: dt.datetime = dt.datetime(2026, 3, 5, 12, 0, 0)) -> DataFrame:
    """Every table's rows at ``at``, from loads committed by then."""
    return C.as_of_time(applicable_change_log(spark, root), at)


def changes_since_load(spark: SparkSession, root: str, since_load: int = 40) -> DataFrame:
    """Net change per key over loads after ``since_load``."""
    return C.changes_since(applicable_change_log(spark, root), since_load)


def deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest valid change is a delete."""
    return C.deleted_keys(valid_change_log(spark, root))


def hot_change_keys(spark: SparkSession, root: str) -> DataFrame:
    """The five most changed keys of each table."""
    return C.hot_change_keys(valid_change_log(spark, root), k=5)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Each table's loads with change counts, running total and live rows."""
    return C.load_history(valid_change_log(spark, root))


def row_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each row ever had, with the loads between which it was valid."""
    return C.row_versions(valid_change_log(spark, root))


def copy_on_write_versions(spark: SparkSession, root: str, n_buckets: int = 64) -> DataFrame:
    """Every data file version copy-on-write writes, next to what merge-on-read appends."""
    return C.rewritten_files(valid_change_log(spark, root), n_buckets)


def surviving_loads(spark: SparkSession, root: str,
                    now: dt.datetime = dt.datetime(2026, 3, 9, 0, 30, 0)) -> DataFrame:
    """Loads kept by expiry (one hour, at least three per table)."""
    return C.surviving_loads(applicable_change_log(spark, root), now, MAX_AGE, MIN_KEEP)


def expire_history(spark: SparkSession, root: str,
                   now: dt.datetime = dt.datetime(2026, 3, 9, 0, 30, 0)) -> DataFrame:
    """The change log after expiry: surviving changes plus one baseline per live key."""
    return C.expire_history(valid_change_log(spark, root), now, MAX_AGE, MIN_KEEP)


def diff_between_loads(spark: SparkSession, root: str, from_load: int = 20,
                       to_load: int = 30) -> DataFrame:
    """Keys added, removed or updated between two loads."""
    return C.diff_between_loads(applicable_change_log(spark, root), from_load, to_load)


def merge_table_branches(spark: SparkSession, root: str, base_load: int = 23, main_load: int = 35,
                         work: str | None = None) -> DataFrame:
    """Merge the loads after ``main_load``, applied apart from the main line, back into it.

    Below ``work``, ``lines`` holds each line's tables, and the merged ones appear
    in ``merged`` in one step, under ``present=true``; what they lack lies beside them.
    """
    work = work or new_work_dir(spark, "branches")
    lines = C.branch_lines(applicable_change_log(spark, root), base_load, main_load)
    lines.write.partitionBy("line").parquet(f"{work}/lines")
    merged = C.merge_branch(spark.read.schema(lines.schema).parquet(f"{work}/lines"))
    aside = folder_beside(f"{work}/merged")
    merged.write.partitionBy("present").parquet(aside)
    publish_folder(spark, aside, f"{work}/merged")
    return spark.read.schema(merged.schema).parquet(f"{work}/merged").select(merged.columns)


def quarantine_invalid_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that cannot be applied, with the reason."""
    return C.invalid_changes(change_log(spark, root))


def out_of_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes with a lower seq than an earlier change of the same load."""
    return C.out_of_order_changes(change_log(spark, root))


def partition_values_all_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Partition values of every change row under each time transform."""
    return C.partition_values_all_transforms(change_log(spark, root))


def export_current_rows_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish current rows as JSON lines under the wire names, a folder per table, and read them back."""
    path = f"{new_work_dir(spark, 'export')}/messages"
    rows = C.export_rows_as_json(C.resolve(applicable_change_log(spark, root)))
    rows.select("table_name", "value").write.partitionBy("table_name").text(path)
    lines = spark.read.schema("value string, table_name string").text(path)
    return lines.select("table_name", F.get_json_object("value", "$.id").cast("bigint").alias("id"), "value")


# Reference SQL (DuckDB) for these jobs, over the change log registered as a view.
# Valid, distinct changes and the winner order shared by the queries below.
_VALID = """
WITH v AS (
  SELECT * REPLACE (upper(trim(op)) AS op), op AS stored_op FROM (SELECT DISTINCT * FROM change_log)
  WHERE id IS NOT NULL AND upper(trim(op)) IN ('U', 'D'))
"""
_PAYLOAD = "type, message, rawDatetime, processId, clientId, processedDatetime"
_WINNER = "row_number() OVER (PARTITION BY table_name, id ORDER BY load_id DESC, seq DESC, change_id DESC)"

CURRENT_ROWS_SQL = _VALID + f"""
SELECT table_name, id, {_PAYLOAD}, load_id, seq
FROM (SELECT *, {_WINNER} AS rn FROM v) WHERE rn = 1 AND op = 'U'
"""

ROWS_AS_OF_LOAD_23_SQL = _VALID + f"""
SELECT table_name, id, {_PAYLOAD}, load_id, seq
FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <= 23) WHERE rn = 1 AND op = 'U'
"""

ROWS_AS_OF_TIME_SQL = _VALID + f"""
SELECT table_name, id, {_PAYLOAD}, load_id, seq
FROM (SELECT *, {_WINNER} AS rn FROM v WHERE loaded_at <= TIMESTAMP '2026-03-05 12:00:00')
WHERE rn = 1 AND op = 'U'
"""

NET_CHANGES_SINCE_40_SQL = _VALID + f"""
SELECT table_name, id, op, load_id, seq, {_PAYLOAD}
FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id > 40) WHERE rn = 1
"""

DELETED_KEYS_SQL = _VALID + f"""
SELECT table_name, id, load_id AS deleted_in_load, n_changes
FROM (SELECT *, {_WINNER} AS rn, count(*) OVER (PARTITION BY table_name, id) AS n_changes FROM v)
WHERE rn = 1 AND op = 'D'
"""

HOT_KEYS_SQL = _VALID + """
SELECT table_name, rank, id, n_changes FROM (
  SELECT table_name, id, n_changes,
         row_number() OVER (PARTITION BY table_name ORDER BY n_changes DESC, id)::INT AS rank
  FROM (SELECT table_name, id, count(*) AS n_changes FROM v GROUP BY ALL))
WHERE rank <= 5
"""

LOAD_HISTORY_SQL = _VALID + """
, loads AS (
  SELECT table_name, load_id, max(loaded_at) AS loaded_at, count(*) AS n_changes,
         count(*) FILTER (WHERE op = 'U') AS n_upserts, count(*) FILTER (WHERE op = 'D') AS n_deletes
  FROM v GROUP BY ALL),
state AS (
  SELECT l.table_name, l.load_id AS at_load, v.op,
         row_number() OVER (PARTITION BY l.table_name, l.load_id, v.id
                            ORDER BY v.load_id DESC, v.seq DESC, v.change_id DESC) AS rn
  FROM loads l JOIN v ON v.table_name = l.table_name AND v.load_id <= l.load_id),
live AS (SELECT table_name, at_load, count(*) FILTER (WHERE op = 'U') AS live_rows
         FROM state WHERE rn = 1 GROUP BY ALL)
SELECT l.table_name, l.load_id, l.loaded_at, l.n_changes, l.n_upserts, l.n_deletes,
       sum(l.n_changes) OVER (PARTITION BY l.table_name ORDER BY l.load_id) AS running_changes,
       live.live_rows
FROM loads l JOIN live ON live.table_name = l.table_name AND live.at_load = l.load_id
"""

_SURVIVORS = """
, loads AS (SELECT table_name, load_id, max(loaded_at) AS loaded_at FROM v GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY load_id DESC)::INT
                    AS newest_rank FROM loads),
survivors AS (SELECT * FROM ranked
              WHERE loaded_at >= TIMESTAMP '2026-03-09 00:30:00' - INTERVAL 1 HOUR OR newest_rank <= 3)
"""

SURVIVING_LOADS_SQL = _VALID + _SURVIVORS + """
SELECT table_name, load_id, loaded_at, newest_rank FROM survivors
"""

EXPIRED_HISTORY_SQL = _VALID + _SURVIVORS + f"""
, bounds AS (
  SELECT r.table_name,
         max(r.load_id) FILTER (WHERE s.load_id IS NULL) AS expired_upto,
         min(s.load_id) AS oldest_load
  FROM ranked r LEFT JOIN survivors s ON s.table_name = r.table_name AND s.load_id = r.load_id
  GROUP BY r.table_name),
base AS (
  SELECT *, {_WINNER} AS rn
  FROM (SELECT v.* FROM v JOIN bounds b ON v.table_name = b.table_name
        WHERE v.load_id <= b.expired_upto))
SELECT change_id, table_name, id, stored_op AS op, seq, load_id, loaded_at, {_PAYLOAD}, false AS is_baseline
FROM v WHERE (table_name, load_id) IN (SELECT (table_name, load_id) FROM survivors)
UNION ALL
SELECT base.change_id, base.table_name, base.id, 'U', -1, b.oldest_load, s.loaded_at,
       {', '.join('base.' + c.strip() for c in _PAYLOAD.split(','))}, true
FROM base JOIN bounds b ON base.table_name = b.table_name
JOIN survivors s ON s.table_name = b.table_name AND s.load_id = b.oldest_load
WHERE base.rn = 1 AND base.op = 'U'
"""

INVALID_CHANGES_SQL = """
SELECT change_id, table_name, id, op, seq, load_id, loaded_at,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'bad_op' END AS reason
FROM change_log
WHERE id IS NULL OR op IS NULL OR upper(trim(op)) NOT IN ('U', 'D')
"""

OUT_OF_ORDER_SQL = """
SELECT change_id, load_id, seq, max_prior_seq FROM (
  SELECT change_id, load_id, seq,
         max(seq) OVER (PARTITION BY load_id ORDER BY change_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_seq
  FROM (SELECT DISTINCT * FROM change_log))
WHERE seq < max_prior_seq
"""

PARTITION_VALUES_SQL = """
SELECT change_id, processedDatetime, strftime(processedDatetime, '%Y') AS year,
       strftime(processedDatetime, '%Y-%m') AS month, strftime(processedDatetime, '%Y-%m-%d') AS day,
       strftime(processedDatetime, '%Y-%m-%d-%H') AS hour, NULL::VARCHAR AS void
FROM change_log
"""

DIFF_20_30_SQL = _VALID + f"""
, a AS (SELECT * FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <= 20) WHERE rn = 1 AND op = 'U'),
b AS (SELECT * FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <= 30) WHERE rn = 1 AND op = 'U')
SELECT coalesce(a.table_name, b.table_name) AS table_name, coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'updated' END AS change
FROM a FULL OUTER JOIN b ON a.table_name = b.table_name AND a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR (a.type, a.message, a.rawDatetime, a.processId, a.clientId, a.processedDatetime)
      IS DISTINCT FROM (b.type, b.message, b.rawDatetime, b.processId, b.clientId, b.processedDatetime)
"""

# Each state of a row with the load that ended it.
_VERSIONS = _VALID + """
, steps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id, load_id
                                              ORDER BY seq DESC, change_id DESC) AS rn FROM v) WHERE rn = 1),
versions AS (
  SELECT *, load_id AS from_load, loaded_at AS valid_from,
         lead(load_id) OVER key AS to_load, lead(loaded_at) OVER key AS valid_to
  FROM steps WINDOW key AS (PARTITION BY table_name, id ORDER BY load_id))
"""

ROW_VERSIONS_SQL = _VERSIONS + f"""
SELECT table_name, id, {_PAYLOAD}, from_load, to_load, valid_from, valid_to FROM versions WHERE op = 'U'
"""

REWRITTEN_FILES_SQL = _VERSIONS + """
, touched AS (SELECT table_name, ((id % 64 + 64) % 64)::INT AS bucket, load_id, count(*) AS n_changes
              FROM v GROUP BY ALL)
SELECT t.table_name, t.bucket, t.load_id, t.n_changes,
       count(*) FILTER (WHERE coalesce(r.to_load > t.load_id, true)) AS rows_written,
       count(*) FILTER (WHERE coalesce(r.to_load > t.load_id, true) AND r.from_load < t.load_id) AS rows_carried
FROM touched t JOIN versions r
  ON r.table_name = t.table_name AND (r.id % 64 + 64) % 64 = t.bucket AND r.from_load <= t.load_id AND r.op = 'U'
GROUP BY ALL
HAVING bool_or(r.from_load = t.load_id OR coalesce(r.to_load = t.load_id, false))
"""

MERGED_LOAD_47_SQL = _VALID + f"""
, before AS (SELECT * FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id < 47) WHERE rn = 1 AND op = 'U'),
after AS (SELECT * FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <= 47) WHERE rn = 1 AND op = 'U')
SELECT table_name, id, {_PAYLOAD}, load_id, seq,
       CASE WHEN load_id < 47 THEN 'kept' WHEN (table_name, id) IN (SELECT (table_name, id) FROM before)
            THEN 'updated' ELSE 'inserted' END AS merge_action
FROM after
"""

MERGED_BRANCHES_SQL = _VALID + f"""
, base AS (SELECT * FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <= 23) WHERE rn = 1 AND op = 'U'),
main AS (SELECT * FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <= 35) WHERE rn = 1 AND op = 'U'),
branch AS (SELECT * FROM (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <= 23 OR load_id > 35) WHERE rn = 1 AND op = 'U'),
keys AS (SELECT table_name, id FROM base UNION SELECT table_name, id FROM main UNION SELECT table_name, id FROM branch),
states AS (
  SELECT k.table_name, k.id,
         (SELECT row({_PAYLOAD}) FROM base s WHERE s.table_name = k.table_name AND s.id = k.id) AS b,
         (SELECT row({_PAYLOAD}) FROM main s WHERE s.table_name = k.table_name AND s.id = k.id) AS m,
         (SELECT row({_PAYLOAD}) FROM branch s WHERE s.table_name = k.table_name AND s.id = k.id) AS r
  FROM keys k),
decided AS (
  SELECT *, CASE WHEN m IS NOT DISTINCT FROM b AND r IS NOT DISTINCT FROM b THEN 'unchanged'
                 WHEN r IS NOT DISTINCT FROM b THEN 'main' WHEN m IS NOT DISTINCT FROM b THEN 'branch'
                 WHEN m IS NOT DISTINCT FROM r THEN 'both' ELSE 'conflict' END AS merge_result FROM states),
held AS (SELECT d.*, merge_result = 'branch' AS from_branch FROM decided d)
SELECT h.table_name, h.id, merge_result, coalesce(m.id, r.id) IS NOT NULL AS present,
       {', '.join(f'CASE WHEN from_branch THEN r.{c.strip()} ELSE m.{c.strip()} END AS {c.strip()}' for c in _PAYLOAD.split(','))}
FROM held h
LEFT JOIN main m ON NOT from_branch AND m.table_name = h.table_name AND m.id = h.id
LEFT JOIN branch r ON from_branch AND r.table_name = h.table_name AND r.id = h.id
"""

WITHDRAWN_LOAD_40_SQL = _VALID + f"""
, before AS (SELECT *, {_WINNER} AS rn FROM v),
after AS (SELECT *, {_WINNER} AS rn FROM v WHERE load_id <> 40)
SELECT table_name, id, {', '.join('a.' + c.strip() for c in _PAYLOAD.split(','))}, a.load_id, a.seq,
       CASE WHEN b.load_id <> 40 THEN 'kept' WHEN b.op = 'D' THEN 'revived' ELSE 'reverted' END AS undo_action
FROM after a JOIN before b USING (table_name, id) WHERE a.rn = 1 AND b.rn = 1 AND a.op = 'U'
"""
