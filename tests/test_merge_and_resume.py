"""Loads merged into stored tables, consumers resumed from their commits, and sessions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sql_oracle import compare
from tidemark.operators import changes, merging
from tidemark.plans import change_reports, table_jobs, topic_reports


def files(folder):
    return {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("max_rows", [merging.MAX_ROWS, 60])
def test_merged_load_rewrites_only_what_it_touches(spark, work_dir, scale, max_rows):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    log = change_reports.valid_change_log(spark, folder)
    tables = merging.stored_tables(spark, log, work_dir, max_rows)
    merging.create_tables(spark, changes.as_of_load(log, 46), work_dir, 46, max_rows)
    before, held = files(work_dir), tables.buckets(46)
    compare(merging.merge_load(spark, log, work_dir, 47, max_rows), folder, change_reports.MERGED_LOAD_47_SQL)
    after = files(work_dir)
    assert before <= after
    keys = log.where("load_id = 47").select("table_name", "id").distinct()
    touched = {r[0] for r in tables._placed(keys, held).select("bucket").collect()}
    written = {b for b, version in tables.buckets(47).items() if version == 47}
    assert {b for b in held if any(w.startswith(b) for w in written)} == touched & held.keys()
    compare(merging.merge_load(spark, log, work_dir, 47, max_rows), folder, change_reports.MERGED_LOAD_47_SQL)
    assert files(work_dir) == after


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_withdrawn_load_leaves_no_trace(spark, work_dir, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    log = change_reports.applicable_change_log(spark, folder)
    merging.create_tables(spark, changes.resolve(log), work_dir, 0, 60)
    tables, before = merging.stored_tables(spark, log, work_dir, 60), files(work_dir)
    held = tables.buckets()
    compare(merging.withdraw_load(spark, log, work_dir, 40, 1, 60), folder, change_reports.WITHDRAWN_LOAD_40_SQL)
    assert before <= files(work_dir)
    keys = changes.without_load(log, 40).select("table_name", "id")
    touched = {r[0] for r in tables._placed(keys, held).select("bucket").distinct().collect()}
    assert touched and {b for b, version in tables.buckets().items() if version == 0} == held.keys() - touched
    # Again, and a load that never was: the rows stay.
    want = {tuple(r) for r in tables.read().select(changes.RESOLVED_COLUMNS).collect()}
    for version, load in ((2, 40), (3, 10_000)):
        rows = merging.withdraw_load(spark, log if load == 40 else log.where("load_id <> 40"), work_dir, load, version, 60)
        assert {tuple(r) for r in rows.select(changes.RESOLVED_COLUMNS).collect()} == want


def test_merging_a_branch_from_either_side(spark, sf001):
    log = change_reports.applicable_change_log(spark, sf001)
    lines = changes.branch_lines(log, 23, 35)
    swapped = lines.withColumn("line", F.expr("if(line = 'main', 'branch', if(line = 'branch', 'main', line))"))
    one, other = ({(r.table_name, r.id): r for r in changes.merge_branch(side).collect()} for side in (lines, swapped))
    names = {"main": "branch", "branch": "main"}
    assert one.keys() == other.keys() and {r.merge_result for r in one.values()} >= {"main", "branch", "unchanged"}
    for key, row in one.items():
        assert other[key].merge_result == names.get(row.merge_result, row.merge_result)
        assert row.merge_result == "conflict" or row[3:] == other[key][3:]


def test_emptied_bucket_stays_empty(spark, work_dir):
    log = spark.createDataFrame(
        [(1, "t", 5, "U", 0, 1), (2, "t", 5, "D", 0, 2), (3, "t", 6, "U", 0, 1)],
        "change_id long, table_name string, id long, op string, seq long, load_id long")
    log = log.select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(
        changes.PAYLOAD, ["string"] * 3 + ["long"] * 2 + ["timestamp_ntz"])])
    merging.create_tables(spark, changes.as_of_load(log, 1), work_dir, 1)
    rows = merging.merge_load(spark, log, work_dir, 2).select("id", "merge_action").collect()
    assert [tuple(r) for r in rows] == [(6, "kept")]


def test_second_resume_delivers_nothing(spark, sf001, work_dir):
    first = table_jobs.resume_consumers_and_commit(spark, sf001, work_dir).collect()
    expected = defaultdict(int)
    kept = topic_reports.kept_messages(spark, sf001).select("kpartition", "koffset").collect()
    for row in first:
        for k in kept:
            expected[row.group_id, row.kpartition] += k.kpartition == row.kpartition and k.koffset >= row.resume_offset
    assert {(r.group_id, r.kpartition): r.n_delivered for r in first} == dict(expected)
    assert sum(expected.values()) > 0
    second = table_jobs.resume_consumers_and_commit(spark, sf001, work_dir).collect()
    assert all(r.n_delivered == 0 and r.new_offset == r.resume_offset for r in second)
    assert {(r.group_id, r.kpartition, r.new_offset) for r in first} == {
        (r.group_id, r.kpartition, r.new_offset) for r in second}


def test_sessions_match_a_plain_pass(spark, sf001):
    by_client, want = defaultdict(list), set()
    for r in topic_reports.kept_messages(spark, sf001).where("clientId is not null").collect():
        by_client[r.clientId].append((r.event_ts, r.type))
    for client, rows in by_client.items():
        runs = []
        for at, kind in sorted(rows, key=lambda r: r[0]):
            if not runs or at - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append((at, kind))
        want |= {(client, run[0][0], run[-1][0], len(run), len({k for _, k in run} - {None})) for run in runs}
    assert {tuple(r) for r in topic_reports.client_sessions(spark, sf001).collect()} == want
