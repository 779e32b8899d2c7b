"""Jobs that write tables: their results against brute-force pandas
computations, and the laws they promise (same rows after compaction and
layout changes, pruned scans, bounded file counts)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from plain_decoder import decode
from sql_oracle import _norm, assert_same_rows
from tidemark import model
from tidemark.plans import change_reports as C
from tidemark.plans import table_jobs as T
from tidemark.plans import topic_reports as R

FIELDS = ["outcome", "reason", "id", "type", "message", "rawDatetime", "processId", "clientId"]
CANONICAL = list(model.CANONICAL_COLUMNS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def kept_rows(folder):
    """Kept messages with processedDatetime taken as broker_ts (pandas)."""
    raw = pd.read_parquet(os.path.join(folder, "topic_records.parquet"))
    raw = raw[raw.topic == "bench.messages"]
    d = pd.DataFrame([decode(v) for v in raw.value], columns=FIELDS, index=raw.index)
    frame = pd.concat([raw.drop(columns=["headers"]), d], axis=1)
    frame = frame[frame.outcome == "kept"].copy()
    frame["processedDatetime"] = frame.broker_ts
    return frame


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def _pd_rows(frame, cols):
    out = []
    for rec in frame[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v))
                               else (v.to_pydatetime() if hasattr(v, "to_pydatetime")
                                     else (v.item() if hasattr(v, "item") else v)))
                         for v in rec))
    return out


def test_ingest_partition_counts(spark, folder, kept_rows):
    hour = kept_rows.broker_ts.dt.strftime("%Y-%m-%d-%H")
    want = [(h, len(g), g.id.nunique()) for h, g in kept_rows.groupby(hour)]
    assert_same_rows(_rows(T.ingest_partition_counts(spark, folder)), want)


def test_point_lookup_by_client(spark, folder, kept_rows):
    got = T.point_lookup_by_client(spark, folder)
    want = kept_rows[kept_rows.clientId == 1900000007]
    assert_same_rows(_rows(got, CANONICAL), _pd_rows(want, CANONICAL))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "clientId" in plan.split("PushedFilters")[1].split("]")[0]


def test_table_scan_time_range_prunes_partitions(spark, folder, kept_rows):
    got = T.table_scan_time_range(spark, folder)
    lo, hi = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 3, 6)
    want = kept_rows[(kept_rows.broker_ts >= lo) & (kept_rows.broker_ts < hi)]
    assert_same_rows(_rows(got, CANONICAL), _pd_rows(want, CANONICAL))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processedDatetime_hour" in plan


def test_evolve_partitions_keeps_rows(spark, folder, kept_rows):
    got = T.evolve_partitions(spark, folder)
    want = kept_rows.copy()
    want["processedDatetime_hour"] = want.broker_ts.dt.strftime("%Y-%m-%d-%H")
    cols = CANONICAL + ["processedDatetime_hour"]
    assert_same_rows(_rows(got, cols), _pd_rows(want, cols))


def test_unified_message_table_sources(spark, folder, kept_rows):
    got = {r[0]: r[1] for r in T.unified_message_table(spark, folder).groupBy("source").count().collect()}
    legacy = pd.read_parquet(os.path.join(folder, "legacy_rows.parquet"))
    assert got["stream"] == len(kept_rows)
    assert got["legacy"] == int(legacy.id.notna().sum())
    assert got["landed"] == T.backfill_landed_lines(spark, folder).count()


def _landed(folder):
    lines = pd.read_parquet(os.path.join(folder, "landed_lines.parquet"))
    values = [v[:-1] if v.endswith("\r") else v for v in lines.line]
    d = pd.DataFrame([decode(v) for v in values], columns=FIELDS, index=lines.index)
    return pd.concat([lines, d], axis=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_and_object_summary(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    frame = _landed(folder)
    kept = frame[frame.outcome == "kept"].copy()
    kept["processedDatetime"] = kept.object_modified
    cols = ["object_key", "line_no"] + CANONICAL
    assert_same_rows(_rows(T.backfill_landed_lines(spark, folder), cols), _pd_rows(kept, cols))
    want = []
    for key, g in frame.groupby("object_key"):
        rec = [key, g.object_modified.max().to_pydatetime(), len(g), int((g.outcome == "kept").sum()),
               int((g.outcome == "empty").sum()), int((g.outcome == "rejected").sum())]
        rec += [int((g.reason == r).sum()) for r in model.REJECT_REASONS]
        want.append(tuple(rec))
    assert_same_rows(_rows(T.landed_object_summary(spark, folder)), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resume_from_commits(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = pd.read_parquet(os.path.join(folder, "topic_records.parquet"))
    commits = pd.read_parquet(os.path.join(folder, "offset_commits.parquet"))
    for group, job in (("ingest-raw-zone", T.resume_ingest_from_commits),
                       ("relay-clean", T.relay_resume_from_commits)):
        mine = commits[(commits.group_id == group) & (commits.topic == "bench.messages")]
        latest = (mine.sort_values(["committed_at", "commit_id"]).groupby("kpartition")
                  .committed_offset.last().to_dict())
        t = raw[raw.topic == "bench.messages"]
        t = t[[o >= latest.get(p, -1) for p, o in zip(t.kpartition, t.koffset)]]
        kept = [(p, o, *decode(v)[2:]) for p, o, v in zip(t.kpartition, t.koffset, t.value)
                if decode(v)[0] == "kept"]
        got = job(spark, folder)
        cols = ["kpartition", "koffset", "id", "type", "message", "rawDatetime"]
        cols += ["processId", "clientId"] if "processId" in got.columns else ["process_id", "client_id"]
        assert_same_rows(_rows(got, cols), [tuple(_norm(x) for x in k) for k in kept])


def test_export_current_rows_as_json(spark, folder):
    current = {(r.table_name, r.id): r for r in C.resolve_changes_merge_on_read(spark, folder).collect()}
    exported = C.export_current_rows_as_json(spark, folder).collect()
    assert len(exported) == len(current)
    for r in exported:
        obj = json.loads(r.value)
        assert set(obj) == set(model.WIRE_KEYS)
        row = current[(r.table_name, r.id)]
        assert (obj["id"], obj["type"], obj["message"], obj["rawDatetime"], obj["process_id"],
                obj["client_id"]) == (row.id, row.type, row.message, row.rawDatetime, row.processId,
                                      row.clientId)
