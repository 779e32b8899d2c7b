"""Quarantined messages replayed under relaxed rules, and steps between message types."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plain_decoder import KNOWN, decode
from sql_oracle import assert_same_rows
from tidemark.operators.messages import dedupe_redelivered, type_transitions
from tidemark.operators.quarantine import replay_quarantine
from tidemark.plans import table_jobs, topic_reports
from tidemark.streaming.ingest import read_message_table


def relaxed(value):
    """What the strict rules give for the payload without mark, unknown keys and processing time."""
    value = (value or "").removeprefix("\ufeff") if value is not None else None
    try:
        pairs, _ = json.JSONDecoder(object_pairs_hook=tuple).raw_decode((value or "").lstrip())
    except ValueError:
        return decode(value)
    if not value.lstrip().startswith("{"):
        return decode(value)
    # Written again as text, so repeated keys and large numbers stay as they are.
    known = [(k, v) for k, v in pairs if k in KNOWN - {"processedDatetime"}]
    return decode("{" + ",".join(f"{json.dumps(k)}:{json.dumps(v) if not isinstance(v, tuple) else '[]'}"
                                 for k, v in known) + "}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_loads_what_relaxed_rules_read(spark, work_dir, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = table_jobs.replay_quarantined_messages(spark, folder, work_dir).collect()
    quarantined = topic_reports.quarantine_rejected_messages(spark, folder).collect()
    want = [(r.kpartition, r.koffset, r.reason, *relaxed(r.value)) for r in quarantined]
    assert_same_rows([tuple(r) for r in rows], want)
    kept = [r for r in rows if r.outcome == "kept"]
    table = read_message_table(spark, f"{work_dir}/table")
    assert kept and sorted(r.id for r in table.collect()) == sorted(r.id for r in kept)
    left = spark.read.parquet(f"{work_dir}/quarantine")
    values = {(r.kpartition, r.koffset): r.value for r in quarantined}
    assert left.count() == sum(r.outcome == "rejected" for r in rows)
    assert all(r.value == values[r.kpartition, r.koffset] for r in left.collect())
    # The same replay again, and the next one over what was left, load nothing.
    table_jobs.replay_quarantined_messages(spark, folder, work_dir)
    replay_quarantine(left, f"{work_dir}/table", f"{work_dir}/quarantine-2", replay=2)
    assert read_message_table(spark, f"{work_dir}/table").count() == len(kept)


def test_relaxed_rules(spark):
    # made-up payloads
    cases = {'\ufeff{"id":1}': (1, None), '\ufeff\ufeff{"id":1}': (None, "syntax"), '{"id":2,"x":{"a":1,"a":2}}': (2, None),
             '{"id":3,"processedDatetime":{"a":1,"a":2}}': (3, None), '{"id":{"a":1,"a":2}}': (None, "bad_value"),
             '{"x":1}': (None, None), '{"id":4,"x":}': (None, "syntax"), '{"type":"a","ID":1}': (None, "null_id")}
    from tidemark.operators.messages import decode_relaxed
    rows = decode_relaxed(spark.createDataFrame([(v,) for v in cases], "value string")).collect()
    assert {r.value: (r.id, r.reason) for r in rows} == cases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_steps_between_types_match_a_plain_pass(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    first = {}
    for r in topic_reports.kept_messages(spark, folder).collect():
        if r.id not in first or (r.koffset, r.kpartition) < (first[r.id].koffset, first[r.id].kpartition):
            first[r.id] = r
    by_client, steps = defaultdict(list), defaultdict(list)
    for r in first.values():
        if r.clientId is not None:
            by_client[r.clientId].append((r.event_ts, r.id, r.type))
    for client, rows in by_client.items():
        rows.sort(key=lambda r: r[:2])
        for (before, _, one), (after, _, other) in zip(rows, rows[1:]):
            steps[one, other].append((client, (after - before).total_seconds()))
    want = [(*types, len(s), len({c for c, _ in s}), sum(g for _, g in s) / len(s), max(g for _, g in s))
            for types, s in steps.items()]
    assert_same_rows([tuple(r) for r in topic_reports.message_type_transitions(spark, folder).collect()], want)
    messages = spark.createDataFrame([(r.clientId, r.id, r.type, r.event_ts) for r in first.values()],
                                     "clientId long, id long, type string, event_ts timestamp_ntz")
    assert_same_rows([tuple(r) for r in type_transitions(messages, slot_seconds=1).collect()], want)
    assert type_transitions(messages.where(F.lit(False))).isEmpty()


def test_steps_of_first_deliveries_with_nulls_and_one_shuffle_of_messages(spark):
    # made-up deliveries: (kpartition, koffset, id, clientId, type, seconds after noon)
    deliveries = [(0, 1, 1, 7, "a", 0), (0, 1, 1, 7, "a", 0), (1, 5, 1, 7, "b", 9), (0, 2, 2, 7, None, 2),
                  (0, 3, 3, 7, "a", 7205), (0, 4, 4, None, "a", 3), (0, 9, 4, 7, "a", 3), (0, 5, 5, None, "b", 4)]
    msgs = spark.createDataFrame(deliveries, "kpartition int, koffset long, id long, clientId long, type string, s int")
    msgs = msgs.withColumn("event_ts", F.expr("TIMESTAMP_NTZ'2024-01-01 12:00:00' + make_interval(0, 0, 0, 0, 0, 0, s)"))
    first = dedupe_redelivered(msgs.drop("s"), keep=("event_ts",))
    assert first.columns == ["id", "kpartition", "koffset", "type", "clientId", "event_ts", "n_deliveries"]
    assert {r.id: (r.koffset, r.clientId, r.n_deliveries) for r in first.collect()} == {
        1: (1, 7, 3), 2: (2, 7, 1), 3: (3, 7, 1), 4: (4, None, 2), 5: (5, None, 1)}
    steps = type_transitions(first)
    assert_same_rows([tuple(r) for r in steps.collect()], [("a", None, 1, 1, 2.0, 2.0), (None, "a", 1, 1, 7203.0, 7203.0)])
    final = steps._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
