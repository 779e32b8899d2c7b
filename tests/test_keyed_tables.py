"""Keyed tables: buckets that split, and the clients' newest messages kept by a stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark import model
from tidemark.operators.keyed_store import KeyedStore
from tidemark.plans import topic_reports
from tidemark.session import is_folder
from tidemark.sources.topic import read_capture, stream_capture
from tidemark.streaming import client_state


def test_buckets_split_as_they_grow(spark, work_dir):
    rows = lambda start, end: spark.range(start, end).selectExpr("id", "concat('v', id) AS value")
    store = KeyedStore(spark, work_dir, rows(0, 1).schema, ["id"], max_rows=200)
    for version, (start, end) in enumerate([(0, 150), (150, 900), (800, 2500), (5, 6)]):
        store.merge(version, rows(start, end), lambda old, new: F.coalesce(new, old))
        sizes = store._rows(store.buckets()).groupBy("bucket").count().collect()
        assert max(r["count"] for r in sizes) <= 200
    assert len(store.buckets(0)) == 1 and len(store.buckets()) > 12
    assert {tuple(r) for r in store.read().select("id", "value").collect()} == {(i, f"v{i}") for i in range(2500)}
    assert store.read(1).count() == 900
    assert [v for v in store.buckets().values() if v == 3] == [3]
    # A bucket whose rows are all gone stays in force and takes new ones.
    store.merge(4, rows(0, 2500), lambda old, new: F.when(F.lit(False), new))
    assert store.read().isEmpty() and len(store.buckets()) == len(store.buckets(3))
    store.merge(5, rows(7, 8), lambda old, new: new)
    assert [r.id for r in store.read().collect()] == [7]


def newest(spark, folder):
    best = {}
    for r in topic_reports.kept_messages(spark, folder).where("clientId is not null").collect():
        key = (r.event_ts, r.koffset, r.kpartition)
        if r.clientId not in best or key > best[r.clientId][0]:
            best[r.clientId] = (key, (r.clientId, r.event_ts, r.kpartition, r.koffset, r.id, r.type, r.message, r.processId))
    return {row for _, row in best.values()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_state_is_the_same_for_any_batches_and_restarts(spark, work_dir, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = newest(spark, folder)
    capture, table, checkpoint = f"{work_dir}/capture", f"{work_dir}/table", f"{work_dir}/checkpoint"
    # Late first: the newest messages arrive in the first files.
    read_capture(spark, folder).repartitionByRange(4, F.desc("broker_ts")).write.parquet(capture)

    def run():
        stream = stream_capture(spark, capture, model.MESSAGE_TOPIC, max_files_per_trigger=1)
        query = client_state.start_client_state(stream, table, checkpoint, {"availableNow": True}, max_rows=50)
        query.awaitTermination()
        return {tuple(r) for r in client_state.read_client_state(spark, table).collect()}

    assert run() == want
    assert is_folder(spark, f"{table}/version=3")
    # The last batch was written but its commit got lost: it is replayed.
    for name in ("3", ".3.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run() == want
    with pytest.raises(ValueError):
        client_state.start_client_state(stream_capture(spark, capture, model.MESSAGE_TOPIC), table, f"{work_dir}/new")
