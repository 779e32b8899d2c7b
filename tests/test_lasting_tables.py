"""Tables survive replays, restarts, null partition values and other paths."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark import model
from tidemark.functions.event_time import parse_event_time
from tidemark.sources.topic import stream_capture_table
from tidemark.streaming import counts, ingest, relay


def records(spark, n=40):
    rows = [("t", 0, i, f'{{"id":{i},"type":"a","message":"m","client_id":{i},"process_id":{i}}}') for i in range(n)]
    return spark.createDataFrame(rows, "topic string, kpartition int, koffset long, value string").withColumn(
        "broker_ts", F.lit("2026-03-02 10:00:00").cast("timestamp_ntz"))


def test_batch_replayed_an_hour_later_replaces_itself(spark, work_dir):
    for hour in ("10", "11"):
        ingest.write_batch(records(spark), 0, f"{work_dir}/t", f"{work_dir}/q",
                           clock=F.lit(f"2026-03-02 {hour}:30:00"))
    assert ingest.read_message_table(spark, f"{work_dir}/t").count() == 40
    files = duckdb.sql(f"SELECT path_in_schema, count(*), count(bloom_filter_offset), max(bloom_filter_length) "
                       f"FROM parquet_metadata('{work_dir}/t/**/*.parquet') "
                       "WHERE path_in_schema IN ('clientId', 'processId') GROUP BY 1").fetchall()
    assert len(files) == 2 and all(chunks == filters for _, chunks, filters, _ in files)


def test_capture_folder_given_as_uri(spark, sf001):
    plain, uri = (stream_capture_table(spark, root, model.MESSAGE_TOPIC) for root in (sf001, f"file://{sf001}"))
    seen = []
    for source in (plain, uri):
        query = (source.writeStream.format("memory").queryName(f"seen{len(seen)}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        seen.append(spark.table(f"seen{len(seen)}").count())
    assert seen[0] == seen[1] > 0


def test_new_checkpoint_on_existing_output_is_refused(spark, sf001, work_dir):
    source = stream_capture_table(spark, sf001, model.MESSAGE_TOPIC)
    spark.range(1).write.parquet(f"{work_dir}/out/batch=0")
    with pytest.raises(ValueError, match="own checkpoint"):
        relay.start_relay(source, f"{work_dir}/out", f"{work_dir}/rejects", f"{work_dir}/new")
    with pytest.raises(ValueError, match="own checkpoint"):
        counts.start_minute_counts(source, f"{work_dir}/out", f"{work_dir}/new")


def test_trailing_newline_is_no_event_time(spark):
    texts = spark.createDataFrame([("2026-03-02T10:00:00.5",), ("2026-03-02T10:00:00.5\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_event_time(F.col("t"))).collect()] == [False, True]
