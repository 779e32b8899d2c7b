"""Event time read from producer text: exact shapes only, with one match per text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.event_time import parse_event_time


def test_exact_shapes_are_read_with_one_match(spark):
    want = {
        "2026-03-02T00:00:02.178696": dt.datetime(2026, 3, 2, 0, 0, 2, 178696),
        "2026-12-31T23:59:59.5": dt.datetime(2026, 12, 31, 23, 59, 59, 500000),
        "2026-02-30T00:00:00.1": None, "2026-13-01T00:00:00.1": None, "2026-03-02T00:00:02": None,
        "2026-03-02T00:00:02.1234567": None, "2026-03-02T00:00:02.1\n": None, " 2026-03-02T00:00:02.1": None, "": None}
    texts = spark.createDataFrame([(t,) for t in want], "t string")
    parsed = texts.select("t", parse_event_time(F.col("t")).alias("ts"))
    assert {r.t: r.ts for r in parsed.collect()} == want
    plan = parsed._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") + plan.count("regexp") == 1
