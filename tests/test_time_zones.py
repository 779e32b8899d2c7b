"""Results do not depend on the session time zone: all times are wall-clock
TIMESTAMP_NTZ values and every conversion is zone-free."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import change_reports as C
from tidemark.plans import table_jobs as T
from tidemark.plans import topic_reports as R

JOBS = [R.extract_event_time, R.hourly_message_counts, R.processing_lag_by_hour,
        R.daily_messages_by_type, R.late_message_report, R.event_time_fallback_counts,
        C.scan_as_of_time, C.surviving_loads, C.expire_history, C.partition_values_all_transforms,
        T.ingest_partition_counts, T.table_scan_time_range]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_time_zone(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    utc = sorted(map(tuple, job(spark, folder).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, job(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
