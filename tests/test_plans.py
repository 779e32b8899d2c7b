"""Physical plans: filters reach the scan, decoding stays in the JVM, and a
filter on the decode result is not pushed below the decode."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import change_reports as C
from tidemark.plans import topic_reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", [R.decode_messages, R.daily_messages_by_type, R.late_message_report,
                                 R.consumer_lag_by_partition, C.load_history])
def test_no_python_in_plan(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_filter_reaches_scan(spark, folder):
    plan = _plan(R.decode_messages(spark, folder))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,bench.messages)]" in plan


def test_kept_filter_is_not_pushed_into_scan(spark, folder):
    plan = _plan(R.daily_messages_by_type(spark, folder))
    scan_filters = [line for line in plan.splitlines() if "FileScan" in line]
    assert scan_filters and all("from_json" not in line for line in scan_filters)
    assert plan.count("from_json(") == 1


def test_columns_are_pruned(spark, folder):
    plan = _plan(R.payload_size_stats(spark, folder))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "headers" not in scan and "record_key" not in scan
