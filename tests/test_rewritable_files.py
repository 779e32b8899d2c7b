"""Deletes that rewrite only the files they touch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark import model
from tidemark.operators.rewritable_files import RewritableTable
from tidemark.plans import table_jobs


def files(folder):
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n))
            for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_files_with_the_client_are_written_again(spark, work_dir, scale):
    rows = table_jobs.broker_time_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).persist()
    client = rows.where("clientId is not null").groupBy("clientId").count().orderBy("count", "clientId").first()[0]
    table = RewritableTable(spark, work_dir, model.CANONICAL_SCHEMA, table_jobs.HOUR_LAYOUT)
    table.append(rows)
    assert same(table.read().select(rows.columns), rows)
    before, wanted = files(work_dir), F.col("clientId") == client
    holding = table._in_force().where(wanted).select("file").distinct().count()
    assert 0 < table.delete(wanted) == holding < len(before)
    after = files(work_dir)
    assert before.items() <= after.items()
    left = rows.where(~F.coalesce(wanted, F.lit(False)))
    assert same(table.read().select(rows.columns), left)
    assert spark.read.parquet(*(after.keys() - before.keys())).where(wanted).isEmpty()
    assert table.delete(wanted) == 0 and table.delete(F.col("clientId") == -5) == 0 and files(work_dir) == after
    # A file that was written again can be hit again, and new rows join the table.
    table.append(rows.where(wanted))
    assert same(table.read().select(rows.columns), rows)
    table.delete(F.lit(True))
    assert table.read().isEmpty()


def test_query_leaves_all_other_rows(spark, sf001):
    rows = table_jobs.broker_time_rows(spark, sf001)
    left = table_jobs.delete_client_messages(spark, sf001)
    assert same(left.union(table_jobs.point_lookup_by_client(spark, sf001)), rows)
    assert left.where("clientId = 1900000007").isEmpty() and left.count() < rows.count()
