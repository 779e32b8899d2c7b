"""Specs carried out in the session catalog: rows stay, a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from tidemark.operators.evolution import Column
from tidemark.plans import legacy_loads

SPEC = ("spec_id long, namespace string, table_name string, revision int, "
        "columns array<struct<name:string,type:string,required:boolean>>, "
        "partition_fields array<struct<name:string,transform:string>>, properties array<struct<key:string,value:string>>, "
        "compaction struct<enabled:boolean,target_size_bytes:bigint,split_open_file_cost:bigint,split_lookback:int>")


def files(folder):
    return {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_refused_type_changes_are_logged(spark, sf001, caplog):
    legacy_loads.widen_types(spark, sf001)
    assert {r.args[0] for r in caplog.records} == {"id", "clientId"}
