"""Strict decoding: hand-written cases and a record-by-record comparison with
the plain-Python statement of the rules over whole capture tables."""

from __future__ import annotations

import pytest

from plain_decoder import decode as plain_decode
from tidemark.operators.messages import decode_records

COLS = ["outcome", "reason", "id", "type", "message", "rawDatetime", "processId", "clientId"]

# Payloads made up for the test, many deliberately broken.
CASES = [
    ('{"id":1,"type":"a"}', ("kept", None, 1, "a", None, None, None, None)),
    ('{"type":"a"}', ("rejected", "null_id") + (None,) * 6),
    ('{"message":""}', ("rejected", "null_id") + (None,) * 6),
    ("{}", ("empty", None) + (None,) * 6),
    ('{"type":null}', ("empty", None) + (None,) * 6),
    ('{"id":null}', ("kept", None, 0) + (None,) * 5),
    ('{"id":""}', ("kept", None, 0) + (None,) * 5),
    ('{"id":"7"}', ("kept", None, 7) + (None,) * 5),
    ('{"id":7.9}', ("kept", None, 7) + (None,) * 5),
    ('{"id":-7.9}', ("kept", None, -7) + (None,) * 5),
    ('{"id":1,"type":5}', ("kept", None, 1, "5") + (None,) * 4),
    ('{"id":1,"type":true}', ("kept", None, 1, "true") + (None,) * 4),
    ('{"id":1,"id":2}', ("kept", None, 2) + (None,) * 5),
    ('{"id":1} x', ("kept", None, 1) + (None,) * 5),
    ('{"id":1,"processedDatetime":null}', ("kept", None, 1) + (None,) * 5),
    ('{"id":9223372036854775807}', ("kept", None, 9223372036854775807) + (None,) * 5),
    ('{"id":9223372036854775808}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":"x"}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":" 7"}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":true}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":1,"type":{"a":1}}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":1,"type":{"a":1,"a":2}}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":1,"extra":{"a":1,"a":2}}', ("rejected", "unknown_key") + (None,) * 6),
    ("{'id':{'a':1,'a':2}}", ("rejected", "syntax") + (None,) * 6),
    ('{"id":1,"type":[1]}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":1,"processedDatetime":"2024-01-01"}', ("rejected", "bad_value") + (None,) * 6),
    ('{"id":1,"extra":2}', ("rejected", "unknown_key") + (None,) * 6),
    ('{"ID":1}', ("rejected", "unknown_key") + (None,) * 6),
    ('{"id":true,"datetime":"x"}', ("rejected", "unknown_key") + (None,) * 6),
    ('{"id":1', ("rejected", "syntax") + (None,) * 6),
    ("{'id':1}", ("rejected", "syntax") + (None,) * 6),
    ('{"id":NaN}', ("rejected", "syntax") + (None,) * 6),
    ('﻿{"id":1}', ("rejected", "syntax") + (None,) * 6),
    ("null", ("rejected", "not_object") + (None,) * 6),
    ('[{"id":1}]', ("rejected", "not_object") + (None,) * 6),
    ("5", ("rejected", "not_object") + (None,) * 6),
    ('"abc"', ("rejected", "not_object") + (None,) * 6),
    ("", ("rejected", "not_object") + (None,) * 6),
    ("   ", ("rejected", "not_object") + (None,) * 6),
    (None, ("rejected", "not_object") + (None,) * 6),
    ('  {"id":3,\n "type":"x"}\n', ("kept", None, 3, "x") + (None,) * 4),
]


def _decode_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = decode_records(df).orderBy("i").select(*COLS).collect()
    return [tuple(r) for r in rows]


def test_cases(spark):
    got = _decode_values(spark, [v for v, _ in CASES])
    for (value, want), have in zip(CASES, got):
        assert have == want, value


def test_column_form_agrees(spark):
    from pyspark.sql import functions as F

    from tidemark.functions.decode import decode_payload
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    rows = df.select("i", decode_payload(F.col("value")).alias("d")).orderBy("i").collect()
    for (value, want), row in zip(CASES, rows):
        assert tuple(row.d) == want, value


def test_cases_agree_with_plain_decoder():
    for value, want in CASES:
        assert plain_decode(value) == want, value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_captured_record_matches_plain_decoder(spark, scale):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "topic_records.parquet")
    records = spark.read.parquet(path).select("topic", "kpartition", "koffset", "value")
    decoded = decode_records(records).select("value", *COLS).collect()
    assert decoded
    mismatches = []
    for row in decoded:
        want = plain_decode(row["value"])
        have = tuple(row[c] for c in COLS)
        if have != want:
            mismatches.append((row["value"], have, want))
    assert not mismatches, mismatches[:5]
