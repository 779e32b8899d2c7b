"""Property: decoding undoes encoding, for rows with any text and any 64-bit ids."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import model
from tidemark.functions.encode import encode_message
from tidemark.operators.messages import decode_records

longs = st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1)
texts = st.one_of(st.none(), st.text(max_size=40))
rows = st.lists(st.tuples(longs, texts, texts, texts, longs, longs), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_decode_undoes_encode(spark, batch):
    schema = ("id bigint, type string, message string, rawDatetime string, processId bigint, "
              "clientId bigint")
    df = spark.createDataFrame(batch, schema)
    encoded = df.select(encode_message(**{c: F.col(c) for c in model.PAYLOAD_COLUMNS}).alias("value"))
    decoded = decode_records(encoded).collect()
    assert all(r.outcome == "kept" for r in decoded)
    got = sorted((tuple(r[c] for c in model.PAYLOAD_COLUMNS) for r in decoded), key=repr)
    assert got == sorted(batch, key=repr)
