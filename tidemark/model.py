"""The message model: wire keys, canonical table columns and their types."""

from __future__ import annotations

from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Topics of the message capture.
MESSAGE_TOPIC = "bench.messages"

# JSON keys a message may carry, in wire order, and the extra key that has a
# setter on the producer side (accepted only when null).
WIRE_KEYS = ("id", "type", "message", "rawDatetime", "process_id", "client_id")
PROCESSING_KEY = "processedDatetime"
KNOWN_KEYS = WIRE_KEYS + (PROCESSING_KEY,)

# Table column for each wire key (the two id-like keys change spelling).
WIRE_TO_COLUMN = {
    "id": "id",
    "type": "type",
    "message": "message",
    "rawDatetime": "rawDatetime",
    "process_id": "processId",
    "client_id": "clientId",
}

PAYLOAD_COLUMNS = ("id", "type", "message", "rawDatetime", "processId", "clientId")
CANONICAL_COLUMNS = PAYLOAD_COLUMNS + ("processedDatetime",)

CANONICAL_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("type", StringType(), True),
    StructField("message", StringType(), True),
    StructField("rawDatetime", StringType(), True),
    StructField("processId", LongType(), True),
    StructField("clientId", LongType(), True),
    StructField("processedDatetime", TimestampNTZType(), True),
])

# Decode outcomes and reject reasons.
KEPT, EMPTY, REJECTED = "kept", "empty", "rejected"
SYNTAX, NOT_OBJECT, UNKNOWN_KEY, BAD_VALUE, NULL_ID = (
    "syntax", "not_object", "unknown_key", "bad_value", "null_id")
REJECT_REASONS = (SYNTAX, NOT_OBJECT, UNKNOWN_KEY, BAD_VALUE, NULL_ID)


def extended_schema(schema: StructType, *fields: tuple[str, str]) -> StructType:
    """A copy of ``schema`` with extra (name, type) fields appended."""
    out = StructType(list(schema.fields))
    for name, dtype in fields:
        out = out.add(name, dtype)
    return out
