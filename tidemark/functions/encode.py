"""Encoding canonical rows back into JSON messages under their wire names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import model


def encode_message(**columns: Column) -> Column:
    """JSON text with exactly the six wire keys, nulls written as null.

    Pass the canonical columns by table name (id, type, message, rawDatetime,
    processId, clientId); missing ones are written as null.
    """
    fields = []
    for wire in model.WIRE_KEYS:
        name = model.WIRE_TO_COLUMN[wire]
        col = columns.get(name, F.lit(None))
        fields.append(col.alias(wire))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
