"""Bring quarantined messages back that can be read under relaxed rules.

A replay takes the rows of a quarantine, appends what can now be read to the
message table and writes the rest as a new quarantine, payloads untouched.  Its
rows in the table are a load of their own, numbered downwards from -1 and so
apart from the stream's batches.  Both outputs appear in one step each and are
left alone once they are there, so a replay that stopped half-way is repeated
without loading anything twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tidemark.operators.messages import decode_relaxed, rejected
from tidemark.session import is_folder, shared_root
from tidemark.sources.lake import MESSAGE_TABLE_LAYOUT, Layout, folder_beside, publish_folder, write_table
from tidemark.streaming.ingest import LOAD_COLUMN, stamped_rows


def replay_quarantine(quarantine: DataFrame, table_path: str, remaining_path: str, replay: int = 1,
                      clock: Column | None = None) -> DataFrame:
    """Replay number ``replay`` (from 1) of a message table's ``quarantine``.

    Returns every quarantined row with ``old_reason`` and what decoding gives
    now.  Messages without any field leave the quarantine and are not loaded.
    """
    spark = quarantine.sparkSession
    shared_root(spark)
    # Decoded once for the two outputs and the result.
    decoded = decode_relaxed(quarantine.withColumnRenamed("reason", "old_reason")).checkpoint()
    outputs = [(f"{table_path}/{LOAD_COLUMN}={-replay}", stamped_rows(decoded, clock), MESSAGE_TABLE_LAYOUT),
               (remaining_path, rejected(decoded).select(quarantine.columns), Layout())]
    for target, rows, layout in outputs:
        if not is_folder(spark, target):
            aside = folder_beside(target)
            write_table(rows, aside, layout)
            publish_folder(spark, aside, target)
    return decoded
