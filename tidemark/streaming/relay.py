"""Relay: clean messages from one topic to another.

Kept messages are re-encoded as JSON with exactly the six wire keys (nulls
written as null) and published without a key.  Empty records are dropped;
rejected ones are logged to a rejects table with their reason and the relay
goes on.  The transform is stateless, so the relay scales with the topic's
partitions and late records pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import model
from tidemark.session import refuse_new_checkpoint
from tidemark.functions.encode import encode_message
from tidemark.operators.messages import decode_records, kept, rejected
from tidemark.sources.lake import writer_options, Layout
from tidemark.streaming.ingest import decode_batch

_WIRE_FIELDS = {"id": "id", "type": "type", "message": "message", "rawDatetime": "rawDatetime",
                "processId": "process_id", "clientId": "client_id"}


def relay_records(records: DataFrame) -> DataFrame:
    """Kept records with ``value`` re-encoded and the fields under wire names."""
    out = kept(decode_records(records))
    value = encode_message(**{c: F.col(c) for c in model.PAYLOAD_COLUMNS})
    return out.select(*[c for c in records.columns if c != "value"], value.alias("value"),
                      *[F.col(c).alias(w) for c, w in _WIRE_FIELDS.items()])


def start_relay(records: DataFrame, output_path: str, rejects_path: str, checkpoint: str,
                trigger: dict | None = None, sink_format: str = "text",
                sink_options: dict | None = None):
    """Start the relay stream.

    ``sink_format`` ``text`` writes one JSON text per line into
    ``output_path``; ``kafka`` publishes to the topic named in
    ``sink_options`` (``topic``, ``kafka.bootstrap.servers``).  Rejected
    records go to ``rejects_path`` in the same micro-batch.

    Folder output is replay-safe (a replayed batch overwrites its own
    ``batch=N`` folder); a new checkpoint on existing output is refused.  A broker sink is at-least-once: a batch replayed
    after a crash publishes its records again, as the broker has no
    transactional overwrite here.
    """
    for folder in (output_path, rejects_path) if sink_format == "text" else (rejects_path,):
        refuse_new_checkpoint(records.sparkSession, checkpoint, folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_batch(batch).persist()
        try:
            good = kept(decoded).select(encode_message(
                **{c: F.col(c) for c in model.PAYLOAD_COLUMNS}).alias("value"))
            if sink_format == "kafka":
                good.write.format("kafka").options(**(sink_options or {})).save()
            else:
                good.write.mode("overwrite").text(f"{output_path}/batch={batch_id}")
            (rejected(decoded).select("topic", "kpartition", "koffset", "value", "reason")
             .write.mode("overwrite").options(**writer_options(Layout()))
             .parquet(f"{rejects_path}/batch={batch_id}"))
        finally:
            decoded.unpersist()

    writer = records.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
