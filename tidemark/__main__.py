"""Command line: run the streaming jobs or any report job.

    spark-submit --py-files tidemark.zip -m tidemark ingest --capture DIR \\
        --table PATH --quarantine PATH --checkpoint PATH
    spark-submit ... -m tidemark relay --capture DIR --out PATH --rejects PATH --checkpoint PATH
    spark-submit ... -m tidemark report daily_messages_by_type --tables DIR --out PATH

``--bootstrap-servers`` reads the topic from a broker instead of a capture.
Reports are written as Parquet; streams run until stopped (``--once`` drains
what is available and exits).
"""

from __future__ import annotations

import argparse

from tidemark import model
from tidemark.plans import (change_reports, legacy_loads, spec_reports, storage_reports,
                            table_jobs, topic_reports)
from tidemark.session import build_session, ship_package
from tidemark.sources.topic import stream_broker, stream_capture
from tidemark.streaming import ingest, relay

REPORT_MODULES = (topic_reports, change_reports, storage_reports, spec_reports, legacy_loads,
                  table_jobs)


def _records(spark, args):
    if args.bootstrap_servers:
        limit = {"maxOffsetsPerTrigger": str(args.max_records)} if args.max_records else {}
        return stream_broker(spark, args.bootstrap_servers, args.topic, **limit)
    return stream_capture(spark, args.capture, args.topic, args.max_files)


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "relay"):
        p = sub.add_parser(name)
        p.add_argument("--capture")
        p.add_argument("--bootstrap-servers")
        p.add_argument("--topic", default=model.MESSAGE_TOPIC)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true")
        p.add_argument("--every", default="120 seconds")
        # Bounds of one micro-batch, so that a backlog is worked off in parts.
        p.add_argument("--max-files", type=int, default=100, help="capture files per micro-batch")
        p.add_argument("--max-records", type=int, default=10_000_000, help="broker records per micro-batch")
    sub.choices["ingest"].add_argument("--table", required=True)
    sub.choices["ingest"].add_argument("--quarantine", required=True)
    sub.choices["relay"].add_argument("--out", required=True)
    sub.choices["relay"].add_argument("--rejects", required=True)
    r = sub.add_parser("report")
    r.add_argument("job")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"tidemark-{args.command}")
    if spark.sparkContext.master.startswith("local"):
        ship_package(spark)
    if args.command == "ingest":
        query = ingest.start_ingest(_records(spark, args), args.table, args.quarantine,
                                    args.checkpoint, trigger=_trigger(args))
        query.awaitTermination()
    elif args.command == "relay":
        query = relay.start_relay(_records(spark, args), args.out, args.rejects, args.checkpoint,
                                  trigger=_trigger(args))
        query.awaitTermination()
    else:
        job = next((getattr(m, args.job) for m in REPORT_MODULES if hasattr(m, args.job)), None)
        if job is None:
            raise SystemExit(f"unknown job {args.job!r}")
        job(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
