"""Command line: run a named job, ingest logs with quarantine, or start one
of the streaming jobs.  Paths, connection settings and job parameters are
options; nothing is fixed in the jobs.

    python -m sluice list
    python -m sluice run JOB --tables DIR --output PATH [--format parquet] [--param k=v ...]
    python -m sluice ingest {orders,receipts,sensor-lines} --tables DIR --kept PATH --quarantine PATH
    python -m sluice word-count --landing DIR --sink DIR --checkpoint DIR [--once]
    python -m sluice late-windows --landing DIR --sink DIR --checkpoint DIR [--once]
    python -m sluice cdc --changes DIR --state DIR --checkpoint DIR [--once]
    python -m sluice cdc-compact --state DIR
    python -m sluice relay --tables DIR --servers HOSTS --topic NAME
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sluice import jobs
from sluice.session import build_session


def _param(text: str) -> tuple[str, object]:
    key, _, value = text.partition("=")
    try:
        return key, int(value)
    except ValueError:
        return key, value


def _session(args) -> SparkSession:
    conf = dict(_param(c) for c in args.conf or [])
    return build_session("sluice", master=args.master, conf={k: str(v) for k, v in conf.items()})


def _write(df, path: str, fmt: str, mode: str) -> None:
    df.write.mode(mode).format(fmt).save(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--conf", action="append", help="extra Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")

    run = sub.add_parser("run", help="run a named batch job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="overwrite")
    run.add_argument("--param", action="append", help="job parameter key=value")

    ingest = sub.add_parser("ingest", help="typed ingestion with a quarantine table")
    ingest.add_argument("log", choices=["orders", "receipts", "sensor-lines"])
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--kept", required=True)
    ingest.add_argument("--quarantine", required=True)

    for name in ("word-count", "late-windows", "cdc"):
        stream = sub.add_parser(name, help=f"start the {name} stream")
        stream.add_argument("--landing" if name != "cdc" else "--changes", required=True, dest="source")
        stream.add_argument("--sink" if name != "cdc" else "--state", required=True, dest="target")
        stream.add_argument("--checkpoint", required=True)
        stream.add_argument("--once", action="store_true", help="process what has landed, then stop")

    compact = sub.add_parser("cdc-compact", help="fold the change-table deltas into a snapshot")
    compact.add_argument("--state", required=True)

    relay = sub.add_parser("relay", help="SQL relay from the CSV topic table to a message topic")
    relay.add_argument("--tables", required=True)
    relay.add_argument("--servers", required=True)
    relay.add_argument("--topic", required=True)

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(jobs.catalogue()))
        return 0
    spark = _session(args)
    if args.command == "run":
        params = dict(_param(p) for p in args.param or [])
        _write(jobs.run(spark, args.job, args.tables, **params), args.output, args.format, args.mode)
    elif args.command == "ingest":
        from sluice.plans import orders
        from sluice.sources.lines import parse_sensor_lines
        from sluice.sources.tables import read_table
        if args.log == "orders":
            kept, bad = orders.split_order_log(read_table(spark, args.tables, "order_events"))
        elif args.log == "receipts":
            kept, bad = orders.split_receipt_log(read_table(spark, args.tables, "receipts"))
        else:
            kept, bad = parse_sensor_lines(read_table(spark, args.tables, "sensor_lines"))
        _write(kept, args.kept, "parquet", "overwrite")
        _write(bad, args.quarantine, "parquet", "overwrite")
    elif args.command == "word-count":
        from sluice.sources.tables import read_table_stream
        from sluice.streaming.word_count import start_word_count
        lines = read_table_stream(spark, args.source, "text_lines")
        start_word_count(lines, args.target, args.checkpoint, available_now=args.once).awaitTermination()
    elif args.command == "late-windows":
        from sluice.streaming.late_windows import start_late_window_counts
        start_late_window_counts(spark, args.source, args.target, args.checkpoint,
                                 available_now=args.once).awaitTermination()
    elif args.command == "cdc":
        from sluice.sources.tables import read_table_stream
        from sluice.streaming.cdc import start_current_table
        changes = read_table_stream(spark, args.source, "sensor_changes")
        start_current_table(changes, args.target, args.checkpoint, available_now=args.once).awaitTermination()
    elif args.command == "cdc-compact":
        from sluice.streaming.cdc import compact
        print(compact(spark, args.state))
    elif args.command == "relay":
        from sluice.plans.topics import topic_sql_relay
        from sluice.sinks.topics import write_topic
        write_topic(topic_sql_relay(spark, args.tables).select("value"), args.servers, args.topic)
    return 0


if __name__ == "__main__":
    sys.exit(main())
