"""Command line: ``python -m shoplens list`` or
``python -m shoplens run JOB FOLDER [--param NAME=VALUE ...] [--show N | --output PATH]`` or
``python -m shoplens serve SERVICE ADDRESS FOLDER [--topic NAME] [--redis HOST] [--stop-words PATH]``.

``run``: ``FOLDER`` holds the tables as ``<name>.parquet``. ``--param`` passes a job
argument (for example ``--param start=2017-10-01 --param k=20``; whole
numbers are passed as integers). Results are shown (default 20 rows) or
written as Parquet to ``--output``.

``serve`` runs until it is stopped, and resumes where it was if started again on
the same ``FOLDER``, which keeps its state. ``ADDRESS`` names the topic's servers
or the socket as ``host:port``.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.jobs import JOBS, STREAM_JOBS
from shoplens.operators.words import stop_list
from shoplens.session import build_session
from shoplens.sources.sinks import redis_client_factory
from shoplens.streaming import turnover, word_counts
from shoplens.streaming.runner import StreamRun


def start_service(spark, args: argparse.Namespace) -> list:
    """Start the service that the command line asks for; returns its queries."""
    run = StreamRun(args.folder)
    if args.service == "turnover":
        client = redis_client_factory(args.redis) if args.redis else None
        return turnover.start_turnover_service(spark, args.address, run, args.topic or "orders", client_factory=client,
                                               max_offsets_per_trigger=args.most_offsets)
    if args.service == "topic-words":
        return [word_counts.start_topic_word_count(spark, args.address, args.topic or "words", run,
                                                   max_offsets_per_trigger=args.most_offsets)]
    host, _, port = args.address.rpartition(":")
    if args.service == "batch-words":
        return [word_counts.start_socket_batch_word_count(spark, host, int(port), run)]
    stop = stop_list(spark.read.parquet(args.stop_words)) if args.stop_words else None
    return [word_counts.start_socket_word_count(spark, host, int(port), run, stop=stop)]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", nargs="?", help="without it, top_categories and table_preview read the catalog's own tables")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--master")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    serve = sub.add_parser("serve", help="run a stream service until it is stopped")
    serve.add_argument("service", choices=["turnover", "topic-words", "words", "batch-words"])
    serve.add_argument("address")
    serve.add_argument("folder")
    serve.add_argument("--topic")
    serve.add_argument("--most-offsets", type=int, help="most messages of a batch")
    serve.add_argument("--redis", help="host of the hash that turnover is served from")
    serve.add_argument("--stop-words", help="Parquet table with a column word")
    serve.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name}{'  (stream)' if name in STREAM_JOBS else ''}")
        return 0
    spark = build_session(args.master)
    if args.command == "serve":
        start_service(spark, args)
        spark.streams.awaitAnyTermination()
        return 0
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    result = JOBS[args.job](spark, args.folder, **params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
