"""Command line: ``python -m textgraph <job> ...`` runs one job on a Spark session.

Submit it with spark-submit on a cluster, or run it directly for a local session.
"""

from __future__ import annotations

import argparse

from textgraph.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="textgraph")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="job", required=True)

    wc = sub.add_parser("wordcount", help="count words of text files")
    wc.add_argument("--mode", choices=["unicode", "ascii", "space"], default="unicode")
    wc.add_argument("inputs", nargs="+")
    wc.add_argument("output")

    wf = sub.add_parser("wordcount-per-file", help="count words of each text file into an output of its own")
    wf.add_argument("inputs", nargs="+")
    wf.add_argument("output")

    rec = sub.add_parser("recommend", help="friend recommendations from adjacency text")
    rec.add_argument("--cohort", default="", help="comma-separated user ids for the report")
    rec.add_argument("--k", type=int, default=10)
    rec.add_argument("--text-ids", action="store_true", help="keep ids verbatim as text")
    rec.add_argument("inputs", nargs="+")
    rec.add_argument("output")

    for name, help_text in [("map", "adjacency text -> pair evidence lines"),
                            ("shard", "pair evidence -> pair counts in bucket folders"),
                            ("reduce", "pair counts -> scored candidate lists"),
                            ("merge", "scored lists from several shards -> top-k lines")]:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("inputs", nargs="+")
        p.add_argument("output")

    ca = sub.add_parser("clean-adjacency", help="mutual, deduplicated, sorted friend lists")
    ca.add_argument("inputs", nargs="+")
    ca.add_argument("output")

    aq = sub.add_parser("adjacency-quality", help="defect counts and quarantined friend-list lines")
    aq.add_argument("inputs", nargs="+")
    aq.add_argument("output")

    rq = sub.add_parser("records-quality", help="issue counts and quarantined run records")
    rq.add_argument("inputs", nargs="+")
    rq.add_argument("output")

    for name, help_text in [("stream-wordcount", "running word counts per file from a folder of text_lines Parquet"),
                            ("stream-records", "current run records from a folder of run_records Parquet"),
                            ("stream-windows", "hourly run-time windows from a folder of run_records Parquet")]:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--max-files-per-trigger", type=int, default=None)
        p.add_argument("--continuous", action="store_true", help="keep running (default: process what is there)")
        p.add_argument("source")
        p.add_argument("table")
        p.add_argument("checkpoint")

    tr = sub.add_parser("timing-report", help="summary statistics of run-record JSON")
    tr.add_argument("inputs", nargs="+")
    tr.add_argument("output")

    il = sub.add_parser("ingest-logs", help="run records, totals and failure excerpts from captured run output (JSON Lines)")
    il.add_argument("inputs", nargs="+")
    il.add_argument("output")

    args = parser.parse_args(argv)
    spark = build_session(args.master, f"textgraph-{args.job}")
    if args.job == "wordcount":
        from textgraph.plans.wordcount import word_count_job
        word_count_job(spark, args.inputs, args.output, args.mode)
    elif args.job == "wordcount-per-file":
        from textgraph.plans.wordcount import word_count_per_file_job
        word_count_per_file_job(spark, args.inputs, args.output)
    elif args.job == "recommend":
        from textgraph.plans.friends import recommend_job
        cohort = [x.strip() if args.text_ids else int(x) for x in args.cohort.split(",") if x.strip()]
        recommend_job(spark, args.inputs, args.output, cohort or None, args.k,
                      "string" if args.text_ids else "bigint")
    elif args.job in ("map", "shard", "reduce", "merge"):
        from textgraph.plans import shards
        getattr(shards, f"{args.job}_job")(spark, args.inputs, args.output)
    elif args.job == "clean-adjacency":
        from textgraph.plans.friends import clean_adjacency_job
        clean_adjacency_job(spark, args.inputs, args.output)
    elif args.job == "adjacency-quality":
        from textgraph.plans.friends import adjacency_quality_job
        adjacency_quality_job(spark, args.inputs, args.output)
    elif args.job == "records-quality":
        from textgraph.plans.runlogs import run_records_quality_job
        run_records_quality_job(spark, args.inputs, args.output)
    elif args.job.startswith("stream-"):
        _run_stream(spark, args)
    elif args.job == "ingest-logs":
        from textgraph.plans.runlogs import benchmark_ingest_job
        from textgraph.sources.tables import TABLE_SCHEMAS
        benchmark_ingest_job(spark.read.schema(TABLE_SCHEMAS["run_outputs"]).json(args.inputs), args.output)
    elif args.job == "timing-report":
        from textgraph.plans.runlogs import timing_report_job
        timing_report_job(spark, args.inputs, args.output)
    spark.stop()


def _run_stream(spark, args) -> None:
    from textgraph.sources.tables import TABLE_SCHEMAS
    from textgraph.streaming.sources import stream_parquet
    name = "text_lines" if args.job == "stream-wordcount" else "run_records"
    source = stream_parquet(spark, args.source, TABLE_SCHEMAS[name], args.max_files_per_trigger)
    once = not args.continuous
    if args.job == "stream-wordcount":
        from textgraph.streaming.word_count import start_word_count_stream
        query = start_word_count_stream(source, args.table, args.checkpoint, available_now=once,
                                        processing_time=None if once else "30 seconds")
    elif args.job == "stream-records":
        from textgraph.streaming.records import start_records_upsert
        query = start_records_upsert(source, args.table, args.checkpoint, available_now=once)
    else:
        from textgraph.streaming.windows import start_windowed_run_times
        query = start_windowed_run_times(source, args.table, args.checkpoint, available_now=once)
    query.awaitTermination()


if __name__ == "__main__":
    main()
