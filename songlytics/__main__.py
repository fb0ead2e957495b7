"""Command line: run the catalog report or count text lines on any Spark master.

    python -m songlytics report --songs PATH --terms PATH --out DIR [--raw]
    python -m songlytics lines --text PATH [--needle a --needle b] [--raw]
    python -m songlytics query NAME --tables DIR

Paths are Parquet line tables, or delivered text files (plain or compressed)
with ``--raw``.  The session comes from ``spark-submit`` settings when run
there, and otherwise from ``--master``.
"""

from __future__ import annotations

import argparse

from songlytics import jobs
from songlytics.plans import text
from songlytics.session import build_session
from songlytics.sinks.report import catalog_report
from songlytics.sources.lines import read_delivered_files, read_line_table
from songlytics.sources.terms import read_text_lines


def _lines(spark, path: str, raw: bool):
    return read_delivered_files(spark, path) if raw else read_line_table(spark, path)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="songlytics")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="answer the eleven catalog questions")
    report.add_argument("--songs", required=True)
    report.add_argument("--terms", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--raw", action="store_true", help="inputs are delivered text files")

    lines = commands.add_parser("lines", help="count lines containing substrings")
    lines.add_argument("--text", required=True)
    lines.add_argument("--needle", action="append")
    lines.add_argument("--raw", action="store_true")

    query = commands.add_parser("query", help="run one job over a folder of line tables")
    query.add_argument("name")
    query.add_argument("--tables", required=True)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "report":
        written = catalog_report(_lines(spark, args.songs, args.raw),
                                 _lines(spark, args.terms, args.raw), args.out)
        for row in written.orderBy("question", "line_no").collect():
            print(f"{row['question']}\t{row['line']}")
    elif args.command == "lines":
        text_lines = read_text_lines(_lines(spark, args.text, args.raw))
        if args.needle:
            for row in text.lines_containing(text_lines, args.needle).collect():
                print(f"Lines with {row['needle']}: {row['n_lines']}")
        else:
            counts = text.readme_line_counts(text_lines)
            print(text.line_count_message(counts).first()["message"])
    else:
        job = getattr(jobs, args.name, None) or getattr(jobs, f"{args.name}_job", None)
        if job is None:
            parser.error(f"unknown job {args.name}")
        job(spark, args.tables).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
