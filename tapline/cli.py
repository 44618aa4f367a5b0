"""Command-line entry point for the batch and streaming jobs.

Run with ``spark-submit tapline/cli.py <command> ...`` (or ``python -m tapline``)
so the cluster's session settings apply.  Every command takes its input and
output locations as arguments.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tapline.plans import beers, insights, jobs, partners, reports
from tapline.plans.uploads import load_upload_files
from tapline.streaming.average import start_running_totals
from tapline.streaming.ingest import start_upload_ingest
from tapline.streaming.text_landing import start_text_landing
from tapline.streaming.totals import merge_new_files

REPORTS = {
    name: getattr(module, name)
    for module, names in [
        (
            reports,
            [
                "average_with_count",
                "average_with_count_by_beer_id",
                "average_with_count_by_brewer",
                "average_with_count_by_style",
                "average_abv_by_style",
                "aspect_averages_by_name",
                "grouped_sum",
                "grouped_sum_and_count",
                "mean_from_sums",
                "name_collisions",
                "format_reviews",
                "format_reviews_with_time",
                "bad_line_report",
                "file_validation_report",
                "scan_reviews_lenient",
            ],
        ),
        (
            insights,
            [
                "partner_upload_quality",
                "normalized_name_average",
                "monthly_average_by_name",
                "duplicate_submissions",
                "reexported_files",
                "top_rated_by_style",
                "review_time_units",
                "reuploaded_files",
            ],
        ),
        (beers, ["beer_catalog", "aspect_weights_by_style"]),
        (partners, ["partner_name_mapping", "partner_score_level"]),
    ]
    for name in names
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    avg = sub.add_parser("review-average", help="per-name mean overall score and count from review files")
    avg.add_argument("--input", required=True, help="line table (Parquet) or folder of raw text files")
    avg.add_argument("--output", required=True, help="new output folder (Parquet)")
    avg.add_argument("--by-position", action="store_true", help="read fields by position (f0..f10)")
    avg.add_argument("--source-format", choices=["lines", "text"], default="lines")

    ingest = sub.add_parser("ingest-export", help="strictly load export files into a typed review table")
    ingest.add_argument("--input", required=True)
    ingest.add_argument("--output", required=True)
    ingest.add_argument("--source-format", choices=["lines", "text"], default="lines")

    uploads = sub.add_parser("load-uploads", help="load new upload files into a table with a quarantine")
    uploads.add_argument("--input", required=True, help="line table (Parquet) or folder of raw text files")
    uploads.add_argument("--source-format", choices=["lines", "text"], default="lines")
    uploads.add_argument("--table", required=True, help="table root folder")
    uploads.add_argument("--crlf", action="store_true", help="accept \\r\\n line endings")

    merge = sub.add_parser("merge-totals", help="merge new export files into per-name running totals")
    merge.add_argument("--input", required=True, help="line table (Parquet) or folder of raw text files")
    merge.add_argument("--source-format", choices=["lines", "text"], default="lines")
    merge.add_argument("--table", required=True, help="totals root folder")
    merge.add_argument("--skip-malformed", action="store_true", help="leave malformed lines out")

    stream = sub.add_parser("stream", help="merge or load files as they land in a folder")
    stream.add_argument("job", choices=["totals", "uploads", "text-files"])
    stream.add_argument("--source", required=True, help="landing folder of line-table Parquet files, or of text files for text-files")
    stream.add_argument("--table", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--skip-malformed", action="store_true")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")

    report = sub.add_parser("report", help="write a named report over a table folder")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder holding the tables")
    report.add_argument("--output", required=True, help="new output folder (Parquet)")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tapline {args.command}").getOrCreate()
    if args.command == "review-average":
        jobs.review_average(
            spark, args.input, args.output, by_position=args.by_position, source_format=args.source_format
        )
    elif args.command == "ingest-export":
        jobs.ingest_export(spark, args.input, args.output, source_format=args.source_format)
    elif args.command == "load-uploads":
        lines = jobs.read_line_source(spark, args.input, args.source_format)
        load_upload_files(spark, lines, args.table, strip_cr=args.crlf)
    elif args.command == "merge-totals":
        lines = jobs.read_line_source(spark, args.input, args.source_format)
        merge_new_files(spark, lines, args.table, valid_only=args.skip_malformed)
    elif args.command == "stream":
        if args.job == "totals":
            query = start_running_totals(
                spark, args.source, args.table, args.checkpoint,
                valid_only=args.skip_malformed, available_now=args.once,
            )
        elif args.job == "text-files":
            query = start_text_landing(spark, args.source, args.table, args.checkpoint, available_now=args.once)
        else:
            query = start_upload_ingest(spark, args.source, args.table, args.checkpoint, available_now=args.once)
        query.awaitTermination()
    elif args.command == "report":
        jobs.write_table(spark, REPORTS[args.name](spark, args.tables), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
