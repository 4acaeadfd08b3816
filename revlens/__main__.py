"""Command line: ``python -m revlens <command> ...``.

Commands:
  reports DATA_DIR OUT_ROOT      the fifteen standard reports from one scan, as headed CSV
  results DATA_DIR OUT_ROOT      every product's unrounded mean and count, as a headed CSV report
  ingest  LINES_PATH OUT_ROOT    classify landed review lines into curated rows, quarantine and audit
  job     NAME DATA_DIR OUT_PATH any job of revlens.plans.jobs, its result written as Parquet
  stream  KIND LANDING_DIR STORE_ROOT CHECKPOINT [--available-now]
                                 keep a result current from Parquet files landing in LANDING_DIR;
                                 KIND is scores, ratings or days (reviews), or ingest (review lines)
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from revlens.plans import ingest, jobs, publish
from revlens.schema import REVIEW_LINES
from revlens.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="revlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("reports", "results"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("out_root")
    p = sub.add_parser("ingest")
    p.add_argument("lines_path")
    p.add_argument("out_root")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("data_dir")
    p.add_argument("out_path")
    p = sub.add_parser("stream")
    p.add_argument("kind", choices=["scores", "ratings", "days", "ingest"])
    p.add_argument("landing_dir")
    p.add_argument("store_root")
    p.add_argument("checkpoint")
    p.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"revlens-{args.command}").getOrCreate()
    if args.command == "reports":
        publish.publish_report_set(spark, read_table(spark, args.data_dir, "reviews"), args.out_root).show(
            truncate=False
        )
    elif args.command == "results":
        publish.write_results(spark, read_table(spark, args.data_dir, "reviews"), args.out_root)
    elif args.command == "ingest":
        lines = spark.read.schema(REVIEW_LINES).parquet(args.lines_path)
        tables = ingest.ingest_review_lines(spark, lines, args.out_root)
        tables.audit(spark).orderBy("file_name").show(truncate=False)
    elif args.command == "job":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name!r}")
        job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_path)
    elif args.command == "stream":
        _stream(spark, args)
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from revlens.schema import REVIEWS
    from revlens.streaming import aggregates, sources
    from revlens.streaming import ingest as stream_ingest

    schema = REVIEW_LINES if args.kind == "ingest" else REVIEWS
    landing = sources.stream_files(
        spark, schema, args.landing_dir, max_files_per_trigger=args.max_files_per_trigger
    )
    now = args.available_now
    if args.kind == "scores":
        queries = [aggregates.run_product_scores(landing, args.store_root, args.checkpoint, now)]
    elif args.kind == "ratings":
        queries = [aggregates.run_rating_distribution(landing, args.store_root, args.checkpoint, now)]
    elif args.kind == "days":
        late = f"{args.store_root.rstrip('/')}-late"
        queries = list(aggregates.run_daily_activity(landing, args.store_root, late, args.checkpoint, now))
    else:
        queries = [stream_ingest.run_incremental_ingest(landing, args.store_root, now)[1]]
    if not now:
        spark.streams.awaitAnyTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


if __name__ == "__main__":
    sys.exit(main())
