"""Command-line entry for the batch jobs, for use with ``spark-submit``.

    spark-submit --py-files shopsignals.zip shopsignals/plans/cli.py churn_job \\
        --input-db raw --output-db reports --target-path s3a://bucket/shop --as-of 2026-12-31

The session comes from ``spark-submit`` (master, resources, checkpoint
folder); the job reads and publishes catalog tables as described in
:mod:`shopsignals.plans.jobs` and prints the published row counts.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shopsignals.plans import jobs

JOBS = {
    "clean_layer_job": jobs.clean_layer_job,
    "top_spenders_job": jobs.top_spenders_job,
    "churn_job": jobs.churn_job,
    "fraud_job": jobs.fraud_job,
    "engagement_job": jobs.engagement_job,
    "sales_trends_job": jobs.sales_trends_job,
}
DEFAULT_NAMES = {
    "clean_layer_job": "clean_layer",
    "top_spenders_job": "top_spenders",
    "churn_job": "churn",
    "fraud_job": "fraud",
    "engagement_job": "engagement",
    "sales_trends_job": "sales_trends",
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="shopsignals", description="Run one shopsignals batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input-db", required=True)
    parser.add_argument("--output-db", required=True)
    parser.add_argument("--target-path", required=True)
    parser.add_argument("--job-name", default=None, help="published table name (default: per job)")
    parser.add_argument("--as-of", default=None, help="reporting date, YYYY-MM-DD (default: today, UTC)")
    return parser.parse_args(argv)


def run(spark: SparkSession, argv: list[str]):
    """Run the job named in ``argv`` on ``spark`` and return what it published."""
    args = parse_args(argv)
    job = JOBS[args.job]
    name = args.job_name or DEFAULT_NAMES[args.job]
    common = (spark, args.input_db, args.output_db, args.target_path, name)
    if args.job == "sales_trends_job":
        return job(*common)
    return job(*common, as_of=args.as_of)


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("shopsignals").getOrCreate()
    published = run(spark, sys.argv[1:] if argv is None else argv)
    print(f"{published.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
