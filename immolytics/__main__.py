"""Run one batch job and write its result as Parquet.

    spark-submit --py-files immolytics.zip immolytics/__main__.py JOB DATA_DIR OUTPUT
    python -m immolytics JOB DATA_DIR OUTPUT

OUTPUT must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from immolytics.jobs import catalogue


def main(argv: list[str] | None = None) -> None:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="immolytics", description="Run a housing analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder or URI holding the input datasets")
    parser.add_argument("output", help="Parquet folder or URI for the result (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"immolytics-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
