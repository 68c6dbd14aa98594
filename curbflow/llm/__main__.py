"""Command-line interface for the corpus jobs: `python -m curbflow.llm JOB TABLES OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from curbflow.llm import queries
from curbflow.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.language_predictions,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.language_model_scores,
        queries.line_token_counts,
        queries.token_digests,
        queries.chat_windows,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="curbflow.llm",
        description="\n".join(
            f"{name:24}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("tables", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(args.master), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
