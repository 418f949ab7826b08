"""Run one corpus job over a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import jobs
from tillbook.session import build_session

_JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.secret_spans,
    jobs.license_findings,
    jobs.nearest_embeddings,
    jobs.shard_assignments,
    jobs.batch_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show its first rows, or write the full result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the whole result as Parquet"
        )
    args = parser.parse_args(argv)
    result = args.job(SparkSession.getActiveSession() or build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
