"""Run one corpus job from the command line, and store its result as Parquet."""

import argparse
import os

from tallyforge.llm import jobs
from tallyforge.session import build_session, build_local_session
from tallyforge.sources.store import publish_tables


def main() -> None:
    """Run the job named on the command line and print its output path."""
    jobs_by_name = {
        name: job for name, job in vars(jobs).items() if hasattr(job, "is_job")
    }
    parser = argparse.ArgumentParser(prog="tallyforge.llm", description=__doc__)
    parser.add_argument("name", choices=jobs_by_name)
    parser.add_argument("--data-dir", required=True, help="the folder of input tables")
    parser.add_argument("--output-dir", required=True, help="where the result is kept")
    parser.add_argument(
        "--local", action="store_true", help="use settings suited to a single machine"
    )
    args = parser.parse_args()
    spark = (
        build_local_session(os.cpu_count())
        if args.local
        else build_session(f"tallyforge {args.name}")
    )
    result_df = jobs_by_name[args.name](spark, args.data_dir)
    print(
        f"{publish_tables(spark, args.output_dir, {args.name: result_df})}/{args.name}"
    )


if __name__ == "__main__":
    main()
