"""Command-line interface: ``python -m tickerloom.llm JOB --data-dir DIR [--save-to FOLDER]``."""

import argparse
from collections.abc import Sequence

from tickerloom.jobs import get_job_summary
from tickerloom.llm import queries
from tickerloom.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job, then save its result or print the first rows."""
    parser = argparse.ArgumentParser(
        prog="tickerloom.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in queries.__all__:
        subparser = subparsers.add_parser(
            name, help=get_job_summary(getattr(queries, name))
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument(
            "--save-to", metavar="FOLDER", help="a new folder for the Parquet"
        )
    options = parser.parse_args(argv)

    result = getattr(queries, options.job)(get_session(), options.data_dir)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=60)
