"""Command-line interface: ``python -m tickerloom JOB --data-dir DIR [options]``.

Each job's options are generated from its function signature. Cluster settings come from
``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from tickerloom.defaults import Fold
from tickerloom.jobs import Job, all_jobs, get_job_summary
from tickerloom.session import get_session
from tickerloom.sources.table import Table
from tickerloom.streaming.runner import TriggerConfig


def fold(text: str) -> Fold:
    """Parse a ``TRAIN_END:TEST_END`` argument into a ``Fold``."""
    return Fold(*map(date.fromisoformat, text.split(":")))


# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Sequence[Fold]: {"type": fold, "nargs": "+", "metavar": "TRAIN_END:TEST_END"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or print the first rows."""
    jobs = all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_to = options.pop("save_to")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = get_session()
    result = job(spark, **options)
    if save_to:
        Table(spark, save_to).replace(result)
    else:
        result.show(truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Run a market data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", metavar="TABLE", help="store the result as this table"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
        parser.add_argument(
            "--interval", help="keep running at this pace, e.g. '5 minutes'"
        )
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        help_text = (
            "default: %(default)s"
            if isinstance(parameter.default, date | int | float)
            else None
        )
        parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)
