"""Registry of the jobs exposed by the CLI."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tickerloom import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Discover the functions exported via ``__all__`` by ``plans`` and ``streaming`` modules."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            jobs.update(
                {name: getattr(module, name) for name in getattr(module, "__all__", ())}
            )
    return dict(sorted(jobs.items()))


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
