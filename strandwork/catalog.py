"""Discovery of the library's jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame | str]

JOB_PACKAGES = ("strandwork.jobs", "strandwork.models", "strandwork.streaming")


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions that take ``spark`` and return a DataFrame or str."""
    jobs = {}
    for package in map(import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return "spark" in signature.parameters and signature.return_annotation in (
        DataFrame,
        str,
    )
