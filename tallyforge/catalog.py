"""Discover jobs and recipes, and load the reference SQL stored alongside a job."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import resources
from typing import TypeVar

from tallyforge.learning.recipe import Recipe

JOB_PACKAGES = ("tallyforge.plans", "tallyforge.streaming")

Job = TypeVar("Job", bound=Callable)


def job(function: Job) -> Job:
    """Mark a function taking a SparkSession and a data directory as a job that can be listed and run by name."""
    function.is_job = True
    return function


def _iter_definitions() -> Iterator[object]:
    for package in JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            yield from vars(importlib.import_module(module.name)).values()


def get_jobs() -> dict[str, Callable]:
    """Return all jobs, keyed by name."""
    return {
        obj.__name__: obj
        for obj in _iter_definitions()
        if inspect.isfunction(obj) and hasattr(obj, "is_job")
    }


def get_recipes() -> dict[str, Recipe]:
    """Return all prediction recipes, keyed by name."""
    return {obj.name: obj for obj in _iter_definitions() if isinstance(obj, Recipe)}


def get_reference_sql(function: Callable) -> str | None:
    """Return the DuckDB query that computes a job's result from the input tables, or ``None`` if there is none."""
    sql_file = (
        resources.files(inspect.getmodule(function).__package__)
        / f"{function.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
