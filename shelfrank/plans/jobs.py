"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.plans import (
    ab_testing,
    build,
    candidates,
    feature_tables,
    ingest,
    monitoring,
    preparation,
    profiles,
    quality,
    ranking,
    refresh,
    responses,
    streams,
)

_JOB_MODULES = (
    ingest,
    preparation,
    profiles,
    feature_tables,
    candidates,
    ranking,
    responses,
    refresh,
    quality,
    monitoring,
    ab_testing,
    streams,
    build,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public job-module functions whose first parameters are ``spark, data_dir``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
