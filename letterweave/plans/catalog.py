"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from letterweave.plans import (
    audits,
    cleaning,
    completeness,
    duplicates,
    estimates,
    extraction,
    growth,
    network,
    overlap,
    predictions,
    responses,
    snapshots,
    statements,
    streams,
    structure,
    studies,
)

Job = Callable[..., DataFrame]

MODULES = (
    statements,
    extraction,
    responses,
    snapshots,
    cleaning,
    audits,
    completeness,
    duplicates,
    overlap,
    network,
    growth,
    studies,
    structure,
    estimates,
    predictions,
    streams,
)


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
