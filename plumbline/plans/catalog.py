"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.plans import (
    exports,
    features,
    fits,
    other_targets,
    pricing,
    profiling,
    relationships,
    residuals,
    streams,
    study,
    term_search,
    updates,
    validation,
)

# The end-to-end study comes first, followed by its steps in order.
_JOB_MODULES = (
    study,
    exports,
    profiling,
    relationships,
    features,
    validation,
    term_search,
    fits,
    pricing,
    residuals,
    updates,
    streams,
    other_targets,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame | StreamingQuery]]:
    """Return the job modules' public functions whose first parameter is ``spark``, by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }
