"""Registry of the jobs that can be run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from routebeat.analytics import queries as analytics
from routebeat.demand import queries as demand
from routebeat.models import queries as models
from routebeat.plans import queries as plans
from routebeat.quality import queries as quality
from routebeat.sources import queries as sources
from routebeat.streaming import queries as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name. Each takes a session and a data directory."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    """Return all warehouse jobs, keyed by name."""
    return discover_jobs(sources, plans, models, quality, analytics, demand, streaming)
