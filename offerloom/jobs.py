"""Registry of the jobs, reports and streams available from the CLI, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from offerloom.plans import (
    catalog,
    crawl_jobs,
    csv_jobs,
    journal,
    leads,
    learning,
    master_jobs,
    monitoring,
    pages,
    planning,
    pricing,
    recovery,
    responses,
    search,
)
from offerloom.streaming import calls, master, pairing, prices

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Collect the public functions defined in the given modules as job entry points."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    crawl_jobs,
    journal,
    master_jobs,
    csv_jobs,
    responses,
    pages,
    planning,
    search,
    pricing,
    leads,
    catalog,
    monitoring,
    learning,
    master,
    prices,
    calls,
    pairing,
)
# The CLI exposes the backup tools in addition to the jobs, which read input tables.
COMMANDS = JOBS | discover_jobs(recovery)
