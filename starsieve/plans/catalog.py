"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsieve.plans import (
    audits,
    batch_loads,
    fields,
    live,
    models,
    reports,
    steps,
    stream_loads,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    batch_loads,
    stream_loads,
    live,
    steps,
    fields,
    reports,
    audits,
    upkeep,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
