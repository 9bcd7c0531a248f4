"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokeflow.plans import (
    analytics,
    diagnostics,
    dock_status,
    durations,
    estimates,
    exploration,
    fleet,
    incremental,
    models,
    quality,
    refresh,
    routes,
    serving,
    stations,
    streams,
    trends,
    upkeep,
    utilization,
)

_MODULES = (
    refresh,
    serving,
    models,
    analytics,
    exploration,
    trends,
    durations,
    stations,
    routes,
    utilization,
    fleet,
    dock_status,
    upkeep,
    quality,
    diagnostics,
    incremental,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
