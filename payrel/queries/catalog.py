"""Look up the predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payrel.queries import (
    banks,
    causes,
    deliveries,
    diagnostics,
    estimates,
    gateway,
    learning,
    panels,
    people,
    stand_ins,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    diagnostics,
    panels,
    deliveries,
    storage,
    stand_ins,
    causes,
    banks,
    people,
    gateway,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
