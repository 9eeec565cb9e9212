"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from namewatch.queries import (
    analytics,
    archive,
    curation,
    estimates,
    graphs,
    inputs,
    models,
    monitoring,
    runs,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    runs,
    inputs,
    monitoring,
    archive,
    curation,
    analytics,
    stored,
    streams,
    graphs,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_options(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
