"""Registry of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowline.plans import (
    catalog,
    graph_queries,
    ledger,
    listings,
    loading,
    manifests,
    rdf,
    streams,
    transfers,
    versioning,
)

_QUERY_MODULES = (
    manifests,
    listings,
    catalog,
    rdf,
    graph_queries,
    ledger,
    loading,
    versioning,
    transfers,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
