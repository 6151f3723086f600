"""Look up the predefined queries by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getdoc, isfunction
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

from pubimpact.queries import papers, records, series, site, streams, studies


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (papers, series, records, site, streams, studies)
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def describe_queries() -> str:
    """Return a formatted listing of each query's name and docstring."""
    entries = (
        f"{name}\n{indent(getdoc(query), '    ')}"
        for name, query in get_all_queries().items()
    )
    return "\n\n".join(entries)
