"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallylake.queries import (
    books,
    files,
    history,
    landing,
    loads,
    pages,
    runs,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loads, pages, history, landing, streams, runs, files, books)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
