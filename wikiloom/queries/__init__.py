"""Every job and report as one call over a folder of input tables.

A query takes a session and the folder that holds the tables as ``NAME.parquet``, and returns a
DataFrame. It never changes that folder. A query that writes tables keeps them in the store at
``output``, or in scratch if none is given. Tables that the store lacks start from the folder's.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wikiloom.queries import (
    answering,
    corpus,
    crawling,
    evaluation,
    learning,
    loading,
    parsing,
    search,
    streams,
    structure,
    usage,
    vectors,
)

_QUERY_MODULES = (
    crawling,
    parsing,
    loading,
    structure,
    corpus,
    vectors,
    search,
    answering,
    usage,
    evaluation,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by its name."""
    return {
        name: function
        for area in _QUERY_MODULES
        for name, function in vars(area).items()
        if inspect.isfunction(function)
        and function.__module__ == area.__name__
        and not name.startswith("_")
    }
