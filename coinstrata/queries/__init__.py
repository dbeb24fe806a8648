"""Predefined queries over an extract. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data run the production job in a temporary lake and read back its output.
Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinstrata.queries import (
    audits,
    bronze,
    gold,
    market,
    models,
    serving,
    silver,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: member
        for module in (
            bronze,
            silver,
            gold,
            serving,
            audits,
            market,
            streams,
            models,
            upkeep,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
