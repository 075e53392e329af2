"""Discovery and execution of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidloom.plans import (
    bidding,
    drift,
    feature_store,
    features,
    profiles,
    quality,
    streams,
    traffic,
    training,
)
from bidloom.sources.schemas import TABLE_SCHEMAS
from bidloom.sources.tables import table_path, write_table

_MODULES = (
    features,
    feature_store,
    traffic,
    profiles,
    bidding,
    training,
    quality,
    drift,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query on the standard tables in `data_dir`, optionally writing the result."""
    queries = get_named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}. The queries are: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output_path is None:
        return result
    return write_table(
        result, output_path, protect=[table_path(data_dir, t) for t in TABLE_SCHEMAS]
    )
