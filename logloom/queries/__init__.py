"""Every job and report, exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the inputs as `<name>.parquet`; see `Dataset`. Each job processes all of its input in
a new scratch warehouse, then reads back and returns its output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom.queries import labels, monitoring, recovery, schemas, stored


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (recovery, stored, labels, schemas, monitoring)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
