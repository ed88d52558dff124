"""Predefined jobs that run on a directory of tables.

Every query is a function ``(spark, data_dir, ...) -> DataFrame``. Queries that write output take
an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Modules named
``<area>_sql`` contain the equivalent DuckDB SQL, which the tests use to compute expected results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module_info.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries.update(
                item for item in functions if item[1].__module__ == module_info.name
            )
    return {name: queries[name] for name in sorted(queries) if not name.startswith("_")}
