"""Built-in queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that run a full job write to ``output_dir`` if provided, and otherwise to shared temporary storage that exists
for the lifetime of the application.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from landloom.queries import air, imagery, land_use, live, models, vector


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (air, vector, imagery, models, land_use, live)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
