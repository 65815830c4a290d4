"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from turnout.queries import history, models, reports, sheets, streams, titles

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sheets, history, titles, reports, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
