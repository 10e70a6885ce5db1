"""Discovery of the jobs defined in `citeweave.plans`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from citeweave import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are (spark, data_dir)."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
