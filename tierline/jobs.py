"""Discovery of the library's batch and streaming jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tierline import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PARAMETERS = ["spark", "data_dir", "warehouse"]


def get_all_jobs() -> dict[str, Job]:
    """Return the batch and streaming functions taking ``(spark, data_dir, warehouse)``, by name."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
    }
