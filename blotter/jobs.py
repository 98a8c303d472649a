"""Discover jobs: functions in `plans` and `streaming` whose required parameters are `spark` and `source_dir`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from blotter import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source_dir",
    ]
