"""Registry of the built-in retail and fleet queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_PACKAGES = (
    "sparkmart.jobs",
    "sparkmart.models",
    "sparkmart.plans",
    "sparkmart.sources",
    "sparkmart.streaming",
)


@cache
def ready_made_queries() -> dict[str, Query]:
    """Discover public functions in the query packages that require only ``(spark, data_dir)`` and return a DataFrame."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for module_info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in functions
                if not name.startswith("_") and _is_query(query)
            }
    return dict(sorted(queries.items()))


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def parameters(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
