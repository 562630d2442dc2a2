"""Discovery of built-in queries: public functions whose first two parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

_QUERY_PACKAGES = ("plans", "quality", "portfolio", "history", "streaming", "models")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name, in package order."""
    queries = {}
    for package in (import_module(f"loanstrata.{name}") for name in _QUERY_PACKAGES):
        for module in (
            import_module(info.name)
            for info in iter_modules(package.__path__, f"{package.__name__}.")
        ):
            queries |= {
                name: member
                for name, member in vars(module).items()
                if _is_query(name, member)
            }
    return queries


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
