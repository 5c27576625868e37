"""Query registry used by the CLI and schedulers to look up queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "wattledger.plans.ingest",
    "wattledger.plans.migration",
    "wattledger.plans.fact",
    "wattledger.plans.updates",
    "wattledger.plans.quality",
    "wattledger.plans.history",
    "wattledger.plans.prices",
    "wattledger.plans.supply",
    "wattledger.plans.margins",
    "wattledger.plans.sketches",
    "wattledger.streaming",
    "wattledger.models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, in definition order."""
    module = importlib.import_module(f"{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all registered packages, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }
