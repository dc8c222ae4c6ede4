"""Registry of predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    baskets,
    checkouts,
    customers,
    delivery,
    estimates,
    feed,
    files,
    history,
    models,
    products,
    quality,
    serving,
    totals,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_BATCH_MODULES = (
    totals,
    files,
    quality,
    history,
    trends,
    products,
    customers,
    delivery,
    baskets,
    models,
)
_LIVE_MODULES = (feed, checkouts, serving, estimates)

QUERIES: dict[str, Query] = {
    name: query
    for module in (*_BATCH_MODULES, *_LIVE_MODULES)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
