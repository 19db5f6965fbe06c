"""Registry of named queries, built from the public functions in the ``queries`` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerlake.flows import queries as flows
from tellerlake.plans.capture import queries as capture
from tellerlake.plans.insights import queries as insights
from tellerlake.plans.ledger import queries as ledger
from tellerlake.plans.loading import queries as loading
from tellerlake.plans.marts import queries as marts
from tellerlake.plans.quality import queries as quality
from tellerlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (marts, capture, loading, quality, ledger, insights, streaming, flows)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
