"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spotgauge.plans import (
    anomalies,
    capacity_events,
    classifiers,
    cross_zone,
    deployment,
    feature_sets,
    ingestion,
    live,
    pricing,
    profiles,
    saved_models,
)

_QUERY_MODULES = (
    ingestion,
    profiles,
    feature_sets,
    cross_zone,
    pricing,
    anomalies,
    classifiers,
    capacity_events,
    deployment,
    saved_models,
    live,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
