"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from routeledger.plans import (
    collection,
    data_quality,
    distances,
    predictions,
    purchasing_database,
    purchasing_reports,
    purchasing_updates,
    roads,
    route_reports,
    search,
    search_logs,
    stops,
    streams,
)

_MODULES = (
    collection,
    stops,
    roads,
    distances,
    search,
    search_logs,
    route_reports,
    purchasing_database,
    data_quality,
    purchasing_updates,
    purchasing_reports,
    streams,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
