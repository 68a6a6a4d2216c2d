"""Look up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.dashboard import queries as dashboard
from tickloom.plans.ingest import queries as ingest
from tickloom.plans.learning import queries as learning
from tickloom.plans.market import queries as market
from tickloom.plans.quality import queries as quality
from tickloom.plans.store import queries as store
from tickloom.plans.streams import queries as streams

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the ``queries`` modules by name, in data flow order."""
    return {
        name: member
        for module in (ingest, streams, store, dashboard, quality, market, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and inspect.getmodule(member) is module
        if not name.startswith("_")
    }
