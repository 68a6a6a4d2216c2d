"""Reference SQL for the plans, in DuckDB's dialect.

The queries are written for clarity rather than scale. The tests run them over the same tables as
the plans and compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def plan_sql_path(plan: Callable) -> Path:
    """Return the path of ``<plan name>.sql`` next to the plan's module. The file may not exist."""
    return Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")


def load_plan_sql(plan: Callable) -> str:
    """Load a plan's SQL as a single statement that depends only on the input tables."""
    return with_views(plan_sql_path(plan).read_text(encoding="utf-8"))


def with_views(query: str) -> str:
    """Prepend the shared view definitions to ``query``."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
