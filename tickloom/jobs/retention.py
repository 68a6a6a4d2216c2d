"""Apply a retention policy to prevent unbounded growth of the revision logs."""

from __future__ import annotations

from tickloom.catalog import METRICS
from tickloom.session import run_concurrently
from tickloom.sources.metric_store import MetricStore

RETENTION_DAYS = 2


def retire_old_days(store: MetricStore, retention_days: int = RETENTION_DAYS) -> None:
    """Compact all days before the store's latest ``retention_days`` into a history of current bars.

    Reads combine the logs and the history, so results are unchanged and a newer revision of a
    retired bar still takes precedence. The job is idempotent and safe to resume after a failure.
    Retired folders are never read again; ``store.superseded()`` lists them for cleanup.
    """
    if retention_days < 1:
        raise ValueError("at least one day must be kept")
    if days := store.create().days():
        expired = store.on_days(range(days[-1], days[0] - retention_days + 1))
        run_concurrently(
            store.spark, lambda metric: expired.files(metric).retire(), METRICS
        )
