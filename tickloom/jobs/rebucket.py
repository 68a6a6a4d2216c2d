"""Materialize the full history of re-bucketed series in an incrementally refreshed table."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tickloom.catalog import HOUR_MS, METRICS
from tickloom.functions.times import floor_to, utc_date
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.revisions import VALUE_KEY, current_values, in_period
from tickloom.operators.series import rebucket
from tickloom.session import checkpoint_frame
from tickloom.sources.day_table import DayPartitionedTable
from tickloom.sources.files import Folder
from tickloom.sources.metric_store import MetricStore

STORED_INTERVALS = ("5m", "30m", "1h")

_BUCKET_SCHEMA = (
    "metric string, interval_name string, symbol string, bucket_ms long, bars long, "
    "avg_value double, max_value double, min_value double, bucket_date date"
)
_HOUR_KEY = ["metric", "symbol", "hour_ms"]
_HOUR_SCHEMA = (
    "metric string, symbol string, hour_ms long, fingerprint long, bucket_date date"
)


class BucketTable(DayPartitionedTable):
    """Bucketed aggregates of current bars, with a revision fingerprint per metric, symbol and hour.

    Change detection does not use wall-clock time, so the next refresh picks up late commits.
    Progress is recorded last, so the next refresh also redoes the work of a failed one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        intervals: Sequence[str] = STORED_INTERVALS,
    ) -> None:
        super().__init__(spark, path, _BUCKET_SCHEMA)
        self._hours = DayPartitionedTable(spark, f"{path}/progress/hours", _HOUR_SCHEMA)
        self._days = Folder(spark, f"{path}/progress/days")
        self._intervals = intervals

    def catch_up(self, store: MetricStore) -> None:
        """Refresh from ``store``, reading only the days with new commits since the last run."""
        paths_by_day = defaultdict(list)
        for metric in METRICS:
            for day, paths in store.files(metric).folders().items():
                paths_by_day[day] += paths
        day_by_digest = {
            hashlib.sha256(repr(paths_by_day[day]).encode()).hexdigest(): day
            for day in paths_by_day
        }
        new_digests = day_by_digest.keys() - self._days.values("state")
        self.refresh(
            store.on_days({day_by_digest[digest] for digest in new_digests}).revisions()
        )
        for digest in new_digests:
            self._days.child(f"state={digest}").create()

    def refresh(self, revisions: DataFrame) -> None:
        """Recompute the hours whose revisions changed, within the days covered by ``revisions``."""
        revisions_with_hour = revisions.withColumn(
            "hour_ms", floor_to("timestamp_ms", HOUR_MS)
        )
        fingerprints = checkpoint_frame(_compute_fingerprints(revisions_with_hour))
        versions = (
            fingerprints.unionByName(self._hours.days_of(fingerprints))
            .groupBy(*fingerprints.columns)
            .count()
        )
        changed = checkpoint_frame(versions.filter(col("count") == 1))
        first_ms, last_ms, changed_count = changed.agg(
            F.min("hour_ms"), F.max("hour_ms") + HOUR_MS - 1, count("*")
        ).first()
        if not changed_count:
            return
        changed_keys = broadcast_if_small(changed.select(*_HOUR_KEY), changed_count)
        affected = in_period(revisions_with_hour, first_ms, last_ms).join(
            changed_keys, _HOUR_KEY, "left_semi"
        )
        recomputed = rebucket(current_values(affected), self._intervals)
        existing = self.days_of(changed).withColumn(
            "hour_ms", floor_to("bucket_ms", HOUR_MS)
        )
        unchanged = existing.join(changed_keys, _HOUR_KEY, "left_anti").drop("hour_ms")
        self.replace_days(
            unchanged.unionByName(
                recomputed.withColumn("bucket_date", utc_date("bucket_ms"))
            )
        )
        changed_days = changed.select("bucket_date").distinct()
        self._hours.replace_days(
            fingerprints.join(broadcast_if_small(changed_days), "bucket_date")
        )


def _compute_fingerprints(revisions_with_hour: DataFrame) -> DataFrame:
    revisions_hash = bit_xor(xxhash64(*VALUE_KEY, "batch_id", "record_id"))
    fingerprint = xxhash64(count("*"), revisions_hash).alias("fingerprint")
    fingerprints = revisions_with_hour.groupBy(_HOUR_KEY).agg(fingerprint)
    return fingerprints.withColumn("bucket_date", utc_date("hour_ms"))
