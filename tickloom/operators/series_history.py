"""Answer logged series requests in bulk with point-in-time lookups against the store.

A request sees the revisions written at or before its ``requested_ms`` and gets the latest buckets
among them. Joining requests to revisions on symbol would cost the product of the two, so the work
is structured to scale only with the size of the logs plus the output:

1. Each requested series is split into *pages* of adjacent buckets. A bucket stores its final
   totals, its first write time (``opened_ms``) and its last write time (``settled_ms``).
2. An as-of lookup finds the few candidate pages for each request. The pages of a hot series are
   replicated and its requests are salted across the replicas. Requests are joined to pages with a
   precomputed bucket limit, so the selected buckets are never shuffled.
3. Settled buckets are served from their final totals. Only those that were still being written
   are re-aggregated as of the request time.

Bars may be written out of order; this only widens a request's page range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.catalog import INTERVALS, MINUTE_MS, SERIES_POINTS
from tickloom.functions.times import floor_div, floor_to, interval_width
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.requests import resolve_requests
from tickloom.operators.revisions import VALUE_KEY, with_symbol
from tickloom.operators.series import (
    BUCKET_VALUES,
    SERIES_KEY,
    VALUE_TOTALS,
    as_totals,
    group_by_bucket,
    with_average,
)
from tickloom.operators.timeline import total_aggregates, totals_as_of
from tickloom.session import checkpoint_frame

_REQUEST_KEY = ("request_ids", "requested_ms", *SERIES_KEY)
_PAGE_REPLICA_KEY = (*SERIES_KEY, "copy", "page_ms")
_BUCKET_KEY = (*SERIES_KEY, "bucket_ms")
_MAX_IDS_PER_GROUP = 1_024
_QUESTIONS_PER_COPY = 10_000
_MAX_INTERVAL_MS = max(INTERVALS.values())
_BUCKET_TOTALS = {"opened_ms": F.min, "settled_ms": F.max, **VALUE_TOTALS}


def answer_series_requests(
    requests: DataFrame, revisions: DataFrame, points: int = SERIES_POINTS
) -> DataFrame:
    """Return the latest ``points`` buckets per ``data`` request, over all revisions visible to it."""
    request_groups = _group_requests(requests)
    replica_count = ceil(count("*") / _QUESTIONS_PER_COPY).alias("copies")
    series = broadcast_if_small(
        checkpoint_frame(request_groups.groupBy(*SERIES_KEY).agg(replica_count))
    )
    writes = as_totals(
        revisions.join(series, ["symbol", "metric"], "left_semi")
    ).withColumn("timestamp_ms", floor_to("timestamp_ms", MINUTE_MS))
    pages = checkpoint_frame(_paginate_series(writes, series, points))
    salt = pmod(xxhash64("request_ids"), "copies")
    salted = request_groups.join(series, list(SERIES_KEY)).select(
        *_REQUEST_KEY, salt.alias("copy")
    )
    request_pages = checkpoint_frame(
        _with_remaining_limit(_pages_to_read(salted, pages, points), pages, points)
    )
    visible_buckets = _select_visible_buckets(request_pages, pages)
    visible_times = _select_visible_buckets(request_pages, _drop_totals(pages))

    is_settled = col("settled_ms") <= col("requested_ms")
    settled = visible_buckets.filter(is_settled).select(
        "request_ids", "bucket_ms", *VALUE_TOTALS
    )
    unsettled = checkpoint_frame(
        visible_times.filter(~is_settled).select(*_REQUEST_KEY, "bucket_ms")
    )
    totals = with_average(
        settled.unionByName(_totals_as_of_request(unsettled, revisions))
    )
    return totals.select(
        explode("request_ids").alias("request_id"), "bucket_ms", *BUCKET_VALUES
    )


def _group_requests(requests: DataFrame) -> DataFrame:
    """Group requests by series and request time, collecting their ids into bounded arrays."""
    data_requests = with_symbol(resolve_requests(requests, "data"))
    grouped = data_requests.groupBy(
        *SERIES_KEY, "requested_ms", floor_div("request_id", _MAX_IDS_PER_GROUP)
    )
    request_ids = sort_array(collect_list("request_id")).alias("request_ids")
    return grouped.agg(request_ids).select(*_REQUEST_KEY)


def _paginate_series(writes: DataFrame, series: DataFrame, page_size: int) -> DataFrame:
    """Split ``series`` into single-day pages of up to ``page_size`` buckets, latest bucket first."""
    written_ms = col("written_ms")
    timestamped = writes.withColumns(
        {"opened_ms": written_ms, "settled_ms": written_ms}
    )
    minute_totals = timestamped.groupBy(*VALUE_KEY).agg(
        *total_aggregates(_BUCKET_TOTALS)
    )
    buckets = group_by_bucket(minute_totals, INTERVALS).agg(
        *total_aggregates(_BUCKET_TOTALS)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_KEY, "day_ms").orderBy("bucket_ms")
    )
    bucket_array = collect_list(struct("bucket_ms", *_BUCKET_TOTALS))
    return (
        buckets.join(series, list(SERIES_KEY))
        .withColumn("page_of_day", floor_div(row_number - 1, page_size))
        .groupBy(*SERIES_KEY, "copies", "day_ms", "page_of_day")
        .agg(
            F.min("bucket_ms").alias("page_ms"),
            count("*").alias("size"),
            F.min("opened_ms").alias("first_opened_ms"),
            F.max("opened_ms").alias("last_opened_ms"),
            sort_array(bucket_array, asc=False).alias("buckets"),
        )
        .drop("day_ms", "page_of_day")
    )


def _pages_to_read(
    request_groups: DataFrame, pages: DataFrame, points: int
) -> DataFrame:
    """Return one row per request group and candidate page.

    The page range ends at the latest page with a bucket visible at request time. It starts at the
    latest page that, together with the pages after it, had ``points`` visible buckets by then.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    page_window = series_window.orderBy("page_ms")
    index_columns = {
        "page_no": F.row_number().over(page_window),
        "buckets_before": F.sum("size").over(page_window) - col("size"),
    }
    page_index = pages.drop("buckets").withColumns(index_columns)
    response_window = series_window.orderBy("buckets_before").rangeBetween(
        0, points - 1
    )
    sufficient_ms = when(
        F.sum("size").over(response_window) >= points,
        F.max("last_opened_ms").over(response_window),
    )
    null = lit(None)
    stacked = stack(
        lit(2), "first_opened_ms", null, "page_no", "sufficient_ms", "page_no", null
    )
    events = (
        page_index.withColumn("sufficient_ms", sufficient_ms)
        .select(*SERIES_KEY, stacked.alias("requested_ms", "first_page", "last_page"))
        .filter(col("requested_ms").isNotNull())
    )

    page_ranges = totals_as_of(
        request_groups,
        events,
        SERIES_KEY,
        "requested_ms",
        {"first_page": F.max, "last_page": F.max},
    )
    page_numbers = sequence(coalesce("first_page", lit(1)), "last_page")
    request_pages = page_ranges.select(
        *_REQUEST_KEY, "copy", explode(page_numbers).alias("page_no")
    )
    joined = request_pages.join(
        _replicate_pages(page_index), [*SERIES_KEY, "copy", "page_no"]
    )
    return joined.select(*_REQUEST_KEY, "copy", "page_ms")


def _replicate_pages(pages: DataFrame) -> DataFrame:
    return pages.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _drop_totals(pages: DataFrame) -> DataFrame:
    """Drop the value totals from ``buckets``, as Spark does not prune a filtered array's fields."""
    bucket_times = transform("buckets", lambda bucket: bucket.dropFields(*VALUE_TOTALS))
    return pages.withColumn("buckets", bucket_times)


def _with_remaining_limit(
    wanted: DataFrame, pages: DataFrame, points: int
) -> DataFrame:
    """Add each candidate page's remaining bucket limit as ``room``, dropping pages with none left.

    The remaining limit is ``points`` minus the number of visible buckets in newer pages.
    """
    open_times = pages.select(*SERIES_KEY, "copies", "page_ms", "buckets.opened_ms")
    visible = F.filter("opened_ms", lambda opened_ms: opened_ms <= col("requested_ms"))
    newer_pages = (
        Window.partitionBy(*_REQUEST_KEY)
        .orderBy(desc("page_ms"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer_bucket_count = coalesce(F.sum("open_buckets").over(newer_pages), lit(0))
    return (
        wanted.join(_replicate_pages(open_times), list(_PAGE_REPLICA_KEY))
        .withColumn("open_buckets", size(visible))
        .select(
            *wanted.columns, (points - newer_bucket_count).cast("int").alias("room")
        )
        .filter(col("room") > 0)
    )


def _select_visible_buckets(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest visible buckets as rows, up to ``room`` per request group and page."""
    visible = F.filter(
        "buckets", lambda bucket: bucket["opened_ms"] <= col("requested_ms")
    )
    joined = wanted.join(_replicate_pages(pages), list(_PAGE_REPLICA_KEY))
    return joined.select(*_REQUEST_KEY, inline(F.slice(visible, 1, col("room"))))


def _totals_as_of_request(unsettled: DataFrame, revisions: DataFrame) -> DataFrame:
    """Recompute the totals of unsettled buckets from the writes visible at request time.

    Writes up to a bucket's first request are visible to all of its requests, so they share one
    timestamp and are pre-aggregated before the shuffle. Writes after its last request are never
    visible and are filtered out.
    """
    buckets = checkpoint_frame(
        unsettled.groupBy(*_BUCKET_KEY)
        .agg(
            F.min("requested_ms").alias("first_ms"),
            F.max("requested_ms").alias("last_ms"),
        )
        .withColumn("end_ms", col("bucket_ms") + interval_width(col("interval_name")))
    )
    events = (
        as_totals(_join_revisions_to_buckets(buckets, revisions))
        .withColumn("requested_ms", greatest("written_ms", "first_ms"))
        .filter(col("requested_ms") <= col("last_ms"))
    )
    as_of_totals = totals_as_of(
        unsettled, events, _BUCKET_KEY, "requested_ms", VALUE_TOTALS
    )
    return as_of_totals.groupBy("request_ids", "bucket_ms").agg(
        *total_aggregates(VALUE_TOTALS)
    )


def _join_revisions_to_buckets(buckets: DataFrame, revisions: DataFrame) -> DataFrame:
    """Range-join each revision to the ``buckets`` that contain its bar, at most one per interval.

    Every interval divides the widest one, so a single shuffle on the widest interval covers them
    all. ``buckets`` grows with the requests, so only its time range per symbol and metric is
    broadcast.
    """
    join_key = ["symbol", "metric"]
    timestamp = col("timestamp_ms")
    bounds = F.min("bucket_ms").alias("from_ms"), F.max("end_ms").alias("to_ms")
    time_ranges = broadcast_if_small(
        checkpoint_frame(buckets.groupBy(join_key).agg(*bounds))
    )
    binned_buckets = buckets.withColumn(
        "widest_ms", floor_to("bucket_ms", _MAX_INTERVAL_MS)
    )
    return (
        revisions.join(time_ranges, join_key)
        .filter((timestamp >= col("from_ms")) & (timestamp < col("to_ms")))
        .withColumn("widest_ms", floor_to(timestamp, _MAX_INTERVAL_MS))
        .join(binned_buckets, [*join_key, "widest_ms"])
        .filter((timestamp >= col("bucket_ms")) & (timestamp < col("end_ms")))
    )
