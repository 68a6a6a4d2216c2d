"""CLI commands for dashboard queries, job output reports and predefined query plans."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tickloom.catalog import BAR_KEY, INTERVALS, METRICS, SERIES_POINTS
from tickloom.cli.options import (
    STORE_OR_CONNECTOR_OPTIONS,
    OUTPUT_OPTION,
    SINCE_OPTION,
    command,
    write_result,
    instant_ms,
    open_store_from_args,
    option,
    required_option,
)
from tickloom.dashboard import Dashboard
from tickloom.jobs.backfill import value_table
from tickloom.jobs.compaction import compact_table
from tickloom.jobs.rebucket import BucketTable
from tickloom.operators.revisions import latest_rows_per_key
from tickloom.plans.index import all_plans
from tickloom.sources.metric_store import MetricStore
from tickloom.streaming.alerts import alerts_table, standing_alerts
from tickloom.streaming.lateness import lateness_totals
from tickloom.streaming.stalls import feed_stalls, stalls_table
from tickloom.streaming.upsert import current_values_table

_DASHBOARD_OPTIONS = (
    *STORE_OR_CONNECTOR_OPTIONS,
    SINCE_OPTION,
    OUTPUT_OPTION,
    option("--lenient", "serve unknown names as volume and 1m", action="store_true"),
)
_METRIC_OPTION = option("metric", ", ".join(metric.name for metric in METRICS))
_INTERVAL_OPTION = option("interval", ", ".join(INTERVALS))
_CHART_OPTIONS = (
    option("symbol", "matched exactly"),
    _METRIC_OPTION,
    _INTERVAL_OPTION,
    option("--points", "the number of buckets", type=int, default=SERIES_POINTS),
)
_ALL_REVISIONS_OPTION = option(
    "--all-revisions", "let superseded revisions count", action="store_true"
)

# Commands whose target tables can contain superseded directories. The rest write append-only logs.
_TABLE_FACTORIES = {
    "stalls": stalls_table,
    "alerts": alerts_table,
    "current-values": current_values_table,
    "compact": compact_table,
    "refresh-buckets": BucketTable,
    "merge-bars": value_table,
}
# Transforms that derive the current state from a command's table. Other tables are reported as is.
_SUMMARIES = {
    "bars": lambda log_df: latest_rows_per_key(log_df, BAR_KEY),
    "ticker": lambda log_df: latest_rows_per_key(log_df, ["symbol"]),
    "lateness": lateness_totals,
    "stalls": feed_stalls,
    "alerts": standing_alerts,
}
_TABLE_OPTION = option("table", "that command's target")


@command(*_DASHBOARD_OPTIONS)
def symbols(spark: SparkSession, args: Namespace) -> None:
    """List the symbols that can be charted."""
    write_result(_create_dashboard(spark, args).symbols(), args.output)


@command(*_CHART_OPTIONS, _ALL_REVISIONS_OPTION, *_DASHBOARD_OPTIONS)
def series(spark: SparkSession, args: Namespace) -> None:
    """Show the latest time buckets for a symbol and metric, oldest first."""
    series_df = _create_dashboard(spark, args).series(
        args.symbol, args.metric, args.interval, args.points, args.all_revisions
    )
    write_result(series_df, args.output)


@command(*_CHART_OPTIONS, *_DASHBOARD_OPTIONS)
def chart(spark: SparkSession, args: Namespace) -> None:
    """Show a series with its chart title, time labels and last update time."""
    chart_df = _create_dashboard(spark, args).chart(
        args.symbol, args.metric, args.interval, args.points
    )
    write_result(chart_df, args.output)


@command(
    _METRIC_OPTION,
    option("--last-seen", "the newest bar time known", type=instant_ms),
    *_DASHBOARD_OPTIONS,
)
def latest(spark: SparkSession, args: Namespace) -> None:
    """Show a metric's latest bar timestamp and whether it is newer than --last-seen."""
    write_result(
        _create_dashboard(spark, args).latest(args.metric, args.last_seen), args.output
    )


@command(
    _INTERVAL_OPTION,
    option(
        "--as-of", "now, epoch ms or an ISO time; else the newest bar", type=instant_ms
    ),
    option(
        "--sort-by",
        "the change to sort by",
        choices=("price", "volume"),
        default="price",
    ),
    option("--ascending", "put the biggest losers first", action="store_true"),
    _ALL_REVISIONS_OPTION,
    *_DASHBOARD_OPTIONS,
)
def changes(spark: SparkSession, args: Namespace) -> None:
    """Rank symbols by their change over a lookback window of twice the interval."""
    changes_df = _create_dashboard(spark, args).changes(
        args.interval, args.as_of, args.sort_by, not args.ascending, args.all_revisions
    )
    write_result(changes_df, args.output)


@command(
    option(
        "job",
        "the command that wrote the table",
        choices=list(_SUMMARIES | _TABLE_FACTORIES),
    ),
    _TABLE_OPTION,
    OUTPUT_OPTION,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Show the current state of a job's output table, such as bars, tickers, alerts or stalls."""
    if args.job in _TABLE_FACTORIES:
        df = _TABLE_FACTORIES[args.job](spark, args.table).read()
    else:
        df = spark.read.parquet(args.table)
    write_result(
        _SUMMARIES[args.job](df) if args.job in _SUMMARIES else df, args.output
    )


@command(
    option(
        "job",
        "the command that wrote it, or store",
        choices=["store", *_TABLE_FACTORIES],
    ),
    _TABLE_OPTION,
)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded directories of a table or metric store."""
    for path in _TABLE_FACTORIES.get(args.job, MetricStore)(
        spark, args.table
    ).superseded():
        print(path)


@command(
    option("plan", ", ".join(all_plans()), choices=list(all_plans()), metavar="PLAN"),
    required_option("--data", "the folder with the input tables"),
    option(
        "--report", "the new Parquet table for the report of a query that fits a model"
    ),
    OUTPUT_OPTION,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables. Without --output, show a preview."""
    plan_kwargs = {"report_path": args.report} if args.report else {}
    result_df = all_plans()[args.plan](spark, args.data, **plan_kwargs)
    if args.output:
        write_result(result_df, args.output)
    else:
        result_df.show(truncate=False)


COMMANDS = (symbols, series, chart, latest, changes, report, superseded, run)


def _create_dashboard(spark: SparkSession, args: Namespace) -> Dashboard:
    return Dashboard(
        open_store_from_args(spark, args, args.since), strict=not args.lenient
    )
