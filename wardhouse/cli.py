"""Run a job or a report on a warehouse. A command that fails logs an alert and exits with status 1."""

import argparse
import json
import logging
import math
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from wardhouse.days import DayRange, parse_day, read_clock
from wardhouse.jobs import batch_load, maintenance, merge, staging, sync
from wardhouse.jobs.extract import extract
from wardhouse.jobs.run_log import process_pending_runs
from wardhouse.models import board_effects, forecast, predictions, themes, zones
from wardhouse.operators.records import to_typed
from wardhouse.reports import (
    backlog,
    history,
    merge_audits,
    places,
    quality,
    resolution,
    volume,
)
from wardhouse.schemas import BATCH, DATASET_ID, FACT_SCHEMA, STREAMING_SOURCE
from wardhouse.session import build_session
from wardhouse.sources.page_clients import HttpPageClient, store_pages
from wardhouse.sources.paged import PagedSource
from wardhouse.sources.queue import FolderQueue, KafkaQueue, MessageQueue
from wardhouse.sources.requests import RequestSource, TableSource
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.warehouse import DASHBOARD_VIEW, Warehouse
from wardhouse.streaming import (
    bursts,
    consumer,
    incremental,
    messages,
    monitors,
    replay,
)
from wardhouse.streaming.listening import StreamOptions

log = logging.getLogger("wardhouse")

TOKEN_ENV_VAR = "WARDHOUSE_SOURCE_TOKEN"

# Prediction reports score the requests created within this period before the report date and train on older ones.
HOLDOUT_PERIOD = timedelta(days=90)

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], DataFrame | None]


def _read_feeds(house: Warehouse) -> dict[str, DataFrame]:
    return {
        BATCH: house.daily_staging.read(),
        STREAMING_SOURCE: house.stream_staging.read(),
    }


def _read_versions(house: Warehouse) -> DataFrame:
    return history.union_versions(house.fact.read(), _read_feeds(house).values())


def _relative_day_range(day: date, start_offset: int, end_offset: int) -> DayRange:
    return DayRange(
        day + timedelta(days=start_offset), day + timedelta(days=end_offset)
    )


# Each report function takes a warehouse and the report date.
REPORTS: dict[str, Callable[[Warehouse, date], DataFrame]] = {
    "rows-by-source": lambda house, _: volume.count_rows_by_source(house.fact.read()),
    "top-complaints": lambda house, _: volume.top_complaints(house.fact.read()),
    "borough-top-complaints": lambda house, _: volume.borough_top_complaints(
        house.fact.read()
    ),
    "day-types": lambda house, _: volume.volume_by_day_type(
        house.fact.read(), house.calendar()
    ),
    "monthly-trend": lambda house, _: volume.monthly_trend(
        house.fact.read(), house.calendar()
    ),
    "weekly-trend": lambda house, _: volume.weekly_trend(
        house.fact.read(), house.calendar()
    ),
    "hours-of-week": lambda house, _: volume.demand_by_hour_of_week(house.fact.read()),
    "spikes": lambda house, _: volume.spike_days(house.fact.read()),
    "agency-speed": lambda house, _: resolution.agency_resolution_stats(
        house.fact.read()
    ),
    "filter-totals": lambda house, _: resolution.build_filter_cube(house.fact.read()),
    "percentiles": lambda house, _: resolution.exact_percentiles(house.fact.read()),
    "borough-percentiles": lambda house, _: resolution.approximate_percentiles(
        house.fact.read()
    ),
    "scorecard": lambda house, _: resolution.monthly_scorecard(house.fact.read()),
    "deadlines": lambda house, day: resolution.deadline_compliance(
        house.fact.read(), day
    ),
    "survival": lambda house, _: resolution.survival_curve(house.fact.read()),
    "backlog": lambda house, day: backlog.daily_backlog_by_agency(
        house.fact.read(), _relative_day_range(day, -365, -1)
    ),
    "aging": lambda house, day: backlog.backlog_aging(house.fact.read(), day),
    "hotspots": lambda house, _: places.hotspot_cells(house.fact.read()),
    "duplicates": lambda house, _: places.find_duplicate_reports(house.fact.read()),
    "recurrence": lambda house, _: places.recurrence_rates(house.fact.read()),
    "incidents": lambda house, _: places.cluster_incidents(house.fact.read()),
    "distinct-spots": lambda house, _: places.distinct_spots(house.fact.read()),
    "chronic-spots": lambda house, _: places.find_chronic_locations(house.fact.read()),
    "transitions": lambda house, _: history.status_transitions(
        to_typed(house.stream_staging.read())
    ),
    "history": lambda house, _: history.status_periods(_read_versions(house)),
    "handoffs": lambda house, _: history.count_reassignments(_read_versions(house)),
    "as-of": lambda house, day: history.count_requests_as_of(
        _read_versions(house), [day]
    ),
    "lake-gate": lambda house, _: quality.check_lake_days(house.lake.lines()),
    "schema-drift": lambda house, _: quality.detect_schema_drift(house.lake.lines()),
    "cast-failures": lambda house, _: quality.count_cast_failures(_read_feeds(house)),
    "profile": lambda house, _: quality.profile_columns(house.fact.read()),
    "gaps": lambda house, day: quality.find_load_gaps(
        house.fact.read(), _relative_day_range(day, -365, -1)
    ),
    "load-days": lambda house, _: quality.audit_load_days(house.fact.read()),
    "spellings": lambda house, _: quality.find_spelling_variants(house.fact.read()),
    "closures": lambda house, _: quality.audit_closures(house.fact.read()),
    "load-log": lambda house, _: batch_load.load_log_table(house)
    .read()
    .orderBy("loaded_at", "day", ascending=False),
    "row-accounts": lambda house, _: merge_audits.count_merge_outcomes(
        _read_feeds(house), house.fact.read()
    ),
    "stale-overwrites": lambda house, _: merge_audits.find_stale_overwrites(
        house.stream_staging.read(), house.fact.read()
    ),
    "changes": lambda house, _: merge_audits.change_feed(
        house.daily_staging.read(), house.fact.read()
    ),
    "zones": lambda house, _: zones.assign_service_zones(house.fact.read()),
    "board-effects": lambda house, _: board_effects.board_effects(house.fact.read()),
    "themes": lambda house, _: themes.resolution_themes(house.fact.read()),
    "forecast": lambda house, day: forecast.forecast_daily_volume(
        house.fact.read(), _relative_day_range(day, 0, 27)
    ),
    "predicted-hours": lambda house, day: predictions.predict_resolution_hours(
        house.fact.read(), day - HOLDOUT_PERIOD
    ),
    "deadline-risk": lambda house, day: predictions.predict_missed_deadlines(
        house.fact.read(), day - HOLDOUT_PERIOD, day
    ),
}

MONITORS: dict[str, Callable[[Warehouse, MessageQueue, StreamOptions], DataFrame]] = {
    "feed-health": monitors.monitor_feed_health,
    "sliding-counts": monitors.sliding_complaint_counts,
    "agency-board": monitors.monitor_agency_metrics,
    "closure-notices": monitors.monitor_closures,
    "bursts": bursts.complaint_bursts,
}


def _build_source(house: Warehouse, options: Options) -> RequestSource:
    if not options.source.startswith(("http://", "https://")):
        return TableSource(house.spark.read.parquet(options.source))
    client = HttpPageClient(options.source, os.environ.get(TOKEN_ENV_VAR))
    return PagedSource(
        house.spark, client, connections=options.connections, pause=options.pause
    )


def _build_queue(house: Warehouse, options: Options) -> MessageQueue:
    if options.kafka:
        return KafkaQueue(house.spark, options.kafka, options.queue)
    return FolderQueue(
        house.spark, options.queue, getattr(options, "files_per_batch", None)
    )


def _build_listen_options(options: Options) -> StreamOptions:
    return StreamOptions(options.live, options.seconds, options.idle_seconds)


def _setup(house: Warehouse, _: Options) -> None:
    """Create any missing tables, the calendar and the dashboard view."""
    house.set_up()


def _extract(house: Warehouse, options: Options) -> DataFrame:
    """Extract a day or a date range from the source to the lake."""
    source = _build_source(house, options)
    manifest = extract(
        source, house.lake, options.first, options.last, dataset_id=options.dataset_id
    )
    if empty_day_count := manifest.filter("outcome = 'empty'").count():
        raise batch_load.LoadFailedError(
            f"the source has no records for {empty_day_count} of the days"
        )
    return manifest


def _stage(house: Warehouse, options: Options) -> None:
    """Overwrite daily staging with a day or a date range from the lake."""
    stage_fn = (
        staging.stage_with_inferred_schema if options.infer else staging.stage_from_lake
    )
    stage_fn(house, DayRange.of(options.first, options.last))


def _daily(house: Warehouse, options: Options) -> None:
    """Load one day from the source into the fact table, through the lake and both quality gates."""
    source = _build_source(house, options)
    report = batch_load.load_day(
        house,
        source,
        options.scheduled,
        options.override,
        dataset_id=options.dataset_id,
    )
    report.raise_if_failed()


def _backfill(house: Warehouse, options: Options) -> None:
    """Load a date range in one job, validating each day independently."""
    source = _build_source(house, options)
    days = DayRange.of(options.first, options.last)
    batch_load.backfill(
        house, source, days.first, days.last, dataset_id=options.dataset_id
    ).raise_if_failed()


def _rebuild(house: Warehouse, _: Options) -> None:
    """Load the fact table from the entire lake without calling the source."""
    batch_load.rebuild_from_lake(house).raise_if_failed()


def _runs(house: Warehouse, options: Options) -> None:
    """Process the pending daily runs in the run log."""
    process_pending_runs(
        house,
        house.spark.read.parquet(options.log),
        house.spark.read.parquet(options.staged),
    )


def _merge(house: Warehouse, options: Options) -> None:
    """Merge a feed's staging table into the fact table without running the quality gates."""
    house.stream_staging.create()
    merge.merge_raw(
        house,
        _read_feeds(house)[options.feed],
        options.feed,
        rule=merge.MergeRule[options.rule.upper()],
    )


def _refresh_open(house: Warehouse, options: Options) -> None:
    """Update open requests from a source export."""
    merge.refresh_open(
        house, house.spark.read.parquet(options.export), dataset_id=options.dataset_id
    )


def _sync(house: Warehouse, options: Options) -> None:
    """Reconcile the fact table with the full source, which covers the given date range."""
    source = _build_source(house, options)
    with Scratch(house.spark) as scratch:
        if isinstance(source, TableSource):
            source = PagedSource(
                house.spark,
                store_pages(source.raw, None, str(scratch.folder / "pages")),
            )
        sync.sync_with_source(
            house,
            source,
            DayRange.of(options.first, options.last),
            dataset_id=options.dataset_id,
        )


def _replay(house: Warehouse, options: Options) -> None:
    """Replay a full export through the queue and stream staging into the fact table."""
    raw_df = house.spark.read.parquet(options.export)
    replay.replay_source(
        house, _build_queue(house, options), raw_df, dataset_id=options.dataset_id
    ).session.raise_if_failed()


def _produce(house: Warehouse, options: Options) -> None:
    """Publish the latest source records to the queue."""
    queue = _build_queue(house, options)
    source = _build_source(house, options)
    messages.publish_latest_records(
        queue, source, options.count, dataset_id=options.dataset_id
    )


def _consume(house: Warehouse, options: Options) -> None:
    """Consume messages into stream staging, then run a single merge into the fact table."""
    queue = _build_queue(house, options)
    rule = merge.MergeRule[options.rule.upper()]
    consumer.run_consumer_session(
        house,
        queue,
        _build_listen_options(options),
        rule=rule,
        dataset_id=options.dataset_id,
    ).raise_if_failed()


def _follow_queue(house: Warehouse, options: Options) -> None:
    """Merge messages into the fact table as they arrive."""
    incremental.stream_queue_to_fact(
        house,
        _build_queue(house, options),
        _build_listen_options(options),
        dataset_id=options.dataset_id,
    )


def _follow_lake(house: Warehouse, options: Options) -> None:
    """Merge lake files into the fact table as they arrive."""
    incremental.stream_lake_to_fact(
        house, _build_listen_options(options), files_per_batch=options.files_per_batch
    )


def _monitor(house: Warehouse, options: Options) -> DataFrame:
    """Maintain a live metrics table from the queue."""
    return MONITORS[options.name](
        house, _build_queue(house, options), _build_listen_options(options)
    )


def _import(house: Warehouse, options: Options) -> None:
    """Import an exported fact table, with or without its origin column."""
    maintenance.import_fact(
        house, house.spark.read.schema(FACT_SCHEMA).parquet(options.export)
    )


def _upgrade(house: Warehouse, _: Options) -> None:
    """Upgrade an older fact table's schema by adding the missing columns."""
    log.info("added columns: %s", maintenance.upgrade_fact(house))


def _reorganize(house: Warehouse, _: Options) -> None:
    """Rewrite the fact table as clustered, evenly sized files."""
    maintenance.reorganize_fact(house)


def _summarize(house: Warehouse, _: Options) -> None:
    """Build the daily summary. Subsequent merges keep it up to date."""
    house.build_summary()


def _compact(house: Warehouse, _: Options) -> None:
    """Deduplicate stream staging to one row per request."""
    maintenance.compact_stream_staging(house)


def _quarantine(house: Warehouse, _: Options) -> None:
    """Split stream staging into a quarantine table and a clean table."""
    maintenance.quarantine(house, house.stream_staging.read())


def _publish(house: Warehouse, options: Options) -> DataFrame:
    """Register the tables and the view permanently in a Spark catalog database."""
    house.publish_catalog(options.database)
    return volume.published_row_counts(house.spark, options.database)


def _period(house: Warehouse, options: Options) -> DataFrame:
    """Show volume and resolution time for a range of creation dates, scanning only those dates."""
    house.publish_dashboard()
    return resolution.period_resolution_stats(
        house.spark, house.view, options.first, options.last or options.first
    )


def _report(house: Warehouse, options: Options) -> DataFrame:
    """Run a report."""
    return REPORTS[options.name](house, options.day)


def _sql(house: Warehouse, options: Options) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables and the dashboard view."""
    house.register_tables()
    return house.spark.sql(options.query)


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    date_args, source_args, queue_args, stream_args, rule_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    date_args.add_argument("first", type=parse_day, help="the first day, as YYYY-MM-DD")
    date_args.add_argument(
        "last", type=parse_day, nargs="?", help="the last day, if there are several"
    )
    source_args.add_argument(
        "--source",
        required=True,
        help="the address of the HTTP endpoint, or a Parquet export",
    )
    source_args.add_argument(
        "--connections", type=int, default=4, help="how many pages to fetch at once"
    )
    source_args.add_argument(
        "--pause", type=float, default=2, help="seconds to wait after each full page"
    )
    queue_args.add_argument(
        "--queue", required=True, help="the queue's folder, or with --kafka its topic"
    )
    queue_args.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    stream_args.add_argument(
        "--live", action="store_true", help="keep listening when the input is drained"
    )
    stream_args.add_argument(
        "--seconds", type=float, default=math.inf, help="stop after this long"
    )
    stream_args.add_argument(
        "--idle-seconds",
        type=float,
        default=math.inf,
        help="stop after this long without input",
    )
    stream_args.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that one micro-batch takes in",
    )
    rule_names = [name.lower() for name in merge.MergeRule.__members__]
    rule_args.add_argument(
        "--rule",
        choices=rule_names,
        default="always",
        help="when a version replaces the stored row",
    )

    parser = argparse.ArgumentParser(prog="wardhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--lake", help="the lake's root folder, if it is not in the warehouse"
    )
    parser.add_argument(
        "--view",
        default=DASHBOARD_VIEW,
        help="the dashboard's view; DATABASE.NAME stores it",
    )
    parser.add_argument(
        "--dataset-id", default=DATASET_ID, help="what to record as source_dataset_id"
    )
    parser.add_argument(
        "--alert-log",
        help="a local file to which each failure is appended as a line of JSON",
    )
    parser.add_argument("--output", help="a new folder for the whole result as Parquet")
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print when there is no --output",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _setup)
    add_command("extract", _extract, date_args, source_args)
    add_command("stage", _stage, date_args).add_argument(
        "--infer", action="store_true", help="infer the schema from the records"
    )
    daily_parser = add_command("daily", _daily, source_args)
    daily_parser.add_argument(
        "scheduled", type=parse_day, help="the scheduled day, as YYYY-MM-DD"
    )
    daily_parser.add_argument(
        "--override", default="", help="another day to load instead; empty means none"
    )
    add_command("backfill", _backfill, date_args, source_args)
    add_command("rebuild", _rebuild)
    runs_parser = add_command("runs", _runs)
    runs_parser.add_argument("--log", required=True, help="the run log, as Parquet")
    runs_parser.add_argument(
        "--staged", required=True, help="the rows that the runs extracted, as Parquet"
    )
    add_command("merge", _merge, rule_args).add_argument(
        "feed", choices=[BATCH, STREAMING_SOURCE]
    )
    add_command("refresh-open", _refresh_open).add_argument(
        "export", help="the source's records, as Parquet"
    )
    add_command("sync", _sync, date_args, source_args)
    add_command("replay", _replay, queue_args).add_argument(
        "export", help="the source's records, as Parquet"
    )
    add_command("produce", _produce, source_args, queue_args).add_argument(
        "--count", type=int, default=messages.REPLAY_COUNT
    )
    add_command("consume", _consume, queue_args, stream_args, rule_args)
    add_command("follow-queue", _follow_queue, queue_args, stream_args)
    add_command("follow-lake", _follow_lake, stream_args)
    add_command("monitor", _monitor, queue_args, stream_args).add_argument(
        "name", choices=MONITORS
    )
    add_command("import", _import).add_argument(
        "export", help="the fact's rows, as Parquet"
    )
    add_command("upgrade", _upgrade)
    add_command("reorganize", _reorganize)
    add_command("summarize", _summarize)
    add_command("compact", _compact)
    add_command("quarantine", _quarantine)
    add_command("publish", _publish).add_argument("database")
    add_command("period", _period, date_args)
    report_parser = add_command("report", _report)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--day",
        type=parse_day,
        default=date.today(),
        help="the report day; today by default",
    )
    add_command("sql", _sql).add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"wardhouse {options.command}")
        result = options.run(
            Warehouse(spark, options.warehouse, options.lake, options.view), options
        )
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.rows, truncate=False)
    except Exception as error:
        _log_alert(options, error)
        return 1
    return 0


def _log_alert(options: Options, error: Exception) -> None:
    is_validation_failure = isinstance(error, batch_load.LoadFailedError)
    log.error(
        "%s failed: %s",
        options.command,
        error,
        exc_info=None if is_validation_failure else error,
    )
    if options.alert_log:
        alert = {
            "at": read_clock().isoformat(),
            "command": options.command,
            "error": str(error),
        }
        with open(options.alert_log, "a", encoding="utf-8") as alert_file:
            print(json.dumps(alert), file=alert_file)
