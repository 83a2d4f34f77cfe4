"""Streaming detection of complaint bursts by ZIP code and complaint type.

Spark's session windows would require a watermark and cannot count distinct requests. Instead, all reports are stored
by date, and each micro-batch recomputes only the sessions adjacent to its own reports. Every join key includes both
the group keys and a time bucket, which spreads skewed groups across the cluster.
"""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.times import (
    MICROS_PER_DAY,
    day_of,
    floor_div,
    ntz_to_micros,
    micros_to_ntz,
)
from wardhouse.operators.joins import (
    broadcast_if_small,
    join_group_values,
    split_at_widest_gaps,
)
from wardhouse.schemas import KEY_COLUMN
from wardhouse.sources.queue import MessageQueue
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.tables import DatePartitionedTable
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.listening import (
    UNTIL_DRAINED,
    MicroBatchId,
    StreamOptions,
    run_stream,
)
from wardhouse.streaming.messages import parse_typed_messages
from wardhouse.streaming.state import DatePartitionedStateLog

MAX_GAP = timedelta(minutes=60)
MIN_BURST_REQUESTS = 2

_BUCKET_MICROS = MAX_GAP // timedelta(microseconds=1)
_MAX_DATE_RANGES = 16

_GROUP_KEYS = ["incident_zip", "complaint_type"]
_REPORT_SCHEMA = f"{KEY_COLUMN} string, incident_zip string, complaint_type string, created_at timestamp_ntz"
_SESSION_SCHEMA = "incident_zip string, complaint_type string, burst_start timestamp_ntz, burst_end timestamp_ntz, requests bigint"


def complaint_bursts(
    warehouse: Warehouse, queue: MessageQueue, listening: StreamOptions = UNTIL_DRAINED
) -> DataFrame:
    """Maintain report sessions with a maximum gap of one hour, and return those with multiple requests.

    Single-request sessions are also stored, because a late-arriving report may extend one or merge two.
    """
    spark = warehouse.spark
    checkpoint_path = warehouse.progress_path("complaint_bursts")
    report_key = [*_GROUP_KEYS, "created_at", KEY_COLUMN]
    session_key = [*_GROUP_KEYS, "burst_start"]
    report_log = DatePartitionedStateLog(
        spark,
        f"{checkpoint_path}/reports",
        _REPORT_SCHEMA,
        lambda df: df.distinct(),
        report_key,
        day_of("created_at"),
    )
    # Spark can skip files using date column statistics, but not timestamp_ntz statistics.
    date_columns = {"first_day": day_of("burst_start"), "last_day": day_of("burst_end")}
    table_schema = f"{_SESSION_SCHEMA}, first_day date, last_day date"
    sessions_table = warehouse.monthly_table(
        "complaint_bursts", table_schema, day_of("burst_start"), session_key
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        new_reports = report_log.note(batch, batch_df.distinct())
        with Scratch(spark) as scratch:
            stale_sessions = scratch.store(
                _find_adjacent_sessions(new_reports, sessions_table)
            )
            buckets = _explode_buckets(
                stale_sessions, _time_bucket("burst_start"), _time_bucket("burst_end")
            ).select(*_GROUP_KEYS, "slot")
            days = report_log.settled.dates_of(
                buckets.select(
                    micros_to_ntz(F.col("slot") * _BUCKET_MICROS).alias("created_at")
                )
            )
            previous_reports = _filter_by_buckets(
                report_log.before(batch, days).withColumn(
                    "slot", _time_bucket("created_at")
                ),
                buckets,
            )
            updated_sessions = sessionize_reports(
                previous_reports.unionByName(new_reports), scratch
            ).withColumns(date_columns)
            sessions_table.upsert(
                updated_sessions,
                session_key,
                withdrawn=stale_sessions,
                key_fixes_date=True,
            )

    sessions_table.recover()
    run_stream(
        parse_typed_messages(queue.subscribe())
        .select(KEY_COLUMN, *_GROUP_KEYS, "created_at")
        .dropna(),
        process_batch,
        checkpoint_path,
        listening,
    )
    return (
        sessions_table.read()
        .filter(F.col("requests") >= MIN_BURST_REQUESTS)
        .drop(*date_columns)
    )


def sessionize_reports(reports: DataFrame, scratch: Scratch) -> DataFrame:
    """Split each group's reports into sessions at gaps over `MAX_GAP`, and count distinct requests per session.

    Time buckets are `MAX_GAP` wide, so reports in the same bucket always share a session. Sessionizing buckets
    instead of reports limits the window to one row per hour, regardless of how many reports a group has.
    """
    bucketed = reports.select(
        KEY_COLUMN,
        "created_at",
        F.struct(*_GROUP_KEYS, _time_bucket("created_at").alias("number")).alias(
            "slot"
        ),
    )
    bucket_stats = bucketed.groupBy("slot").agg(
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        F.count("*").alias("reports"),
    )
    group_keys = [f"slot.{name}" for name in _GROUP_KEYS]
    window = Window.partitionBy(*group_keys).orderBy("first")
    continues_session = F.col("first") <= F.lag("last").over(window) + MAX_GAP
    bucket_sessions = bucket_stats.withColumn(
        "opens", F.when(continues_session, None).otherwise(F.col("first"))
    ).select("slot", "reports", F.max("opens").over(window).alias("burst_start"))
    return (
        join_group_values(bucketed, scratch.store(bucket_sessions), "slot", "reports")
        .groupBy(*group_keys, "burst_start")
        .agg(
            F.max("created_at").alias("burst_end"),
            F.count_distinct(KEY_COLUMN).alias("requests"),
        )
    )


def _time_bucket(timestamp_column: str) -> Column:
    return floor_div(ntz_to_micros(timestamp_column), _BUCKET_MICROS)


def _explode_buckets(
    df: DataFrame, first_bucket: Column, last_bucket: Column
) -> DataFrame:
    return df.withColumn("slot", F.explode(F.sequence(first_bucket, last_bucket)))


def _filter_by_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(buckets), [*_GROUP_KEYS, "slot"], "left_semi"
    ).drop("slot")


def _find_adjacent_sessions(
    new_reports: DataFrame, sessions_table: DatePartitionedTable
) -> DataFrame:
    """Return stored sessions that overlap a new report's time bucket, or an adjacent one, in the same group.

    The scan is filtered to one date range per cluster of new reports, so a single late report does not force a read
    of the weeks between it and the others.
    """
    nearby_buckets = _explode_buckets(
        new_reports, _time_bucket("created_at") - 1, _time_bucket("created_at") + 1
    ).select(*_GROUP_KEYS, "slot")
    days = sorted(
        day
        for (day,) in nearby_buckets.select(
            floor_div(F.col("slot") * _BUCKET_MICROS, MICROS_PER_DAY)
        )
        .distinct()
        .collect()
    )

    def overlaps(date_range: list[int]) -> Column:
        start_date, end_date = (
            F.date_from_unix_date(F.lit(day)) for day in (date_range[0], date_range[-1])
        )
        return (F.col("last_day") >= start_date) & (F.col("first_day") <= end_date)

    range_predicates = (
        overlaps(days[day_slice])
        for day_slice in split_at_widest_gaps(days, _MAX_DATE_RANGES)
    )
    candidates = sessions_table.read().filter(
        reduce(operator.or_, range_predicates, F.col("last_day").isNull())
    )
    return _filter_by_buckets(
        _explode_buckets(
            candidates, _time_bucket("burst_start"), _time_bucket("burst_end")
        ),
        nearby_buckets,
    ).distinct()
