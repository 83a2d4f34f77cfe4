"""Plans that run streaming queries over a snapshot's messages or lake files."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.json_text import to_json_object
from wardhouse.jobs.merge import merge_raw
from wardhouse.operators.records import parse_records
from wardhouse.plans import sql
from wardhouse.plans.snapshot import (
    FIXED_NOW,
    MICRO_BATCHES,
    read_fact,
    read_table,
    restore_warehouse,
    restore_queue,
)
from wardhouse.reports.resolution import agency_complaint_resolution_stats
from wardhouse.schemas import BATCH, PAYLOAD_COLUMNS, RAW_PAYLOAD_COLUMNS
from wardhouse.session import ensure_min_partitions
from wardhouse.sources.queue import FolderQueue
from wardhouse.streaming import monitors
from wardhouse.streaming.bursts import complaint_bursts
from wardhouse.streaming.consumer import stage_messages, run_consumer_session
from wardhouse.streaming.incremental import stream_lake_to_fact, stream_queue_to_fact
from wardhouse.streaming.listening import TIMED_SESSION, UNTIL_DRAINED, StreamOptions
from wardhouse.streaming.messages import SENT_AT_FIELD, publish_records
from wardhouse.streaming.replay import replay_source

_MESSAGES = sql.typed(sql.DECODED, "message_id", "published_at")


def publish_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source record as a message, and read the messages back from the queue."""
    queue = FolderQueue(spark, restore_warehouse(spark, data_dir).path("queue"))
    source_df = ensure_min_partitions(read_table(spark, data_dir, "api_requests"))
    publish_records(
        queue,
        source_df.select(to_json_object(source_df.columns).alias("record")),
        clock=FIXED_NOW,
    )

    fields = [
        *RAW_PAYLOAD_COLUMNS,
        "incident_address",
        "source_dataset_id",
        SENT_AT_FIELD,
    ]
    messages_df = parse_records(
        queue.deliveries.read().select(F.col("body").cast("string")),
        F.col("body"),
        fields,
    )
    return messages_df.select(
        *fields,
        F.size(F.json_object_keys("body")).cast("long").alias("field_count"),
        "body",
    )


def stream_landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one micro-batch, stop with deliveries still pending, restart, and return the stream staging table."""
    warehouse = restore_warehouse(spark, data_dir)
    queue = restore_queue(warehouse, data_dir)
    for stream_options in (StreamOptions(batch_limit=1), UNTIL_DRAINED):
        stage_messages(warehouse, queue, stream_options, clock=FIXED_NOW)
    return warehouse.stream_staging.read()


STREAM_LANDING_RESTART_SQL = f"SELECT {sql.RAW_SELECT_LIST} FROM {sql.DECODED}"


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the queued messages, and return the deduplicated rejected messages with their rejection reasons."""
    warehouse = restore_warehouse(spark, data_dir)
    stage_messages(warehouse, restore_queue(warehouse, data_dir), clock=FIXED_NOW)
    body_bytes = F.length("body").cast("long").alias("body_bytes")
    rejected_df = warehouse.rejected_messages.read()
    return rejected_df.select(
        "message_id",
        "published_at",
        "reason",
        body_bytes,
        F.hex("body").alias("body_hex"),
    )


STREAM_REJECTED_MESSAGES_SQL = f"""
SELECT DISTINCT message_id, published_at,
       CASE WHEN octet_length(body) = 0 THEN 'empty' WHEN content IS NULL THEN 'not_utf8'
            WHEN json_valid(content) THEN 'not_object' ELSE 'not_json' END AS reason,
       octet_length(body) AS body_bytes, hex(body) AS body_hex
FROM {sql.DELIVERIES} WHERE record IS NULL
"""


def stream_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append queued messages to the existing stream staging table, merge it all once, and return the fact table."""
    warehouse = restore_warehouse(spark, data_dir, fact=True, stream_staging=True)
    run_consumer_session(
        warehouse, restore_queue(warehouse, data_dir), clock=FIXED_NOW
    ).raise_if_failed()
    return warehouse.fact.read()


STREAM_SESSION_LOAD_SQL = "SELECT * FROM " + sql.merge(
    "fact_requests",
    f"(SELECT {sql.RAW_SELECT_LIST} FROM stream_staging UNION ALL {STREAM_LANDING_RESTART_SQL})",
    "streaming",
)


def stream_timed_session(
    spark: SparkSession, data_dir: str, seconds: float = TIMED_SESSION.time_limit
) -> DataFrame:
    """Consume a live queue for `seconds` (default 150), even if idle, merge the staged rows, and return the fact table.

    An appended `session_ended_by` column records whether the session ended on the `time_limit` or a consumer `failure`.
    """
    warehouse = restore_warehouse(spark, data_dir, fact=True, stream_staging=True)
    stream_options = replace(TIMED_SESSION, time_limit=seconds)
    report = run_consumer_session(
        warehouse, restore_queue(warehouse, data_dir), stream_options, clock=FIXED_NOW
    )
    return warehouse.fact.read().withColumn("session_ended_by", F.lit(report.ended_by))


def source_replay_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full source as individually timestamped messages, stage and merge them, and return the fact table."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    source_df = ensure_min_partitions(read_table(spark, data_dir, "api_requests"))
    report = replay_source(
        warehouse,
        FolderQueue(spark, warehouse.path("queue")),
        source_df,
        clock=FIXED_NOW,
    )
    report.session.raise_if_failed()
    return warehouse.fact.read()


_REPLAYED = f"""(
    SELECT *, 'city-req1' AS source_dataset_id, left(nullif(created_date, ''), 10) AS source_partition_date,
           (TIMESTAMP '2026-01-02' + to_seconds(row_number() OVER newest_first - 1))::VARCHAR AS etl_extracted_at_utc
    FROM api_requests raw
    WINDOW newest_first AS (
        ORDER BY {sql.parse_timestamp("created_date")} DESC NULLS LAST,
                 {", ".join(f"{sql.cast_raw_column(column)} NULLS LAST" for column in PAYLOAD_COLUMNS)}
    )
)"""
_REPLAY_END = f"{sql.CLOCK} + to_seconds((SELECT count(*) FROM api_requests) - 1)"
SOURCE_REPLAY_TO_FACT_SQL = "SELECT * FROM " + sql.upsert(
    "fact_requests",
    sql.with_load_metadata(
        sql.deduplicate(sql.typed(_REPLAYED)), "streaming", _REPLAY_END
    ),
)


def both_feeds_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up an empty warehouse, load both feeds, and report volume and resolution time from the dashboard view."""
    warehouse = restore_warehouse(spark, data_dir)
    warehouse.set_up()
    merge_raw(
        warehouse, read_table(spark, data_dir, "daily_staging"), BATCH, clock=FIXED_NOW
    )
    run_consumer_session(
        warehouse, restore_queue(warehouse, data_dir), clock=FIXED_NOW
    ).raise_if_failed()
    return agency_complaint_resolution_stats(warehouse.dashboard())


BOTH_FEEDS_TO_DASHBOARD_SQL = f"""
SELECT agency, complaint_type, count(*) AS requests, count(closed_at) AS resolved,
       sum({sql.RESOLUTION_HOURS})::BIGINT AS total_hours, avg({sql.RESOLUTION_HOURS}) AS mean_hours
FROM {sql.merge(sql.deduplicate(sql.typed("daily_staging")), sql.DECODED, "streaming")}
WHERE created_at IS NOT NULL GROUP BY ALL
"""


def stream_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of messages, always keeping the latest version, and return the fact table."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    stream_queue_to_fact(warehouse, restore_queue(warehouse, data_dir), clock=FIXED_NOW)
    return warehouse.fact.read()


STREAM_INCREMENTAL_MERGE_SQL = (
    f"SELECT * FROM {sql.merge_by_version(sql.DECODED, 'streaming')}"
)


def stream_lake_autoload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge lake files as a file stream discovers them, and return the fact table."""
    warehouse = restore_warehouse(spark, data_dir, fact=True, lake=True)
    file_count = len(warehouse.lake.lines().inputFiles())
    stream_lake_to_fact(
        warehouse,
        files_per_batch=math.ceil(file_count / MICRO_BATCHES),
        clock=FIXED_NOW,
    )
    return warehouse.fact.read()


STREAM_LAKE_AUTOLOAD_SQL = (
    f"SELECT * FROM {sql.merge_by_version(sql.LAKE_RECORDS, 'batch')}"
)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health metrics for the message feed."""
    warehouse = restore_warehouse(spark, data_dir)
    return monitors.monitor_feed_health(warehouse, restore_queue(warehouse, data_dir))


STREAM_FEED_HEALTH_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', published_at))) AS hour_start, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages, count(DISTINCT message_id) FILTER (record IS NULL) AS rejected,
       count(DISTINCT message_id) FILTER (record IS NOT NULL AND unique_key IS NULL) AS keyless,
       max(epoch_us(published_at) - epoch_us({sql.parse_timestamptz(SENT_AT_FIELD)})) AS max_delay_micros
FROM (SELECT *, {sql.extract_json_fields("record", ("unique_key", SENT_AT_FIELD))} FROM {sql.DELIVERIES}) GROUP BY hour_start
"""


def stream_sliding_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new requests by borough and complaint type over a 24-hour sliding window."""
    warehouse = restore_warehouse(spark, data_dir)
    return monitors.sliding_complaint_counts(
        warehouse, restore_queue(warehouse, data_dir)
    )


STREAM_SLIDING_COMPLAINT_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(earlier) AS period_start, borough, complaint_type,
       count(DISTINCT unique_key) AS requests
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM {_MESSAGES})
WHERE unique_key IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""


def stream_live_agency_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live request counts and mean resolution time by agency and status."""
    warehouse = restore_warehouse(spark, data_dir)
    return monitors.monitor_agency_metrics(
        warehouse, restore_queue(warehouse, data_dir), clock=FIXED_NOW
    )


STREAM_LIVE_AGENCY_BOARD_SQL = f"""
SELECT agency, status, count(*) AS requests, count(closed_at) AS resolved, avg({sql.RESOLUTION_HOURS}) AS mean_hours
FROM {sql.deduplicate(_MESSAGES)} WHERE created_at IS NOT NULL GROUP BY ALL
"""


def stream_closure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification for each request that is open in the fact table but closed in the stream."""
    warehouse = restore_warehouse(spark, data_dir)
    return monitors.monitor_closures(
        warehouse, restore_queue(warehouse, data_dir), fact=read_fact(spark, data_dir)
    )


STREAM_CLOSURE_NOTICES_SQL = f"""
SELECT unique_key, message_id, published_at, agency, closed_at, {sql.RESOLUTION_HOURS} AS resolution_hours,
       closed_at > due_at AS missed_due
FROM (SELECT unique_key, agency, created_at, due_at FROM fact_requests WHERE closed_at IS NULL) still_open
JOIN (SELECT unique_key, message_id, published_at, closed_at FROM {_MESSAGES} WHERE closed_at IS NOT NULL) closures
USING (unique_key)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY published_at, message_id) = 1
"""


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of requests with the same complaint type and postal code."""
    warehouse = restore_warehouse(spark, data_dir)
    return complaint_bursts(warehouse, restore_queue(warehouse, data_dir))


STREAM_COMPLAINT_BURSTS_SQL = f"""
WITH reports AS (
    SELECT DISTINCT unique_key, incident_zip, complaint_type, created_at FROM {_MESSAGES}
    WHERE unique_key IS NOT NULL AND incident_zip IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL
),
paused AS (
    SELECT *, created_at > lag(created_at) OVER topic + INTERVAL 60 MINUTE AS after_pause
    FROM reports WINDOW topic AS (PARTITION BY incident_zip, complaint_type ORDER BY created_at)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY incident_zip, complaint_type ORDER BY created_at) AS burst
    FROM paused
)
SELECT incident_zip, complaint_type, min(created_at) AS burst_start, max(created_at) AS burst_end,
       count(DISTINCT unique_key) AS requests
FROM numbered GROUP BY incident_zip, complaint_type, burst HAVING requests >= 2
"""
