"""Plans that load, merge into or maintain a stored warehouse. Most return the full fact table."""

import logging
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.parsing import parse_date
from wardhouse.jobs import maintenance
from wardhouse.jobs.batch_load import (
    backfill,
    load_day,
    load_log_table,
    rebuild_from_lake,
)
from wardhouse.jobs.merge import (
    MergeRule,
    merge_raw,
    merge_stream_staging,
    refresh_open,
)
from wardhouse.jobs.run_log import process_pending_runs
from wardhouse.jobs.sync import EmptySourceError, sync_with_source
from wardhouse.operators.records import to_typed
from wardhouse.operators.versions import get_latest_versions
from wardhouse.plans import sql
from wardhouse.plans.lake import STAGING_GATE_SQL
from wardhouse.plans.snapshot import (
    FIXED_NOW,
    SERVED_DAYS,
    read_fact,
    read_feeds,
    read_table,
    restore_warehouse,
)
from wardhouse.reports.volume import published_row_counts
from wardhouse.schemas import (
    ATTRIBUTE_COLUMNS,
    BATCH,
    LEGACY_FACT_SCHEMA,
    RAW_COLUMNS,
    TYPED_COLUMNS,
)
from wardhouse.sources.page_clients import store_pages
from wardhouse.sources.paged import PagedSource
from wardhouse.sources.requests import TableSource
from wardhouse.sources.scratch import Scratch

log = logging.getLogger(__name__)

PAGE_INTERVAL = timedelta(seconds=2)


def _valid_loads_sql(rows: str, load_key: str) -> str:
    return f"""(
        SELECT * FROM {rows}
        QUALIFY count(*) OVER (PARTITION BY {load_key}) = count(DISTINCT unique_key) OVER (PARTITION BY {load_key})
    )"""


def _loaded_days_sql(first: str, last: str) -> str:
    extracted_rows = f"(SELECT * FROM {sql.EXTRACTED} WHERE extract_day BETWEEN DATE '{first}' AND DATE '{last}')"
    versions = sql.typed(_valid_loads_sql(extracted_rows, "extract_day"), "extract_day")
    latest_versions = sql.deduplicate(versions, order="extract_day DESC")
    return "SELECT * FROM " + sql.upsert(
        "fact_requests", sql.with_load_metadata(latest_versions, "batch")
    )


def typed_stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast stream staging rows to the typed schema, as in the first step of a merge."""
    return to_typed(read_table(spark, data_dir, "stream_staging"))


TYPED_STREAM_STAGING_SQL = f"SELECT * FROM {sql.typed('stream_staging')}"


def latest_stream_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each request in stream staging, which is the one a merge would write."""
    return get_latest_versions(typed_stream_staging(spark, data_dir)).select(
        *TYPED_COLUMNS
    )


LATEST_STREAM_VERSIONS_SQL = (
    f"SELECT * FROM {sql.deduplicate(sql.typed('stream_staging'))}"
)


def daily_batch_load(
    spark: SparkSession,
    data_dir: str,
    scheduled: str = "2025-08-12",
    override: str = "",
) -> DataFrame:
    """Load one day from the paginated source through the lake and both quality gates.

    The fact table is returned even if a gate fails.
    """
    day_range = DayRange.of(override or scheduled)
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    client = store_pages(
        read_table(spark, data_dir, "api_requests"),
        day_range,
        warehouse.path("source_pages"),
    )
    load_day(
        warehouse, PagedSource(spark, client), scheduled, override, clock=FIXED_NOW
    )
    return warehouse.fact.read()


DAILY_BATCH_LOAD_SQL = _loaded_days_sql("2025-08-12", "2025-08-12")


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: str = "2025-01-01",
    last: str = "2025-12-31",
) -> DataFrame:
    """Backfill a date range from the source in one job, validating each day independently."""
    days = DayRange.of(first, last)
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    backfill(
        warehouse,
        TableSource(read_table(spark, data_dir, "api_requests")),
        days.first,
        days.last,
        clock=FIXED_NOW,
    )
    return warehouse.fact.read()


BACKFILL_DATE_RANGE_SQL = _loaded_days_sql("2025-01-01", "2025-12-31")


def fact_rebuild_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a missing fact table from the lake partitions that pass the staging gate."""
    warehouse = restore_warehouse(spark, data_dir, lake=True)
    rebuild_from_lake(warehouse, clock=FIXED_NOW)
    return warehouse.fact.read()


_SOUND_LAKE_DAYS = f"""(
    SELECT * FROM {sql.LAKE_RECORDS} WHERE folder_day IN (SELECT folder_day FROM ({STAGING_GATE_SQL}) WHERE passed)
)"""
FACT_REBUILD_FROM_LAKE_SQL = "SELECT * FROM " + sql.with_load_metadata(
    sql.deduplicate(sql.typed(_SOUND_LAKE_DAYS, "folder_day"), order="folder_day DESC"),
    "batch",
)


def lake_rebuild_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the lake and return each day's load log entry, with any failed gate and rules."""
    warehouse = restore_warehouse(spark, data_dir, lake=True)
    rebuild_from_lake(warehouse, clock=FIXED_NOW)
    rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return (
        load_log_table(warehouse)
        .read()
        .select(F.col("day").alias("folder_day"), "staged_rows", "failed_step", rules)
    )


LAKE_REBUILD_OUTCOMES_SQL = f"""
WITH versions AS (
    SELECT folder_day AS since, source_partition_date, created_at,
           lead(folder_day - 1, 1, DATE '9999-12-31') OVER (PARTITION BY unique_key ORDER BY folder_day) AS through
    FROM {sql.typed(_SOUND_LAKE_DAYS, "folder_day")}
),
after_day AS (
    SELECT folder_day, count(*) FILTER (source_partition_date = folder_day) AS day_rows,
           count(*) FILTER (created_at IS NULL) AS undated
    FROM (SELECT DISTINCT since AS folder_day FROM versions) JOIN versions ON folder_day BETWEEN since AND through
    GROUP BY ALL
),
broken AS (
    SELECT folder_day, staged_rows,
           concat_ws(',', if(not_empty, NULL, 'not_empty'), if(count_matches, NULL, 'count_matches'),
                     if(keys_filled, NULL, 'keys_filled'), if(keys_unique, NULL, 'keys_unique')) AS in_staging,
           concat_ws(',', if(staged_rows = day_rows, NULL, 'day_count_matches'),
                     if(undated = 0, NULL, 'created_filled')) AS in_warehouse
    FROM ({STAGING_GATE_SQL}) LEFT JOIN after_day USING (folder_day) WHERE expected_rows > 0
)
SELECT folder_day, staged_rows,
       CASE WHEN in_staging <> '' THEN 'staging_gate' WHEN in_warehouse <> '' THEN 'warehouse_gate' END AS failed_step,
       if(in_staging <> '', in_staging, in_warehouse) AS failed_rules
FROM broken
"""


def batch_staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged daily extracts into the fact table at once, skipping the quality gates."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    merge_raw(
        warehouse, read_table(spark, data_dir, "daily_staging"), BATCH, clock=FIXED_NOW
    )
    return warehouse.fact.read()


BATCH_STAGING_MERGE_SQL = (
    f"SELECT * FROM {sql.merge('fact_requests', 'daily_staging', 'batch')}"
)


def stream_staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of stream staging into the fact table, resolving redeliveries and out-of-order versions."""
    warehouse = restore_warehouse(spark, data_dir, fact=True, stream_staging=True)
    merge_stream_staging(warehouse, clock=FIXED_NOW)
    return warehouse.fact.read()


STREAM_STAGING_MERGE_SQL = (
    f"SELECT * FROM {sql.merge('fact_requests', 'stream_staging', 'streaming')}"
)


def merge_only_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch feed and then the stream feed, never overwriting a row with an older version."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    for feed, raw_df in read_feeds(spark, data_dir).items():
        merge_raw(warehouse, raw_df, feed, rule=MergeRule.UNLESS_OLDER, clock=FIXED_NOW)
    return warehouse.fact.read()


MERGE_ONLY_IF_NEWER_SQL = f"""
SELECT * EXCLUDE (turn) FROM (
    SELECT *, 0 AS turn FROM fact_requests
    UNION ALL SELECT *, 1 FROM {sql.with_load_metadata(sql.deduplicate(sql.typed("daily_staging")), "batch")}
    UNION ALL SELECT *, 2 FROM {sql.with_load_metadata(sql.deduplicate(sql.typed("stream_staging")), "streaming")}
)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY etl_extracted_at DESC NULLS LAST, turn DESC) = 1
"""


def batch_runs_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process half of the run log, stop, then resume with the pending runs."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    runs_df = read_table(spark, data_dir, "batch_runs")
    staged_df = read_table(spark, data_dir, "daily_staging")
    process_pending_runs(warehouse, runs_df, staged_df, stop_after=runs_df.count() // 2)
    process_pending_runs(warehouse, runs_df, staged_df)
    return warehouse.fact.read()


_VALID_RUN_ROWS = f"(SELECT * FROM daily_staging JOIN {sql.RUNS} runs USING (run_id) WHERE run_day IS NOT NULL)"
_LAST_RUN_VERSIONS = sql.deduplicate(
    sql.typed(_valid_loads_sql(_VALID_RUN_ROWS, "run_id"), "started_at", "run_id"),
    order="started_at DESC, run_id DESC",
)
BATCH_RUNS_RESUME_SQL = "SELECT * FROM " + sql.upsert(
    "fact_requests", sql.with_load_metadata(_LAST_RUN_VERSIONS, "batch", "started_at")
)


def refresh_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every open fact row from the source to pick up closures that the daily load misses."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    refresh_open(
        warehouse, read_table(spark, data_dir, "api_requests"), clock=FIXED_NOW
    )
    return warehouse.fact.read()


_OPEN_AND_LISTED_ONCE = f"""(
    SELECT * FROM {sql.EXTRACTED} WHERE unique_key IN (SELECT unique_key FROM fact_requests WHERE closed_at IS NULL)
    QUALIFY count(*) OVER (PARTITION BY unique_key) = 1
)"""
REFRESH_OPEN_REQUESTS_SQL = "SELECT * FROM " + sql.upsert(
    "fact_requests", sql.with_load_metadata(sql.typed(_OPEN_AND_LISTED_ONCE), "batch")
)


def fact_add_ingestion_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `ingestion_source` to a legacy 23-column fact table, then merge the stream feed into it."""
    warehouse = restore_warehouse(spark, data_dir, stream_staging=True)
    warehouse.fact_table(LEGACY_FACT_SCHEMA).append(
        read_table(spark, data_dir, "legacy_fact")
    )
    maintenance.upgrade_fact(warehouse)
    merge_stream_staging(warehouse, clock=FIXED_NOW)
    return warehouse.fact.read()


FACT_ADD_INGESTION_SOURCE_SQL = (
    f"SELECT * FROM {sql.merge('legacy_fact', 'stream_staging', 'streaming')}"
)


def fact_partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by creation day, cluster it by the dashboard filters and return partition stats."""
    warehouse = restore_warehouse(spark, data_dir)
    maintenance.import_fact(warehouse, read_fact(spark, data_dir))
    return maintenance.describe_fact_partitions(warehouse)


FACT_PARTITIONED_LAYOUT_SQL = """
SELECT created_at::DATE AS created_day, count(*) AS row_count, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, min(unique_key) AS min_key, max(unique_key) AS max_key,
       count(DISTINCT [borough, agency, complaint_type, status]) AS cluster_groups
FROM fact_requests GROUP BY created_day
"""


def dashboard_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, merge stream staging and return the summary refreshed by that merge."""
    warehouse = restore_warehouse(spark, data_dir, fact=True, stream_staging=True)
    warehouse.build_summary()
    merge_stream_staging(warehouse, clock=FIXED_NOW)
    return warehouse.summary.read()


DASHBOARD_SUMMARY_REFRESH_SQL = f"""
SELECT created_at::DATE AS created_day, agency, complaint_type, count(*) AS requests, count(closed_at) AS resolved,
       coalesce(sum({sql.RESOLUTION_HOURS}), 0)::BIGINT AS total_hours
FROM ({STREAM_STAGING_MERGE_SQL}) WHERE created_at IS NOT NULL GROUP BY ALL
"""


def stream_staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact stream staging to one raw row per request and return it with each key's delivery count."""
    return maintenance.compact_stream_staging(
        restore_warehouse(spark, data_dir, stream_staging=True)
    )


STREAM_STAGING_COMPACTION_SQL = f"""
SELECT unnest(original), deliveries FROM (
    SELECT original, count(*) OVER (PARTITION BY unique_key) AS deliveries
    FROM {sql.typed("stream_staging", "raw AS original")} WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unique_key
        ORDER BY {sql.LATEST_FIRST}, {", ".join(f"original.{name} DESC NULLS LAST" for name in RAW_COLUMNS)}
    ) = 1
)
"""


def quarantine_stream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return stream rows that lack a key or a valid creation time, storing the rest as clean."""
    quarantine_table, _ = maintenance.quarantine(
        restore_warehouse(spark, data_dir),
        read_table(spark, data_dir, "stream_staging"),
    )
    return quarantine_table.read()


QUARANTINE_STREAM_ROWS_SQL = f"""
SELECT *, CASE WHEN unique_key IS NULL THEN 'null_key'
               WHEN coalesce(created_date, '') = '' THEN 'missing_created'
               ELSE 'unreadable_created' END AS reason
FROM stream_staging WHERE unique_key IS NULL OR {sql.parse_timestamp("created_date")} IS NULL
"""


def source_snapshot_sync(
    spark: SparkSession, data_dir: str, served: DayRange = SERVED_DAYS
) -> DataFrame:
    """Reconcile the fact table against a full read of the paginated source and return the table."""
    warehouse = restore_warehouse(spark, data_dir, fact=True)
    client = store_pages(
        read_table(spark, data_dir, "api_requests"),
        None,
        warehouse.path("source_pages"),
    )
    source = PagedSource(
        spark, client, clock=lambda page: FIXED_NOW + (page - 1) * PAGE_INTERVAL
    )
    try:
        sync_with_source(warehouse, source, served)
    except EmptySourceError as error:
        log.error("%s", error)
    return warehouse.fact.read()


_SAME_PAYLOAD = " AND ".join(
    f"new.{name} IS NOT DISTINCT FROM old.{name}" for name in ATTRIBUTE_COLUMNS
)
_SYNCED_ROWS = sql.with_load_metadata(
    "changed", "batch", "(SELECT max(etl_extracted_at) FROM listed)"
)
SOURCE_SNAPSHOT_SYNC_SQL = f"""
WITH paged AS MATERIALIZED (
    SELECT *, 'city-req1' AS source_dataset_id, moment::DATE::VARCHAR AS source_partition_date,
           (TIMESTAMP '2026-01-02' + to_seconds(
               2 * ((row_number() OVER (ORDER BY moment NULLS LAST, unique_key NULLS LAST) - 1) // 50000)
           ))::VARCHAR AS etl_extracted_at_utc
    FROM (SELECT *, {sql.parse_timestamp("created_date")} AS moment FROM api_requests)
),
listed AS MATERIALIZED {sql.typed("paged")},
changed AS (
    SELECT * FROM {sql.deduplicate("(SELECT * FROM listed WHERE created_at IS NOT NULL)")} new
    ANTI JOIN fact_requests old ON new.unique_key = old.unique_key AND {_SAME_PAYLOAD}
)
SELECT * FROM {sql.upsert("fact_requests", _SYNCED_ROWS)}
WHERE NOT EXISTS (FROM listed) OR created_at IS NOT NULL
  AND (year(created_at) <> 2025 OR unique_key IN (SELECT unique_key FROM listed))
"""


def warehouse_shared_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a warehouse in the catalog and count its rows from a second session before and after each merge."""
    warehouse = restore_warehouse(spark, data_dir, fact=True, stream_staging=True)
    database = f"wardhouse_{uuid4().hex}"
    staged_df = read_table(spark, data_dir, "daily_staging")
    warehouse.daily_staging.append(
        staged_df.withColumn("folder_day", parse_date(F.col("source_partition_date")))
    )
    warehouse.publish_catalog(database)
    reader_session = spark.newSession()
    scratch = Scratch(spark)

    def capture_row_counts(step: str) -> DataFrame:
        return scratch.store(
            published_row_counts(reader_session, database).select(
                F.lit(step).alias("moment"), "*"
            )
        )

    published_df = capture_row_counts("published")
    merge_raw(warehouse, warehouse.daily_staging.read(), BATCH, clock=FIXED_NOW)
    after_batch_df = capture_row_counts("after_batch")
    merge_stream_staging(warehouse, clock=FIXED_NOW)
    return published_df.union(after_batch_df).union(capture_row_counts("after_stream"))


WAREHOUSE_SHARED_CATALOG_SQL = f"""
WITH after_batch AS MATERIALIZED ({BATCH_STAGING_MERGE_SQL})
SELECT moment, ingestion_source, count(*) AS total_rows, count(*) FILTER ({sql.IN_CALENDAR}) AS calendar_rows,
       count(created_at) AS view_rows, count(created_at) FILTER (closed_at IS NOT NULL) AS resolved_rows
FROM (
    SELECT 'published' AS moment, * FROM fact_requests
    UNION ALL BY NAME SELECT 'after_batch' AS moment, * FROM after_batch
    UNION ALL BY NAME SELECT 'after_stream' AS moment, * FROM {sql.merge("after_batch", "stream_staging", "streaming")}
) GROUP BY ALL
"""
