"""Plans for the source and the raw lake."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.functions.parsing import parse_timestamp_ntz
from wardhouse.jobs.extract import build_manifest, extract
from wardhouse.jobs.run_log import republish_runs
from wardhouse.jobs.staging import stage_from_lake, stage_with_inferred_schema
from wardhouse.operators.records import parse_records
from wardhouse.plans import sql
from wardhouse.plans.snapshot import (
    FIXED_NOW,
    SERVED_DAYS,
    read_table,
    restore_warehouse,
)
from wardhouse.reports.quality import check_lake_days, detect_schema_drift
from wardhouse.schemas import KEY_COLUMN, RAW_COLUMNS
from wardhouse.sources.lake import Lake
from wardhouse.sources.page_clients import store_pages
from wardhouse.sources.paged import PagedSource
from wardhouse.sources.requests import (
    RECENCY_TIEBREAKERS,
    TableSource,
    get_recency_order,
    get_latest_requests,
)
from wardhouse.sources.scratch import Scratch
from wardhouse.streaming.messages import REPLAY_COUNT


def paged_source_read(
    spark: SparkSession, data_dir: str, days: DayRange = SERVED_DAYS
) -> DataFrame:
    """Read the paginated source and return each record's page number and position within its day."""
    with Scratch(spark) as scratch:
        client = store_pages(
            read_table(spark, data_dir, "api_requests"),
            days,
            str(scratch.folder / "pages"),
        )
        fetched_df = PagedSource(spark, client).read_days(days)
    return parse_records(
        fetched_df, F.col("record"), ["created_date", KEY_COLUMN]
    ).select(
        F.col("day").alias("extract_day"),
        F.col("position").alias("day_position"),
        F.col("page").alias("page_number"),
        parse_timestamp_ntz(F.col("created_date")).alias("created_at"),
        KEY_COLUMN,
    )


PAGED_SOURCE_READ_SQL = f"""
SELECT extract_day, day_position, (day_position - 1) // 50000 + 1 AS page_number, created_at, unique_key
FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_day ORDER BY created_at, unique_key NULLS LAST) AS day_position
    FROM {sql.typed(sql.EXTRACTED, "extract_day")} WHERE year(extract_day) = 2025
)
"""


def most_recent_requests(
    spark: SparkSession, data_dir: str, count: int = REPLAY_COUNT
) -> DataFrame:
    """Rank the most recent source records, which are the ones the producer publishes."""
    latest_df = get_latest_requests(read_table(spark, data_dir, "api_requests"), count)
    rank = F.row_number().over(Window.orderBy(*get_recency_order()))
    return latest_df.select(
        rank.cast("long").alias("recency_rank"), "created_at", *RECENCY_TIEBREAKERS
    )


MOST_RECENT_REQUESTS_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at DESC, unique_key, agency, complaint_type, status) AS recency_rank,
       created_at, unique_key, agency, complaint_type, status
FROM {sql.typed(sql.EXTRACTED)} WHERE created_at IS NOT NULL
QUALIFY recency_rank <= 100
"""


def extract_manifest(
    spark: SparkSession, data_dir: str, days: DayRange = SERVED_DAYS, lake: str = "lake"
) -> DataFrame:
    """Return the row count and lake path of each daily extract, without writing to the lake."""
    records_df = TableSource(read_table(spark, data_dir, "api_requests")).read_days(
        days
    )
    return build_manifest(records_df.groupBy("day").count(), days, Lake(spark, lake))


EXTRACT_MANIFEST_SQL = f"""
SELECT target_date, count(extract_day) AS row_count, row_count // 50000 + 1 AS page_requests,
       CASE WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       CASE WHEN row_count > 0 THEN 'lake/created_date=' || target_date END AS lake_location
FROM {sql.date_series("2025-01-01", "2025-12-31", "target_date")}
LEFT JOIN {sql.EXTRACTED} ON extract_day = target_date
GROUP BY target_date
"""


def extract_to_lake(
    spark: SparkSession,
    data_dir: str,
    first: str = "2025-01-01",
    last: str = "2025-12-31",
) -> DataFrame:
    """Extract a date range into a new lake and read it back, including two fields outside the warehouse schema."""
    lake = restore_warehouse(spark, data_dir).lake
    extract(
        TableSource(read_table(spark, data_dir, "api_requests")),
        lake,
        first,
        last,
        clock=FIXED_NOW,
    )
    records_df = lake.records(fields=[*RAW_COLUMNS, "incident_address", "location"])
    longitude = F.get_json_object("location", "$.coordinates[0]").try_cast("double")
    return records_df.select(
        *RAW_COLUMNS, "incident_address", longitude.alias("location_longitude")
    )


EXTRACT_TO_LAKE_SQL = f"""
SELECT {sql.RAW_SELECT_LIST}, incident_address, location.coordinates[1] AS location_longitude
FROM {sql.EXTRACTED} WHERE year(extract_day) = 2025
"""


def lake_to_staging(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Overwrite daily staging with the given lake partitions (all by default) and return it."""
    warehouse = restore_warehouse(spark, data_dir, lake=True)
    stage_from_lake(warehouse, days)
    return warehouse.daily_staging.read()


LAKE_TO_STAGING_SQL = (
    f"SELECT folder_day, {sql.RAW_SELECT_LIST} FROM {sql.LAKE_RECORDS}"
)


def lake_inferred_staging(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Stage the given lake partitions (all by default) with a schema inferred from their records."""
    return stage_with_inferred_schema(
        restore_warehouse(spark, data_dir, lake=True), days
    )


def lake_republish_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite lake partitions with the logged runs' extracts and read the whole lake back."""
    lake = restore_warehouse(spark, data_dir, lake=True).lake
    republish_runs(
        lake,
        read_table(spark, data_dir, "batch_runs"),
        read_table(spark, data_dir, "daily_staging"),
    )
    return lake.records(
        fields=[
            KEY_COLUMN,
            "created_date",
            "closed_date",
            "status",
            "etl_extracted_at_utc",
        ]
    )


LAKE_REPUBLISH_DAYS_SQL = f"""
WITH winners AS (
    SELECT run_id, run_day AS folder_day FROM {sql.RUNS} runs SEMI JOIN daily_staging USING (run_id)
    WHERE run_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT folder_day, unique_key, created_date, closed_date, status, etl_extracted_at_utc
FROM (
    SELECT * FROM daily_staging JOIN winners USING (run_id)
    UNION ALL BY NAME
    SELECT * FROM {sql.LAKE_RECORDS} records ANTI JOIN winners USING (folder_day)
)
"""


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across lake partitions: fields that are added, removed or change type."""
    return detect_schema_drift(read_table(spark, data_dir, "lake_lines"))


LAKE_SCHEMA_DRIFT_SQL = f"""
WITH records AS {sql.LAKE_RECORDS},
fields AS (
    SELECT folder_day, field_name,
           CASE json_type(record, '$."' || field_name || '"')
               WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'number'
           END AS kind
    FROM (SELECT folder_day, record, unnest(list_distinct(json_keys(record))) AS field_name FROM records)
),
grid AS (
    SELECT folder_day, day_records, unnest((SELECT list(DISTINCT field_name) FROM fields)) AS field_name
    FROM (SELECT folder_day, count(*) AS day_records FROM records GROUP BY folder_day)
)
SELECT *, coalesce(kinds <> lag(kinds) OVER (PARTITION BY field_name ORDER BY folder_day), false) AS changed
FROM (
    SELECT folder_day, field_name, day_records, count(kind) AS records_with_field,
           coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
    FROM grid LEFT JOIN fields USING (folder_day, field_name) GROUP BY ALL
)
"""


def staging_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily lake partition against the four staging rules."""
    return check_lake_days(read_table(spark, data_dir, "lake_lines"))


STAGING_GATE_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(folder_day), max(folder_day), INTERVAL 1 DAY))::DATE AS folder_day FROM lake_lines
),
counts AS (
    SELECT days.folder_day, (SELECT count(*) FROM lake_lines WHERE folder_day = days.folder_day) AS expected_rows,
           count(record) AS staged_rows, count(record) - count(unique_key) AS null_keys,
           count(DISTINCT unique_key) AS distinct_keys
    FROM days LEFT JOIN {sql.LAKE_RECORDS} records USING (folder_day) GROUP BY days.folder_day
)
SELECT *, staged_rows > 0 AS not_empty, staged_rows = expected_rows AS count_matches, null_keys = 0 AS keys_filled,
       staged_rows = distinct_keys AS keys_unique, not_empty AND count_matches AND keys_filled AND keys_unique AS passed
FROM counts
"""
