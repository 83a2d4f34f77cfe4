"""Plans for data quality audits and change history of the feeds and the fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.days import DayRange
from wardhouse.jobs.run_log import preview_runs, run_day
from wardhouse.operators.gates import preview_warehouse_check
from wardhouse.operators.records import to_typed
from wardhouse.plans import sql
from wardhouse.plans.snapshot import (
    SERVED_DAYS,
    read_fact,
    read_feeds,
    read_table,
    restore_warehouse,
)
from wardhouse.reports import history, merge_audits, quality
from wardhouse.schemas import ATTRIBUTE_COLUMNS, FACT_SCHEMA, PARSED_COLUMNS

EXPECTED_DAYS = DayRange(date(2024, 1, 1), date(2025, 12, 31))
AS_OF_DAYS = tuple(date(2025, 12, day) for day in (1, 8, 15, 22, 29))


def warehouse_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five warehouse quality checks on the fact table as it would be after each logged run's merge."""
    runs = (
        read_table(spark, data_dir, "batch_runs")
        .select("run_id", run_day().alias("run_day"))
        .dropna()
    )
    staged = read_table(spark, data_dir, "daily_staging")
    return preview_warehouse_check(read_fact(spark, data_dir), staged, runs, "run_id")


WAREHOUSE_GATE_SQL = f"""
WITH runs AS (SELECT run_id, run_day FROM {sql.RUNS} WHERE run_day IS NOT NULL),
versions AS {sql.deduplicate(sql.typed("daily_staging", "run_id"), per="run_id, unique_key")},
merged AS (
    SELECT run_id, unique_key, created_at, source_partition_date, true AS staged FROM versions
    UNION ALL
    SELECT run_id, unique_key, created_at, source_partition_date, false
    FROM (SELECT *, unnest((SELECT list(run_id) FROM runs)) AS run_id FROM fact_requests) copies
    ANTI JOIN versions USING (run_id, unique_key)
),
counts AS (
    SELECT run_id, run_day, count(*) FILTER (staged) AS staging_keys,
           count(*) FILTER (source_partition_date = run_day) AS day_rows, count(staged) AS total_rows,
           count(DISTINCT unique_key) AS distinct_keys, count(staged) - count(unique_key) AS null_keys,
           count(staged) - count(created_at) AS null_created_at
    FROM runs LEFT JOIN merged USING (run_id) GROUP BY ALL
)
SELECT *, staging_keys > 0 AS not_empty, staging_keys = day_rows AS day_count_matches,
       total_rows = distinct_keys AS keys_unique, null_keys = 0 AS keys_filled, null_created_at = 0 AS created_filled,
       not_empty AND day_count_matches AND keys_unique AND keys_filled AND created_filled AS passed
FROM counts
"""


def batch_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's failure reason, or the number of rows its merge would insert and update."""
    runs = read_table(spark, data_dir, "batch_runs")
    staged = read_table(spark, data_dir, "daily_staging")
    return preview_runs(runs, staged, read_fact(spark, data_dir))


BATCH_RUN_OUTCOMES_SQL = f"""
WITH judged AS (
    SELECT runs.run_id, run_day, started_at, count(staged.run_id) AS staged_rows,
           CASE WHEN run_day IS NULL THEN 'bad_date' WHEN staged_rows = 0 THEN 'empty'
                WHEN count(unique_key) < staged_rows THEN 'null_key'
                WHEN count(DISTINCT unique_key) < staged_rows THEN 'repeated_key' ELSE 'merged' END AS outcome
    FROM {sql.RUNS} runs LEFT JOIN daily_staging staged ON runs.run_id = staged.run_id
    GROUP BY runs.run_id, run_day, started_at
),
inserts AS (
    SELECT run_id FROM judged JOIN daily_staging USING (run_id) ANTI JOIN fact_requests USING (unique_key)
    WHERE outcome = 'merged' QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY started_at, run_id) = 1
)
SELECT *, if(outcome = 'merged', staged_rows - inserted, 0) AS updated
FROM (
    SELECT * EXCLUDE (started_at), (SELECT count(*) FROM inserts WHERE run_id = judged.run_id) AS inserted FROM judged
)
"""


def merge_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's staged rows by merge outcome: null key, superseded, inserted or updated."""
    return merge_audits.count_merge_outcomes(
        read_feeds(spark, data_dir), read_fact(spark, data_dir)
    )


_FEEDS = {"batch": "daily_staging", "streaming": "stream_staging"}

MERGE_ROW_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, count(*) AS source_rows, count(*) - count(staged.unique_key) AS null_key_rows,
           count(staged.unique_key) - count(DISTINCT staged.unique_key) AS superseded_rows,
           count(DISTINCT staged.unique_key) AS affected, affected - count(DISTINCT fact.unique_key) AS inserted,
           count(DISTINCT fact.unique_key) AS updated,
           inserted + (SELECT count(*) FROM fact_requests) AS fact_rows_after
    FROM {table} staged LEFT JOIN fact_requests fact ON staged.unique_key = fact.unique_key
    """ for feed, table in _FEEDS.items())


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that fail to cast and become null, by feed and column."""
    return quality.count_cast_failures(read_feeds(spark, data_dir))


CAST_FAILURE_REPORT_SQL = " UNION ALL ".join(f"""(
    WITH cells AS (SELECT {column.raw} AS content, {sql.cast_raw_column(column)} AS parsed FROM {table} raw)
    SELECT '{feed}' AS feed, '{column.raw}' AS column_name, count(*) - count(content) AS null_values,
           count(parsed) AS readable_values, count(content) - count(parsed) AS unreadable_values,
           (SELECT content FROM cells WHERE content IS NOT NULL AND parsed IS NULL
            GROUP BY content ORDER BY count(*) DESC, content LIMIT 1) AS top_unreadable
    FROM cells
    )""" for feed, table in _FEEDS.items() for column in PARSED_COLUMNS)


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every fact table column for null, empty and distinct values."""
    return quality.profile_columns(read_fact(spark, data_dir))


FACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_values,
           count(DISTINCT {name}) AS distinct_values,
           CASE WHEN {is_string} THEN count(*) FILTER ({name}::VARCHAR = '') END AS empty_values,
           CASE WHEN {is_string} THEN max(length({name}::VARCHAR)) END AS max_length
    FROM fact_requests
    """
    for name, is_string in (
        (field.name, field.dataType.typeName() == "string") for field in FACT_SCHEMA
    )
)


def unloaded_day_gaps(
    spark: SparkSession, data_dir: str, days: DayRange = EXPECTED_DAYS
) -> DataFrame:
    """Find the date ranges that the daily load never covered."""
    return quality.find_load_gaps(read_fact(spark, data_dir), days)


UNLOADED_DAY_GAPS_SQL = f"""
WITH days AS (
    SELECT load_day, count(unique_key) AS loaded,
           count(unique_key) FILTER (ingestion_source IS DISTINCT FROM 'streaming') > 0 AS covered
    FROM {sql.date_series("2024-01-01", "2025-12-31", "load_day")}
    LEFT JOIN fact_requests ON source_partition_date = load_day GROUP BY load_day
)
SELECT min(load_day) AS gap_start, max(load_day) AS gap_end, count(*) AS gap_days, sum(loaded)::BIGINT AS streamed_rows
FROM (SELECT *, count(*) FILTER (covered) OVER (ORDER BY load_day) AS stretch FROM days)
WHERE NOT covered GROUP BY stretch
"""


def load_day_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows whose load day differs from their creation day or falls outside the calendar."""
    return quality.audit_load_days(read_fact(spark, data_dir))


LOAD_DAY_MISMATCH_AUDIT_SQL = f"""
SELECT ingestion_source,
       CASE WHEN source_partition_date IS NULL THEN 'no_load_day' WHEN created_at IS NULL THEN 'no_created_at'
            WHEN source_partition_date <> created_at::DATE THEN 'days_differ'
            WHEN {sql.IN_CALENDAR} THEN 'ok' ELSE 'outside_calendar' END AS finding,
       count(*) AS row_count, min(source_partition_date) AS first_load_day, max(source_partition_date) AS last_load_day
FROM fact_requests GROUP BY ALL
"""


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split one category across multiple report rows."""
    return quality.find_spelling_variants(read_fact(spark, data_dir))


CATEGORY_SPELLING_VARIANTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS spelling, count(*) AS requests,
           first({name}) OVER (PARTITION BY lower(nfc_normalize(trim({name}, ' '))) ORDER BY count(*) DESC, {name})
               AS usual_spelling
    FROM fact_requests GROUP BY {name} QUALIFY spelling <> usual_spelling
    """ for name in quality.CATEGORY_COLUMNS)


def closure_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by agency, the requests whose `closed_at` is implausible or inconsistent with their status."""
    return quality.audit_closures(read_fact(spark, data_dir))


CLOSURE_CONSISTENCY_AUDIT_SQL = f"""
SELECT agency,
       CASE WHEN closed_at < created_at THEN 'closed_before_created'
            WHEN closed_at::DATE > timezone('UTC', least(etl_extracted_at, etl_loaded_at))::DATE + 1
                THEN 'closed_in_future'
            WHEN lower(trim(status, ' ')) = 'closed' AND closed_at IS NULL THEN 'closed_without_time'
            WHEN lower(trim(status, ' ')) <> 'closed' AND closed_at IS NOT NULL THEN 'open_with_time'
            ELSE 'ok' END AS finding,
       count(*) AS requests, sum({sql.RESOLUTION_HOURS})::BIGINT AS total_hours
FROM fact_requests GROUP BY ALL
"""


def source_fact_reconciliation(
    spark: SparkSession, data_dir: str, served: DayRange = SERVED_DAYS
) -> DataFrame:
    """Reconcile the source with the fact table to find missing, deleted and stale requests."""
    return merge_audits.reconcile(
        read_table(spark, data_dir, "api_requests"), read_fact(spark, data_dir), served
    )


SOURCE_FACT_RECONCILIATION_SQL = f"""
WITH source AS (
    SELECT *, count(*) OVER request AS listings, min(created_at::DATE) OVER request AS first_day
    FROM {sql.typed(sql.EXTRACTED)} WHERE unique_key IS NOT NULL
    WINDOW request AS (PARTITION BY unique_key) QUALIFY row_number() OVER request = 1
),
compared AS (
    SELECT unique_key, coalesce(listings, 0) AS source_rows, coalesce(first_day, fact.created_at::DATE) AS reload_day,
           {" + ".join(f"(source.{name} IS DISTINCT FROM fact.{name})::BIGINT" for name in ATTRIBUTE_COLUMNS)} AS differences,
           CASE WHEN listings > 1 THEN 'repeated_in_source' WHEN fact.etl_loaded_at IS NULL THEN 'missing_in_fact'
                WHEN listings IS NULL AND year(fact.created_at) = 2025 THEN 'missing_in_source'
                WHEN listings = 1 AND differences > 0 THEN 'differs' END AS finding
    FROM source FULL JOIN fact_requests fact USING (unique_key)
)
SELECT unique_key, finding, source_rows, if(finding = 'differs', differences, NULL) AS differing_columns, reload_day
FROM compared WHERE finding IS NOT NULL
"""


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows that the next stream merge would overwrite with an older version."""
    return merge_audits.find_stale_overwrites(
        read_table(spark, data_dir, "stream_staging"), read_fact(spark, data_dir)
    )


STALE_OVERWRITE_AUDIT_SQL = f"""
SELECT unique_key, ingestion_source, fact.etl_extracted_at AS fact_stamp, stream.etl_extracted_at AS stream_stamp,
       fact.status AS fact_status, stream.status AS stream_status,
       fact.closed_at IS NOT NULL AND stream.closed_at IS NULL AS loses_closure
FROM fact_requests fact JOIN {sql.deduplicate(sql.typed("stream_staging"))} stream USING (unique_key)
WHERE fact_stamp IS NOT NULL AND (stream_stamp IS NULL OR stream_stamp < fact_stamp)
"""


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes the batch merge would make, one row per request."""
    return merge_audits.change_feed(
        read_table(spark, data_dir, "daily_staging"), read_fact(spark, data_dir)
    )


MERGE_CHANGE_FEED_SQL = f"""
SELECT unique_key, CASE WHEN is_new THEN 'insert' WHEN changed <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
       CASE WHEN change_type = 'update' THEN changed END AS changed_columns, old_day, new_day
FROM (
    SELECT unique_key, fact.etl_loaded_at IS NULL AS is_new, fact.created_at::DATE AS old_day,
           staged.created_at::DATE AS new_day,
           concat_ws(
               ',',
               {", ".join(f"if(staged.{name} IS DISTINCT FROM fact.{name}, '{name}', NULL)" for name in ATTRIBUTE_COLUMNS)}
           ) AS changed
    FROM {sql.deduplicate(sql.typed("daily_staging"))} staged LEFT JOIN fact_requests fact USING (unique_key)
)
"""


def _all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.union_versions(
        read_fact(spark, data_dir), read_feeds(spark, data_dir).values()
    )


_ALL_VERSIONS = f"""(
    SELECT {sql.TYPED_SELECT_LIST} FROM fact_requests UNION ALL {sql.typed("daily_staging")} UNION ALL {sql.typed("stream_staging")}
)"""
_IN_STAMP_ORDER = (
    "WINDOW request AS (PARTITION BY unique_key ORDER BY etl_extracted_at)"
)


def _change_history_sql(versions_sql: str, tracked_columns: str) -> str:
    return f"""(
        SELECT * FROM {sql.deduplicate(versions_sql, per="unique_key, etl_extracted_at")} WHERE etl_extracted_at IS NOT NULL
        {_IN_STAMP_ORDER} QUALIFY lag([{tracked_columns}]) OVER request IS DISTINCT FROM [{tracked_columns}]
    )"""


def _transitions_sql(versions_sql: str, tracked_column: str) -> str:
    return f"""(
        SELECT *, lag({tracked_column}) OVER request AS from_{tracked_column}, {tracked_column} AS to_{tracked_column},
               (epoch_us(etl_extracted_at) - epoch_us(lag(etl_extracted_at) OVER request)) / 3600e6 AS hours
        FROM {_change_history_sql(versions_sql, tracked_column)} {_IN_STAMP_ORDER} QUALIFY hours IS NOT NULL
    )"""


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table of each request's status and agency."""
    periods = history.status_periods(_all_versions(spark, data_dir))
    table = restore_warehouse(spark, data_dir).table(
        "request_status_history", periods.schema
    )
    table.overwrite(periods)
    return table.read()


REQUEST_STATUS_HISTORY_SQL = f"""
SELECT unique_key, row_number() OVER request AS period_number, status, agency, etl_extracted_at AS valid_from,
       lead(etl_extracted_at) OVER request AS valid_to
FROM {_change_history_sql(_ALL_VERSIONS, "status, agency")} {_IN_STAMP_ORDER}
"""


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and durations from stream staging."""
    return history.status_transitions(
        to_typed(read_table(spark, data_dir, "stream_staging"))
    )


STATUS_TRANSITION_TIMES_SQL = f"""
SELECT agency, from_status, to_status, count(*) AS transitions, count(DISTINCT unique_key) AS requests,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM {_transitions_sql(sql.typed("stream_staging"), "status")} GROUP BY ALL
"""


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request reassignments per pair of agencies, with the mean time before reassignment."""
    return history.count_reassignments(_all_versions(spark, data_dir))


AGENCY_HANDOFFS_SQL = f"""
SELECT from_agency, to_agency, count(*) AS handoffs, count(DISTINCT unique_key) AS requests, avg(hours) AS mean_hours
FROM {_transitions_sql(_ALL_VERSIONS, "agency")} GROUP BY ALL
"""


def requests_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = AS_OF_DAYS
) -> DataFrame:
    """Return point-in-time counts of known and open requests per agency as of each date in `days`."""
    return history.count_requests_as_of(_all_versions(spark, data_dir), days)


_KNOWN_VERSIONS = f"""(
    SELECT * FROM (SELECT *, DATE '2025-12-01' + unnest([0, 7, 14, 21, 28]) AS as_of_day FROM {_ALL_VERSIONS})
    WHERE timezone('UTC', etl_extracted_at) < as_of_day
)"""
REQUESTS_AS_OF_SQL = f"""
SELECT as_of_day, agency, count(*) AS known_requests, count(*) - count(closed_at) AS open_requests
FROM {sql.deduplicate(_KNOWN_VERSIONS, per="as_of_day, unique_key")} GROUP BY ALL
"""
