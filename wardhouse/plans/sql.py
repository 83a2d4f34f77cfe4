"""DuckDB SQL fragments shared across plans. Relations are parenthesized subqueries."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wardhouse.schemas import (
    RAW_COLUMNS,
    RAW_PAYLOAD_COLUMNS,
    REQUEST_COLUMNS,
    TYPED_COLUMNS,
    VERSION_ORDER,
    RequestColumn,
)

FIXED_NOW_TEXT = "'2026-01-02T00:00:00+00:00'"
CLOCK = f"TIMESTAMPTZ {FIXED_NOW_TEXT}"
RAW_SELECT_LIST = ", ".join(RAW_COLUMNS)
PAYLOAD_SELECT_LIST = ", ".join(RAW_PAYLOAD_COLUMNS)
TYPED_SELECT_LIST = ", ".join(TYPED_COLUMNS)
LATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in VERSION_ORDER)
RESOLUTION_HOURS = (
    "date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', closed_at))"
)
IN_CALENDAR = "source_partition_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'"

DASHBOARD = f"(SELECT *, {RESOLUTION_HOURS} AS hours FROM fact_requests WHERE created_at IS NOT NULL)"
GEOLOCATED_REQUESTS = """(
    SELECT * FROM fact_requests
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = "(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN try_cast({text} AS {sql_type}) END"


def date_of(text: str) -> str:
    """Parse a string expression as a date."""
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def parse_timestamp(text: str) -> str:
    """Parse a string expression as a timestamp without time zone."""
    return _cast_if_matches(text, f"{_DATE_PATTERN}({_TIME_PATTERN})?", "TIMESTAMP")


def parse_timestamptz(text: str) -> str:
    """Parse a string expression as a timestamp with time zone, defaulting to UTC."""
    return f"coalesce({_cast_if_matches(text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN, 'TIMESTAMPTZ')}, timezone('UTC', {parse_timestamp(text)}))"


def parse_double(text: str) -> str:
    """Parse a string expression as a finite double."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({number}) THEN {number} END"


def cast_raw_column(column: RequestColumn) -> str:
    """Cast a raw column to its declared type."""
    parsers = {
        StringType(): str,
        DateType(): date_of,
        TimestampNTZType(): parse_timestamp,
        TimestampType(): parse_timestamptz,
        DoubleType(): parse_double,
    }
    return parsers[column.kind](f"raw.{column.raw}")


def typed(raw_rows: str, *extra_columns: str) -> str:
    """Cast raw rows to the typed schema, passing `extra_columns` through."""
    columns = [
        f"{cast_raw_column(column)} AS {column.typed}" for column in REQUEST_COLUMNS
    ]
    return f"(SELECT {', '.join([*columns, *extra_columns])} FROM {raw_rows} raw)"


def deduplicate(
    versions: str, per: str = "unique_key", order: str = LATEST_FIRST
) -> str:
    """Keep the first version of each key according to `order` (the latest version by default)."""
    return f"""(
        SELECT * FROM {versions} WHERE unique_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order}) = 1
    )"""


def with_load_metadata(versions: str, feed: str, loaded_at: str = CLOCK) -> str:
    """Convert typed versions to fact rows by adding the load timestamp and ingestion source."""
    return f"(SELECT {TYPED_SELECT_LIST}, {loaded_at} AS etl_loaded_at, '{feed}' AS ingestion_source FROM {versions})"


def upsert(target: str, rows: str) -> str:
    """Upsert fact rows into the target on `unique_key`."""
    return f"""(
        WITH incoming AS {rows}
        SELECT * FROM incoming
        UNION ALL BY NAME
        SELECT * FROM {target} target ANTI JOIN incoming USING (unique_key)
    )"""


def merge(target: str, raw_rows: str, feed: str) -> str:
    """Cast, deduplicate and upsert raw rows, overwriting matching target rows unconditionally."""
    return upsert(target, with_load_metadata(deduplicate(typed(raw_rows)), feed))


def merge_by_version(raw_rows: str, feed: str) -> str:
    """Merge raw rows into the fact table, keeping the latest version per key and preferring incoming rows on ties."""
    candidates = f"(SELECT *, 0 AS incoming FROM fact_requests UNION ALL SELECT *, 1 FROM {with_load_metadata(typed(raw_rows), feed)})"
    return f"(SELECT * EXCLUDE (incoming) FROM {deduplicate(candidates, order=f'{LATEST_FIRST}, incoming DESC')})"


def extract_json_fields(text: str, field_names: tuple[str, ...]) -> str:
    """Extract fields from a JSON object as strings."""
    return ", ".join(
        f"json_extract_string({text}, '$.{name}') AS {name}" for name in field_names
    )


def date_series(first: str, last: str, alias: str) -> str:
    """Generate one row per day in an inclusive date range."""
    return f"(SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS {alias})"


def _json_object_or_null(text: str) -> str:
    return f"CASE WHEN json_type(CASE WHEN json_valid({text}) THEN {text} END) = 'OBJECT' THEN {text} END"


LAKE_RECORDS = f"""(
    SELECT folder_day, record, {extract_json_fields("record", RAW_COLUMNS)}
    FROM (SELECT folder_day, {_json_object_or_null("line")} AS record FROM lake_lines) WHERE record IS NOT NULL
)"""

DELIVERIES = f"""(
    SELECT *, {_json_object_or_null("content")} AS record FROM (SELECT *, try(decode(body)) AS content FROM queue_messages)
)"""

DECODED = f"""(
    SELECT *, 'city-req1' AS source_dataset_id, left(nullif(created_date, ''), 10) AS source_partition_date,
           coalesce(nullif(streamed_at_utc, ''), {FIXED_NOW_TEXT}) AS etl_extracted_at_utc
    FROM (
        SELECT message_id, published_at, {extract_json_fields("record", (*RAW_PAYLOAD_COLUMNS, "streamed_at_utc"))}
        FROM {DELIVERIES} WHERE record IS NOT NULL
    )
)"""

EXTRACTED = f"""(
    SELECT *, 'city-req1' AS source_dataset_id, extract_day::VARCHAR AS source_partition_date,
           {FIXED_NOW_TEXT} AS etl_extracted_at_utc
    FROM (SELECT *, ({parse_timestamp("created_date")})::DATE AS extract_day FROM api_requests)
)"""

RUNS = f"""(
    SELECT *, CASE WHEN coalesce(target_date, '') = '' THEN logical_date ELSE {date_of("target_date")} END AS run_day
    FROM batch_runs
)"""
