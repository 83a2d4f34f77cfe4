"""Column names and types of a service request at each stage: raw, typed and stored."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class RequestColumn(NamedTuple):
    """A request column's raw name, typed name and data type."""

    raw: str
    typed: str
    kind: DataType


KEY_COLUMN = "unique_key"
EXTRACTED_AT_COLUMN = "etl_extracted_at"

# Values of `ingestion_source`, and the default source dataset ID, which jobs can override.
BATCH = "batch"
STREAMING_SOURCE = "streaming"
DATASET_ID = "city-req1"

# Source record fields stored in the warehouse, in table order.
PAYLOAD_COLUMNS = (
    RequestColumn("unique_key", "unique_key", StringType()),
    RequestColumn("created_date", "created_at", TimestampNTZType()),
    RequestColumn("closed_date", "closed_at", TimestampNTZType()),
    RequestColumn("agency", "agency", StringType()),
    RequestColumn("agency_name", "agency_name", StringType()),
    RequestColumn("complaint_type", "complaint_type", StringType()),
    RequestColumn("descriptor", "descriptor", StringType()),
    RequestColumn("location_type", "location_type", StringType()),
    RequestColumn("incident_zip", "incident_zip", StringType()),
    RequestColumn("city", "city", StringType()),
    RequestColumn("status", "status", StringType()),
    RequestColumn("due_date", "due_at", TimestampNTZType()),
    RequestColumn("resolution_description", "resolution_description", StringType()),
    RequestColumn(
        "resolution_action_updated_date", "resolution_updated_at", TimestampNTZType()
    ),
    RequestColumn("community_board", "community_board", StringType()),
    RequestColumn("borough", "borough", StringType()),
    RequestColumn("open_data_channel_type", "open_data_channel_type", StringType()),
    RequestColumn("latitude", "latitude", DoubleType()),
    RequestColumn("longitude", "longitude", DoubleType()),
)

# Lineage of a record version: its source dataset, its load day and the time it was extracted or sent.
LINEAGE_COLUMNS = (
    RequestColumn("source_dataset_id", "source_dataset_id", StringType()),
    RequestColumn("source_partition_date", "source_partition_date", DateType()),
    RequestColumn("etl_extracted_at_utc", "etl_extracted_at", TimestampType()),
)

REQUEST_COLUMNS = PAYLOAD_COLUMNS + LINEAGE_COLUMNS
RAW_PAYLOAD_COLUMNS = tuple(column.raw for column in PAYLOAD_COLUMNS)
RAW_COLUMNS = tuple(column.raw for column in REQUEST_COLUMNS)
TYPED_COLUMNS = tuple(column.typed for column in REQUEST_COLUMNS)

# Non-string columns, which are parsed from raw strings and can fail to parse.
PARSED_COLUMNS = tuple(
    column for column in REQUEST_COLUMNS if column.kind != StringType()
)

# Business attributes of a request, excluding the key and lineage columns.
ATTRIBUTE_COLUMNS = tuple(
    column.typed for column in PAYLOAD_COLUMNS if column.typed != KEY_COLUMN
)

# Request versions are ordered by extraction timestamp, with the remaining columns as tiebreakers in table order.
VERSION_ORDER = (
    EXTRACTED_AT_COLUMN,
    *(name for name in TYPED_COLUMNS if name not in (KEY_COLUMN, EXTRACTED_AT_COLUMN)),
)

# Dashboard filter columns, also used as the sort order within each daily partition.
CLUSTER_COLUMNS = ("borough", "agency", "complaint_type", "status")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType([*schema, *build_schema(**columns)])


RAW_SCHEMA = build_schema(**dict.fromkeys(RAW_COLUMNS, StringType()))
TYPED_SCHEMA = build_schema(**{column.typed: column.kind for column in REQUEST_COLUMNS})
LEGACY_FACT_SCHEMA = extend_schema(TYPED_SCHEMA, etl_loaded_at=TimestampType())
FACT_SCHEMA = extend_schema(LEGACY_FACT_SCHEMA, ingestion_source=StringType())
DAILY_STAGING_SCHEMA = StructType([StructField("folder_day", DateType()), *RAW_SCHEMA])
DELIVERY_SCHEMA = build_schema(
    message_id=LongType(), published_at=TimestampType(), body=BinaryType()
)
REJECTED_DELIVERY_SCHEMA = extend_schema(DELIVERY_SCHEMA, reason=StringType())
