"""Helpers for reading a snapshot and restoring its tables into a new warehouse."""

from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from wardhouse import schemas
from wardhouse.days import DayRange
from wardhouse.session import get_task_slots
from wardhouse.sources.queue import FolderQueue
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.warehouse import DASHBOARD_VIEW, Warehouse

# The fixed clock for plans, the date range a snapshot's source serves, and the as-of date of its fact table.
FIXED_NOW = datetime(2026, 1, 2, tzinfo=UTC)
SERVED_DAYS = DayRange(date(2025, 1, 1), date(2025, 12, 31))
REPORT_DAY = date(2025, 12, 1)

# Snapshot table schemas. Source records may have arbitrary fields, so only their schema is inferred.
TABLE_SCHEMAS = {
    "fact_requests": schemas.FACT_SCHEMA,
    "legacy_fact": schemas.LEGACY_FACT_SCHEMA,
    "api_requests": None,
    "batch_runs": "run_id bigint, logical_date date, target_date string, started_at timestamp",
    "daily_staging": schemas.extend_schema(schemas.RAW_SCHEMA, run_id=LongType()),
    "lake_lines": "folder_day date, line string",
    "stream_staging": schemas.RAW_SCHEMA,
    "queue_messages": schemas.DELIVERY_SCHEMA,
}

# Approximate number of micro-batches used to process a restored backlog of messages or files.
MICRO_BATCHES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table by name."""
    reader = (
        spark.read
        if TABLE_SCHEMAS[name] is None
        else spark.read.schema(TABLE_SCHEMAS[name])
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot's fact table."""
    return read_table(spark, data_dir, "fact_requests")


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read a snapshot's staging tables, keyed by feed name."""
    return {
        schemas.BATCH: read_table(spark, data_dir, "daily_staging"),
        schemas.STREAMING_SOURCE: read_table(spark, data_dir, "stream_staging"),
    }


def restore_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    fact: bool = False,
    stream_staging: bool = False,
    lake: bool = False,
) -> Warehouse:
    """Create a warehouse in the cluster's shared directory with unmodified copies of the selected tables."""
    warehouse = Warehouse(
        spark, str(Scratch(spark).folder), view=f"{DASHBOARD_VIEW}_{uuid4().hex}"
    )
    if fact:
        warehouse.fact.append(read_fact(spark, data_dir))
    if stream_staging:
        warehouse.stream_staging.append(read_table(spark, data_dir, "stream_staging"))
    if lake:
        warehouse.lake.publish(read_table(spark, data_dir, "lake_lines"))
    return warehouse


def restore_queue(warehouse: Warehouse, data_dir: str) -> FolderQueue:
    """Create a queue with all of a snapshot's deliveries, split into enough files to use every task slot."""
    files_per_batch = get_task_slots(warehouse.spark)
    queue = FolderQueue(warehouse.spark, warehouse.path("queue"), files_per_batch)
    deliveries_df = read_table(warehouse.spark, data_dir, "queue_messages")
    queue.deliveries.append(deliveries_df.repartition(files_per_batch * MICRO_BATCHES))
    return queue
