"""Table maintenance jobs. Run these only while no batch load or stream is writing to the target table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from wardhouse.functions.parsing import parse_timestamp_ntz
from wardhouse.operators.records import drop_null_keys, typed_columns
from wardhouse.operators.versions import max_per_group
from wardhouse.schemas import (
    CLUSTER_COLUMNS,
    FACT_SCHEMA,
    KEY_COLUMN,
    PARSED_COLUMNS,
    RAW_SCHEMA,
    VERSION_ORDER,
    extend_schema,
)
from wardhouse.session import create_empty_df
from wardhouse.sources.tables import BatchTable, ParquetTable
from wardhouse.sources.warehouse import Warehouse


def upgrade_fact(warehouse: Warehouse) -> list[str]:
    """Add any missing schema columns, such as `ingestion_source`, to the fact table and return their names.

    No rows are rewritten. The new schema is stored in a zero-row file, and the new columns read as null in older files.
    """
    warehouse.fact.create()
    existing_columns = warehouse.fact.stored_columns()
    missing_columns = [
        name for name in FACT_SCHEMA.names if name not in existing_columns
    ]
    if missing_columns:
        warehouse.fact.append(create_empty_df(warehouse.spark, FACT_SCHEMA))
    return missing_columns


def import_fact(warehouse: Warehouse, df: DataFrame) -> None:
    """Import fully processed fact rows, such as another warehouse's export, unchanged. The import is idempotent."""
    warehouse.fact.create()
    if warehouse.fact.read().isEmpty() and not warehouse.summary.exists():
        warehouse.fact.append(df)
    else:
        warehouse.fact.upsert(df, [KEY_COLUMN])


def reorganize_fact(warehouse: Warehouse) -> None:
    """Rewrite the entire fact table into evenly sized, clustered files partitioned by creation day."""
    warehouse.fact.create()
    warehouse.fact.replace_all(warehouse.fact.read())


def describe_fact_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, creation time range, key range and cluster count of each daily fact partition."""
    cluster_stats_df = (
        warehouse.fact.read_with_partition()
        .groupBy("created_day", *CLUSTER_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.min(KEY_COLUMN).alias("min_key"),
            F.max(KEY_COLUMN).alias("max_key"),
        )
    )
    return cluster_stats_df.groupBy("created_day").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_created_at").alias("first_created_at"),
        F.max("last_created_at").alias("last_created_at"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
        F.count("*").alias("cluster_groups"),
    )


def get_latest_raw_rows(raw_df: DataFrame, deliveries: Column) -> DataFrame:
    """Return each key's latest raw row, unchanged, with the sum of `deliveries` for that key.

    Versions are ordered by their parsed values. Ties are broken by the greatest raw values, so the result is deterministic.
    """
    typed_exprs = typed_columns(raw_df)
    temp_names = {column.typed: f"_{column.typed}" for column in PARSED_COLUMNS}
    with_typed_df = drop_null_keys(raw_df).withColumns(
        {temp_names[name]: typed_exprs[name] for name in temp_names}
    )
    order_columns = [
        *(temp_names.get(name, name) for name in VERSION_ORDER),
        *(column.raw for column in PARSED_COLUMNS),
    ]
    latest_df = max_per_group(
        with_typed_df,
        [KEY_COLUMN],
        order_columns,
        F.sum(deliveries).alias("deliveries"),
    )
    return latest_df.select(*RAW_SCHEMA.names, "deliveries")


def compact_stream_staging(warehouse: Warehouse) -> DataFrame:
    """Compact stream staging to one row per request and return it. The result of merging it is unchanged.

    Each retained row stores a `deliveries` count, which accumulates across compactions and is ignored by merges.
    """
    staging_table = BatchTable(
        warehouse.spark,
        warehouse.stream_staging.path,
        extend_schema(RAW_SCHEMA, deliveries=LongType()),
    )
    staging_table.create()
    staging_table.replace_all(
        get_latest_raw_rows(staging_table.read(), F.coalesce("deliveries", F.lit(1)))
    )
    return staging_table.read()


def quarantine_reason() -> Column:
    """Return the reason a raw row would fail the warehouse quality gate, or null if the row is valid."""
    created_date = F.col("created_date")
    return (
        F.when(F.col(KEY_COLUMN).isNull(), "null_key")
        .when(created_date.isNull() | (created_date == ""), "missing_created")
        .when(parse_timestamp_ntz(created_date).isNull(), "unreadable_created")
    )


def quarantine(
    warehouse: Warehouse, raw_df: DataFrame
) -> tuple[ParquetTable, ParquetTable]:
    """Split raw rows into a quarantine table with failure reasons and a clean table ready to merge, overwriting both."""
    quarantine_table = warehouse.table(
        "stream_quarantine", extend_schema(RAW_SCHEMA, reason=StringType())
    )
    clean_table = warehouse.table("stream_clean", RAW_SCHEMA)
    validated_df = raw_df.withColumn("reason", quarantine_reason())
    quarantine_table.overwrite(validated_df.filter(F.col("reason").isNotNull()))
    clean_table.overwrite(validated_df.filter(F.col("reason").isNull()))
    return quarantine_table, clean_table
