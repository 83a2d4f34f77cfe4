"""Warehouse tables and the views that expose them to SQL users and the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse import schemas
from wardhouse.days import DayRange
from wardhouse.functions.times import day_of
from wardhouse.operators.calendar import CALENDAR_DAYS, build_date_dimension
from wardhouse.operators.dashboard import (
    SUMMARY_SCHEMA,
    VIEW_COLUMNS,
    VIEW_CONDITION,
    daily_summary,
)
from wardhouse.session import create_local_df
from wardhouse.sources.files import StoragePath, batched_listing
from wardhouse.sources.lake import Lake
from wardhouse.sources.tables import (
    BatchTable,
    DatePartitionedTable,
    Dates,
    ParquetTable,
)

FACT_TABLE = "fact_service_requests"
CALENDAR_TABLE = "dim_date"
DASHBOARD_VIEW = "vw_dashboard_service_requests"

# The cast sets the column type while the fact table has no dated rows, and is optimized away once it does.
_PARTITION_DAY_EXPR = "CAST(created_day AS DATE) AS created_day"


class Warehouse:
    """A warehouse under one root directory, which also holds the data lake unless `lake` gives another path.

    `view` is the name of the dashboard view. A qualified name, such as `reporting.requests`, creates a persistent view
    in the catalog; an unqualified name creates a session-scoped temporary view.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lake: str | None = None,
        view: str = DASHBOARD_VIEW,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.view = view
        self.lake = Lake(spark, lake or self.path("lake"))
        self.fact = self.fact_table(schemas.FACT_SCHEMA)
        self.daily_staging = self.table("daily_staging", schemas.DAILY_STAGING_SCHEMA)
        self.stream_staging = BatchTable(
            spark, self.path("stream_staging"), schemas.RAW_SCHEMA
        )
        self.rejected_messages = BatchTable(
            spark, self.path("rejected_messages"), schemas.REJECTED_DELIVERY_SCHEMA
        )
        self.summary = self.monthly_table(
            "dashboard_summary", SUMMARY_SCHEMA, F.col("created_day"), ["created_day"]
        )

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | str) -> ParquetTable:
        """Return an unpartitioned table in this warehouse."""
        return ParquetTable(self.spark, self.path(name), schema)

    def monthly_table(
        self, name: str, schema: StructType | str, day: Column, sort_by: Sequence[str]
    ) -> DatePartitionedTable:
        """Return a table partitioned by the month of `day`, for data too small for daily partitions."""
        return DatePartitionedTable(
            self.spark, self.path(name), schema, "month", F.trunc(day, "month"), sort_by
        )

    def fact_table(self, schema: StructType) -> DatePartitionedTable:
        """Return the fact table with `schema`, partitioned by creation day and sorted by dashboard filter columns."""
        sort_columns = [*schemas.CLUSTER_COLUMNS, schemas.KEY_COLUMN]
        day = day_of("created_at")
        return DatePartitionedTable(
            self.spark,
            self.path(FACT_TABLE),
            schema,
            "created_day",
            day,
            sort_columns,
            self._refresh_summary,
        )

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return self.path(f"stream_progress/{stream_name}")

    def set_up(self) -> None:
        """Create missing tables, rebuild the date dimension and publish the view. Loaded data is not modified."""
        self.fact.create()
        self.stream_staging.create()
        self.build_calendar()
        self.publish_dashboard()

    def build_calendar(self, days: DayRange = CALENDAR_DAYS) -> None:
        """Create or replace the date dimension."""
        calendar_df = build_date_dimension(self.spark, days)
        self.table(CALENDAR_TABLE, calendar_df.schema).overwrite(calendar_df)

    def calendar(self) -> DataFrame:
        """Return the stored date dimension."""
        return self.spark.read.parquet(self.path(CALENDAR_TABLE))

    def publish_dashboard(self) -> None:
        """Create or replace the dashboard view."""
        publish_dashboard_view(self.spark, self.view, self.fact.path)

    def dashboard(self) -> DataFrame:
        """Read the dashboard view."""
        with batched_listing(self.spark):
            return self.spark.table(self.view)

    def register_tables(self) -> None:
        """Register the current contents of the main tables as temporary views for `spark.sql`."""
        self.fact.read_with_partition().createOrReplaceTempView(FACT_TABLE)
        self.calendar().createOrReplaceTempView(CALENDAR_TABLE)
        self.daily_staging.read().createOrReplaceTempView("daily_staging")
        self.stream_staging.read().createOrReplaceTempView("stream_staging")
        self.rejected_messages.read().createOrReplaceTempView("rejected_messages")
        self.summary.read().createOrReplaceTempView("dashboard_summary")
        self.publish_dashboard()

    def publish_catalog(self, database: str) -> None:
        """Register the main tables and the dashboard view as persistent views in a Spark catalog database.

        Each view reads its table's path directly, so all sessions sharing the catalog see every completed merge and
        writers need not register new partitions. Republishing does not modify any data.
        """
        for table in (self.fact, self.daily_staging, self.stream_staging):
            table.create()
        if not StoragePath(self.spark, self.path(CALENDAR_TABLE)).exists():
            self.build_calendar()
        location = (
            StoragePath(self.spark, self.path("catalog")).uri().replace("'", "%27")
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
        )
        columns_by_table = {
            FACT_TABLE: [*schemas.FACT_SCHEMA.names, _PARTITION_DAY_EXPR],
            CALENDAR_TABLE: ["*"],
            "daily_staging": schemas.DAILY_STAGING_SCHEMA.names,
            "stream_staging": schemas.RAW_SCHEMA.names,
        }
        with batched_listing(self.spark):
            # Files written before a schema upgrade lack a column, and by default Spark infers the schema from one file.
            needs_schema_merge = not set(schemas.FACT_SCHEMA.names) <= set(
                self.spark.read.parquet(self.fact.path).columns
            )
            for name, columns in columns_by_table.items():
                options = f"WITH ('mergeSchema' = '{needs_schema_merge and name == FACT_TABLE}')"
                query = f"SELECT {', '.join(columns)} FROM {_parquet_table_ref(self.path(name))} {options}"
                self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
        publish_dashboard_view(
            self.spark, f"{database}.{DASHBOARD_VIEW}", self.fact.path
        )

    def build_summary(self) -> None:
        """Build the daily summary from the full fact table. Later merges incrementally refresh the affected days."""
        self.fact.create()
        self.summary.replace_all(daily_summary(self.fact.read()))

    def _refresh_summary(self, fact_df: DataFrame, days: Dates) -> None:
        if self.summary.exists():
            affected_days_df = create_local_df(
                self.spark, zip(days), "day string"
            ).select(day_of("day").alias("created_day"))
            self.summary.upsert(
                daily_summary(fact_df),
                ["created_day"],
                withdrawn=affected_days_df,
                key_fixes_date=True,
            )


def publish_dashboard_view(
    spark: SparkSession, name: str, fact_path: str, stored_by_day: bool = True
) -> None:
    """Create the dashboard view over a stored fact table. It is defined in SQL, so each query sees the latest merge.

    The last column is `created_day`. If the table is partitioned by day, filtering on it enables partition pruning.
    """
    view_type = "VIEW" if "." in name else "TEMPORARY VIEW"
    day_expr = (
        _PARTITION_DAY_EXPR
        if stored_by_day
        else "CAST(created_at AS DATE) AS created_day"
    )
    query = f"SELECT {', '.join(VIEW_COLUMNS)}, {day_expr} FROM {_parquet_table_ref(fact_path)} WHERE {VIEW_CONDITION}"
    with batched_listing(spark):
        spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")


def _parquet_table_ref(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"
