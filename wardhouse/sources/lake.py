"""The raw data lake: source records stored as gzipped JSON Lines, partitioned by `created_date=<day>`."""

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.days import DayRange
from wardhouse.operators.records import parse_records
from wardhouse.schemas import RAW_COLUMNS
from wardhouse.session import create_empty_df, create_local_df, get_task_slots
from wardhouse.sources.files import (
    StoragePath,
    batched_listing,
    compute_rows_per_file,
    split_scan_by_file_size,
    parallel_small_writes,
)

LARGEST_FILE_ROWS = 500_000

_PARTITION_COLUMN = "created_date"
_LINE_SCHEMA = f"value string, {_PARTITION_COLUMN} date"
_MANIFEST_SCHEMA = "target_date date, row_count bigint, page_requests bigint, outcome string, lake_location string"


class Lake:
    """A data lake under a single root directory.

    Files are read as text and parsed afterwards. With the JSON reader, the `created_date` partition column would
    shadow the record's own field, and a corrupt line would be indistinguishable from an empty record.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def location(self, day: Column) -> Column:
        """Return the partition path for a day."""
        return F.concat(F.lit(f"{self.root}/{_PARTITION_COLUMN}="), day.cast("string"))

    def publish(self, lines_df: DataFrame) -> dict[date, int]:
        """Write rows of `folder_day` and `line` to the lake and return the row count per day.

        Uses dynamic partition overwrite: each day in the input is fully replaced and other days are left unchanged.
        """
        row_counts = dict(lines_df.groupBy("folder_day").count().collect())
        rows_per_file = compute_rows_per_file(
            sum(row_counts.values()), len(row_counts), LARGEST_FILE_ROWS
        )
        num_tasks = max(
            get_task_slots(self.spark), sum(row_counts.values()) // LARGEST_FILE_ROWS
        )
        # Gzip is not splittable, so hash-distribute a large day across multiple files. Duplicate lines hash to the
        # same bucket; the rebalance hint and `maxRecordsPerFile` handle that skew.
        file_counts = [
            (day, math.ceil(row_count / rows_per_file))
            for day, row_count in row_counts.items()
        ]
        rebalanced_df = (
            lines_df.join(
                F.broadcast(
                    create_local_df(
                        self.spark, file_counts, "folder_day date, files bigint"
                    )
                ),
                "folder_day",
            )
            .select(
                "line",
                F.col("folder_day").alias(_PARTITION_COLUMN),
                F.pmod(F.hash("line"), "files").alias("file"),
            )
            .hint("rebalance", num_tasks, _PARTITION_COLUMN, "file")
        )
        writer = rebalanced_df.drop("file").write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=2 * rows_per_file
        )
        with parallel_small_writes(self.spark):
            writer.mode("overwrite").partitionBy(_PARTITION_COLUMN).text(
                self.root, compression="gzip", lineSep="\n"
            )
        return row_counts

    def lines(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return `folder_day` and `line` for the given days, or for all days by default."""
        partition_paths = StoragePath(self.spark, self.root).partitions(
            _PARTITION_COLUMN, days
        )
        if not partition_paths:
            return self._named(create_empty_df(self.spark, _LINE_SCHEMA))
        with batched_listing(self.spark):
            reader = self.spark.read.schema(_LINE_SCHEMA).option("basePath", self.root)
            return self._named(
                split_scan_by_file_size(reader.text(partition_paths, lineSep="\n"))
            )

    def records(
        self, days: Iterable[date] | None = None, fields: Sequence[str] = RAW_COLUMNS
    ) -> DataFrame:
        """Return `folder_day` and the given fields, as strings, for every parseable line."""
        return parse_lines(self.lines(days), fields).filter("readable").drop("readable")

    def watch(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return a stream of `folder_day` and `line` that ingests each file as it appears, regardless of its age."""
        StoragePath(self.spark, self.root).make_folder()
        # Republishing a day deletes its old files, so a restarted stream must ignore missing files.
        reader = self.spark.readStream.schema(_LINE_SCHEMA).options(
            maxFileAge="36500d", ignoreMissingFiles="true"
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        with batched_listing(self.spark):
            return self._named(reader.text(self.root, lineSep="\n"))

    def write_manifest(self, days: DayRange, manifest_df: DataFrame) -> None:
        """Write an extract's manifest under the lake root, overwriting any previous one for the same date range."""
        manifest_df.write.mode("overwrite").json(self._manifest_path(days))

    def manifest(self, days: DayRange) -> DataFrame:
        """Return the stored manifest of an extract."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).json(self._manifest_path(days))

    def _manifest_path(self, days: DayRange) -> str:
        return f"{self.root}/_manifests/{days.first}_{days.last}"

    @staticmethod
    def _named(raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            F.col(_PARTITION_COLUMN).alias("folder_day"), F.col("value").alias("line")
        )


def parse_lines(lines_df: DataFrame, fields: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Parse lake lines into `folder_day`, `readable` and the given fields as strings."""
    return parse_records(lines_df, F.col("line"), fields).drop("line")
