"""Parquet tables with a declared schema, written so that a job interrupted at any point can safely be rerun.

Each table assumes a single writer. A read that runs during a rewrite may see a mix of old and new partitions.
"""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from wardhouse.operators.joins import KeySet, anti_join
from wardhouse.operators.versions import drop_superseded
from wardhouse.schemas import extend_schema
from wardhouse.session import as_schema, create_empty_df, get_task_slots
from wardhouse.sources.files import (
    StoragePath,
    batched_listing,
    compute_rows_per_file,
    split_scan_by_file_size,
)
from wardhouse.sources.scratch import Scratch

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

LARGEST_FILE_ROWS = 2_000_000

# Each task sorts its rows before writing. This many rows take about 300 MB, so the sort does not spill to disk.
MOST_TASK_ROWS = 500_000

# Dates are passed as strings because Spark supports years before 1 and after 9999, and Python does not.
Dates = Collection[date | str | None]


@dataclass(frozen=True)
class UpsertResult:
    """Upsert metrics: the number of rows written, the number of existing rows replaced, and the dates rewritten."""

    affected: int = 0
    updated: int = 0
    dates: frozenset[str | None] = frozenset()

    @property
    def inserted(self) -> int:
        """Return the number of new keys."""
        return self.affected - self.updated


class ParquetTable:
    """A table backed by a directory of Parquet files. Reads return no rows until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = as_schema(schema)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._root().exists()

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""
        if not self.exists():
            self.append(create_empty_df(self.spark, self.schema))

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        return self._declared(self._load(self.schema))

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(rows).mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which must not be read from this table."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._declared(rows).write

    def _root(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def _load(
        self, schema: StructType, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the directories in `paths` without listing the others."""
        if paths is None:
            paths = [self.path] if self.exists() else []
        if not paths:
            return create_empty_df(self.spark, schema)
        with batched_listing(self.spark):
            return split_scan_by_file_size(
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )


class RewritableTable(ParquetTable, ABC):
    """A table that can be rewritten with rows derived from its own contents.

    An in-place overwrite would lose data if the job failed midway. New rows are therefore written to a staging
    directory next to the table, which keeps its `READY` marker until it has been fully published.
    """

    def create(self) -> None:
        """Recover any interrupted rewrite, then create the table if it does not exist."""
        self.recover()
        super().create()

    def recover(self) -> None:
        """Complete any rewrite that was interrupted during publishing."""
        staging_root = self._copies()
        for name in staging_root.names():
            if (staging_root / name / "READY").exists():
                self._finish(staging_root / name)

    @abstractmethod
    def _publish(self, rows: DataFrame, plan: dict) -> None:
        """Write the staged rows to the table. Must be idempotent."""

    def _measures(self) -> list[Column]:
        """Return the aggregates to compute over the new rows and pass to `_publish` in the plan."""
        return [F.count("*").alias("rows")]

    def _rewrite(self, rows: DataFrame, partitions: Sequence[str | None] = ()) -> None:
        with self._new_copy() as staging_dir:
            observation = Observation()
            rows.observe(observation, *self._measures()).write.parquet(
                str(staging_dir / "rows")
            )
            self._commit(
                staging_dir,
                {
                    "schema": rows.schema.jsonValue(),
                    "partitions": partitions,
                    "measures": observation.get,
                },
            )

    @contextmanager
    def _new_copy(self) -> Iterator[StoragePath]:
        """Yield a new staging directory. It is deleted on exit unless it is ready but not yet fully published."""
        staging = Scratch(self.spark, self._copies())
        try:
            yield staging.folder
        finally:
            if not (staging.folder / "READY").exists():
                staging.remove()

    def _commit(self, staging_dir: StoragePath, plan: dict) -> None:
        (staging_dir / "plan.json").write_text(json.dumps(plan))
        (staging_dir / "READY").write_text("")
        self._finish(staging_dir)

    def _finish(self, staging_dir: StoragePath) -> None:
        plan = json.loads((staging_dir / "plan.json").read_text())
        reader = self.spark.read.schema(StructType.fromJson(plan["schema"]))
        self._publish(
            reader.parquet(str(staging_dir / "rows"), recursiveFileLookup=True), plan
        )
        (staging_dir / "READY").rename(staging_dir / "PUBLISHED")

    def _copies(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}_rewrites")


class DatePartitionedTable(RewritableTable):
    """A table partitioned by a derived date and sorted within each partition.

    `partition` is the partition column name and `date_of` computes its value, which may be null. `on_replace` is
    called with the new rows and their dates on every rewrite, including during recovery, so that derived tables
    stay in sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str,
        date_of: Column,
        sort_by: Sequence[str],
        on_replace: Callable[[DataFrame, Dates], None] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition = partition
        self.date_of = date_of
        self.sort_by = sort_by
        self.on_replace = on_replace

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `dates` without listing the others."""
        return self._declared(self.read_with_partition(dates))

    def read_with_partition(self, dates: Dates | None = None) -> DataFrame:
        """Like `read`, but with the partition column appended."""
        schema = extend_schema(self.schema, **{self.partition: DateType()})
        if dates is None:
            return self._load(schema)
        return self._load(
            schema,
            self._root().partitions(
                self.partition, (day or NULL_PARTITION for day in dates)
            ),
        )

    def stored_columns(self) -> list[str]:
        """Return the columns of the files' merged schema, which may lag behind the declared schema."""
        with batched_listing(self.spark):
            return (
                self.spark.read.option("mergeSchema", "true")
                .parquet(self.path)
                .drop(self.partition)
                .columns
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows. Empty input writes a zero-row file that records the declared schema."""
        if not self._write(rows, "append"):
            self._write_no_rows([None], "append")

    def replace(self, rows: DataFrame, dates: Dates) -> None:
        """Overwrite the partitions present in `rows`, and truncate any partition in `dates` that receives no rows."""
        self._rewrite(self._declared(rows), [day and str(day) for day in dates])

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may be read from this table."""
        self.replace(rows, self._rows_per_date(self.read_with_partition()))

    overwrite = replace_all

    def dates_of(self, rows: DataFrame) -> Dates:
        """Return the partition dates that `rows` would be written to."""
        return self._rows_per_date(
            rows.select(self.date_of.alias(self.partition))
        ).keys()

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        withdrawn: DataFrame | None = None,
        *,
        key_fixes_date: bool = False,
    ) -> UpsertResult:
        """Upsert `rows` by `key`, rewriting only the affected partitions.

        An existing row is retained if it ranks higher than the incoming row on the `precedence` columns. Existing rows
        whose keys are in `withdrawn` are deleted even if nothing replaces them. Unless `key_fixes_date` is set, a key
        may move between partitions, so the lookup scans the key column of every file whose key range could contain it.
        """
        self.create()
        with Scratch(self.spark) as scratch, self._new_copy() as staging_dir:
            # Write output rows directly to the staging directory to avoid materializing them twice.
            staging = Scratch(self.spark, staging_dir / "rows")
            typed_df = rows.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema)
            )
            incoming_df = (scratch if precedence else staging).store(
                self._dated(typed_df)
            )

            def get_affected_keys() -> DataFrame:
                incoming_keys_df = incoming_df.select(*key)
                return (
                    incoming_keys_df
                    if withdrawn is None
                    else incoming_keys_df.union(withdrawn.select(*key))
                )

            existing_df = self.read_with_partition(
                self.dates_of(get_affected_keys()) if key_fixes_date else None
            )
            if precedence:
                matched_df = KeySet(incoming_df.select(*key)).members(existing_df)
                matched_df = self._on_dates(matched_df, self._rows_per_date(matched_df))
                incoming_df = staging.store(
                    drop_superseded(incoming_df, matched_df, key, precedence)
                )
            affected_keys = KeySet(get_affected_keys())
            result = self._count_moves(affected_keys.members(existing_df), incoming_df)
            affected_partitions_df = self._on_dates(existing_df, result.dates)
            if result.updated or not affected_partitions_df.isEmpty():
                staging.store(
                    _get_retained_rows(
                        scratch, affected_partitions_df, affected_keys, result.updated
                    )
                )
                self._commit(
                    staging_dir,
                    {
                        "schema": self.schema.jsonValue(),
                        "partitions": list(result.dates),
                    },
                )
            elif result.dates:
                # Only new partitions, as in a typical daily load: no existing rows are at risk, so publish directly.
                self._publish(incoming_df, {"partitions": []})
        return result

    def _count_moves(
        self, removed_df: DataFrame, incoming_df: DataFrame
    ) -> UpsertResult:
        day = F.col(self.partition).cast("string").alias("day")
        changes_df = removed_df.select(day, F.lit(False).alias("arrives")).union(
            incoming_df.select(day, F.lit(True))
        )
        num_written, num_removed, dates_csv = changes_df.agg(
            F.count_if("arrives"),
            F.count_if(~F.col("arrives")),
            _concat_distinct_dates("day"),
        ).first()
        return UpsertResult(
            num_written,
            num_removed,
            frozenset(
                day or None for day in dates_csv.split(",") if num_written + num_removed
            ),
        )

    def _measures(self) -> list[Column]:
        return [
            *super()._measures(),
            _concat_distinct_dates(self.date_of.cast("string")).alias("dates"),
        ]

    def _publish(self, rows: DataFrame, plan: dict) -> None:
        self._root().make_folder()
        planned_dates = set(plan["partitions"])
        written_dates = self._write(rows, "overwrite", plan.get("measures"))
        # Dynamic overwrite skips partitions that receive no rows, which would leave a moved key in both partitions.
        if empty_dates := planned_dates - written_dates:
            self._write_no_rows(empty_dates, "overwrite")
        if self.on_replace:
            self.on_replace(rows, planned_dates | written_dates)

    def _write(
        self, rows: DataFrame, mode: str, measures: dict | None = None
    ) -> set[str | None]:
        """Write rows and return their partition dates.

        Range partitioning spreads a large date across tasks while keeping their files' sort ranges disjoint.
        """
        measures = measures or rows.agg(*self._measures()).first()
        num_rows = measures["rows"]
        dates = {day or None for day in measures["dates"].split(",")}
        if not num_rows:
            return set()
        rows_per_file = compute_rows_per_file(num_rows, len(dates), LARGEST_FILE_ROWS)
        min_tasks = math.ceil(num_rows / min(MOST_TASK_ROWS, LARGEST_FILE_ROWS))
        num_tasks = max(
            min(get_task_slots(self.spark), len(dates) + num_rows // rows_per_file),
            min_tasks,
        )
        sort_columns = [self.partition, *self.sort_by]
        writer = (
            self._dated(rows)
            .repartitionByRange(num_tasks, *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": rows_per_file * 3 // 2,
        }
        writer.options(**options, **self._root().write_options()).parquet(
            self.path, mode, self.partition
        )
        return dates

    def _write_no_rows(self, dates: Dates, mode: str) -> None:
        """Write a zero-row file to each date partition. Each write is a tiny Spark job, so they run concurrently."""
        empty_df = create_empty_df(self.spark, self.schema)

        def write_partition(day: date | None) -> None:
            empty_df.write.mode(mode).parquet(
                f"{self.path}/{self.partition}={day or NULL_PARTITION}"
            )

        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_partition), day)
                for day in dates
            ]
        for future in futures:
            future.result()

    def _dated(self, rows: DataFrame) -> DataFrame:
        return self._declared(rows).withColumn(self.partition, self.date_of)

    def _on_dates(self, rows: DataFrame, dates: Dates) -> DataFrame:
        day = F.col(self.partition)
        in_dates = day.isin([str(value) for value in dates if value])
        return rows.filter(in_dates | day.isNull() if None in dates else in_dates)

    def _rows_per_date(self, rows: DataFrame) -> dict[str | None, int]:
        return dict(
            rows.groupBy(F.col(self.partition).cast("string")).count().collect()
        )


def _get_retained_rows(
    scratch: Scratch, existing_df: DataFrame, key_set: KeySet, num_removed: int
) -> DataFrame:
    """Return the rows whose keys are not in `key_set`.

    If the key set is large and most rows are removed, anti-join only the key columns, then look up the retained rows.
    """
    if key_set.is_small or 2 * num_removed <= existing_df.count():
        return key_set.others(existing_df)
    return KeySet(
        scratch.store(
            anti_join(existing_df.select(*key_set.keys.columns), key_set.join_side)
        )
    ).members(existing_df)


def _concat_distinct_dates(day: Column | str) -> Column:
    """Aggregate distinct date strings into a comma-separated string, encoding null as an empty string."""
    return F.array_join(F.collect_set(F.coalesce(day, F.lit(""))), ",")


class SnapshotTable(ParquetTable):
    """A small table that is overwritten during concurrent reads. Old rows remain until the new ones are written."""

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which must not be read from this table."""
        # Dynamic overwrite swaps the directory in at commit time, but is a no-op for empty input.
        overwrite_mode = "static" if rows.isEmpty() else "dynamic"
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            self._declared(rows)
            .withColumn("edition", F.lit("current"))
            .write.partitionBy("edition")
        )


class BatchTable(RewritableTable):
    """An append-only table partitioned by batch. A replay overwrites its own partition, so it adds no duplicates."""

    BATCH = "batch"
    UNBATCHED = "base"

    def append(self, rows: DataFrame) -> None:
        """Append rows to the unbatched partition. Empty input writes a zero-row file with the declared schema."""
        self._declared(rows).write.mode("append").parquet(
            f"{self.path}/{self.BATCH}={self.UNBATCHED}"
        )

    def exists(self) -> bool:
        """Return whether the table has any partition from which a reader could infer the schema."""
        return bool(self._root().partitions(self.BATCH))

    def add_batch(self, name: str, rows: DataFrame) -> None:
        """Write one batch, overwriting any previous attempt."""
        self._declared(rows).write.mode("overwrite").parquet(
            f"{self.path}/{self.BATCH}={name}"
        )

    def read_batch(self, name: str) -> DataFrame:
        """Return the rows of one batch."""
        return self._declared(
            self._load(self.schema, self._root().partitions(self.BATCH, [name]))
        )

    def read_other_batches(self, name: str) -> DataFrame:
        """Read all batches except `name`, so that a replay does not treat its previous attempt as existing data."""
        batches_df = self._load(
            extend_schema(self.schema, **{self.BATCH: StringType()})
        )
        return self._declared(batches_df.filter(F.col(self.BATCH) != name))

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may be read from this table."""
        self._rewrite(self._declared(rows))

    def _publish(self, rows: DataFrame, plan: dict) -> None:
        self.overwrite(rows)
        ParquetTable.create(self)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            self._declared(rows)
            .withColumn(self.BATCH, F.lit(self.UNBATCHED))
            .write.partitionBy(self.BATCH)
        )
