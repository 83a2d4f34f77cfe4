"""State that streaming monitors persist across micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.session import create_empty_df
from wardhouse.sources.tables import BatchTable, DatePartitionedTable, Dates
from wardhouse.streaming.listening import MicroBatchId

BATCHES_PER_FOLD = 50


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the first micro-batch that contains it, with its count in that batch as `copies`.

    Use update output mode. `dropDuplicates` would shuffle every duplicate to a single task, whereas partial
    aggregation sends only one copy per task. A row is new if all its occurrences share one batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    row_counts = grouped.agg(
        F.count("*").alias("copies"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )
    return row_counts.filter("_is_new").drop("_is_new")


class StateLog:
    """A log of state rows written by each micro-batch and read by later ones.

    `fold` compacts entries into a smaller equivalent set, for example by summing them. Compaction runs
    periodically so that the log does not grow with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = BatchTable(spark, path, schema)
        self.fold = fold
        self._folded_for: MicroBatchId | None = None
        self.table.recover()

    def note(self, batch: MicroBatchId, rows: DataFrame) -> DataFrame:
        """Write a batch's entries, overwriting any previous attempt, and return the stored rows."""
        self._fold_if_due(batch)
        self.table.add_batch(batch.name, rows)
        return self.table.read_batch(batch.name)

    def before(self, batch: MicroBatchId) -> DataFrame:
        """Return the entries from previous batches."""
        self._fold_if_due(batch)
        return self.table.read_other_batches(batch.name)

    def entries(self) -> DataFrame:
        """Return all entries."""
        return self.table.read()

    def _fold_if_due(self, batch: MicroBatchId) -> None:
        """Compact the log, if due, on a batch's first access. Compacting later would replace files already listed."""
        if (
            batch.number
            and batch.number % BATCHES_PER_FOLD == 0
            and batch != self._folded_for
        ):
            self._settle(self.fold(self.table.read_other_batches(batch.name)))
            self._folded_for = batch

    def _settle(self, compacted: DataFrame) -> None:
        self.table.replace_all(compacted)


class DatePartitionedStateLog(StateLog):
    """A log for state that grows with the input, where each micro-batch reads only a few keys or dates.

    `fold` must keep one entry per `key`, superseding any earlier one. Compacted entries move to a table partitioned by
    `day`, and only affected partitions are rewritten. All files are sorted by key, so key lookups can skip most data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        day: Column,
        key_fixes_day: bool = True,
    ) -> None:
        super().__init__(spark, path, schema, fold)
        self.key, self.key_fixes_day = key, key_fixes_day
        self.settled = DatePartitionedTable(
            spark, f"{path}_settled", schema, "day", day, key
        )
        self.settled.recover()

    def note(self, batch: MicroBatchId, rows: DataFrame) -> DataFrame:
        """Write a batch's entries, overwriting any previous attempt, and return the stored rows."""
        return super().note(batch, rows.sortWithinPartitions(*self.key))

    def before(self, batch: MicroBatchId, days: Dates | None = None) -> DataFrame:
        """Return the entries from previous batches. If `days` is given, prune compacted entries to those dates."""
        return super().before(batch).union(self.settled.read(days))

    def entries(self) -> DataFrame:
        """Return all entries."""
        return self.settled.read().union(super().entries())

    def _settle(self, compacted: DataFrame) -> None:
        self.settled.upsert(compacted, self.key, key_fixes_date=self.key_fixes_day)
        self.table.replace_all(create_empty_df(self.table.spark, self.table.schema))
