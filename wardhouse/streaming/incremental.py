"""Incremental updates to the fact table from queue messages or lake files.

Each micro-batch is merged using the full version ordering, treating the stored row as another version. A late-arriving
older version therefore never overwrites a newer one, and the result is independent of batch boundaries and replays.
"""

import logging
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.jobs.merge import MergeRule, merge_raw
from wardhouse.schemas import (
    BATCH,
    DATASET_ID,
    KEY_COLUMN,
    RAW_COLUMNS,
    STREAMING_SOURCE,
)
from wardhouse.sources.files import StoragePath
from wardhouse.sources.lake import parse_lines
from wardhouse.sources.queue import MessageQueue
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.listening import (
    UNTIL_DRAINED,
    MicroBatchId,
    StreamOptions,
    run_stream,
)
from wardhouse.streaming.messages import decode

log = logging.getLogger(__name__)


def stream_queue_to_fact(
    warehouse: Warehouse,
    queue: MessageQueue,
    listening: StreamOptions = UNTIL_DRAINED,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> Counter[str]:
    """Merge messages into the fact table as they arrive, and return skipped message counts by reason."""
    decoded = decode(queue.subscribe(), clock, dataset_id)
    return _stream_to_fact(
        warehouse, decoded, STREAMING_SOURCE, "queue_merge", listening, clock
    )


def stream_lake_to_fact(
    warehouse: Warehouse,
    listening: StreamOptions = UNTIL_DRAINED,
    *,
    files_per_batch: int | None = None,
    clock: datetime | None = None,
) -> Counter[str]:
    """Merge each lake file into the fact table once, with no quality gate, and return skipped line counts by reason.

    Files deleted before their micro-batch runs, for example when a date is republished, are logged and skipped.
    """

    def log_missing_files(batch: MicroBatchId) -> None:
        source_log_dir = (
            StoragePath(warehouse.spark, warehouse.progress_path("lake_merge"))
            / "sources/0"
        )
        log_paths = [
            str(source_log_dir / name)
            for name in source_log_dir.names(
                f"{{{batch.number},{batch.number}.compact}}"
            )
        ]
        source_files = warehouse.spark.read.schema("path string, batchId bigint").json(
            log_paths
        )
        for file in source_files.filter(
            F.col("batchId") == batch.number
        ).toLocalIterator():
            if not StoragePath(warehouse.spark, unquote(file.path)).exists():
                log.warning(
                    "the lake file %s is gone, and its lines may not have been merged",
                    file.path,
                )

    lines = parse_lines(warehouse.lake.watch(files_per_batch))
    flagged_lines = lines.withColumn("reason", F.when(~F.col("readable"), "unreadable"))
    return _stream_to_fact(
        warehouse,
        flagged_lines,
        BATCH,
        "lake_merge",
        listening,
        clock,
        log_missing_files,
    )


def _stream_to_fact(
    warehouse: Warehouse,
    raw_df: DataFrame,
    feed: str,
    checkpoint_name: str,
    listening: StreamOptions,
    clock: datetime | None,
    after_merge: Callable[[MicroBatchId], None] = lambda _: None,
) -> Counter[str]:
    skipped_counts: Counter[str] = Counter()

    def merge_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        batch_df.persist()
        try:
            merge_raw(
                warehouse, batch_df, feed, rule=MergeRule.LATEST_VERSION, clock=clock
            )
            reason_counts = (
                batch_df.filter(F.col(KEY_COLUMN).isNull())
                .groupBy(F.coalesce("reason", F.lit("null_key")))
                .count()
            )
            skipped_counts.update(dict(reason_counts.collect()))
        finally:
            batch_df.unpersist()
        after_merge(batch)

    warehouse.fact.create()
    run_stream(
        raw_df.select(*RAW_COLUMNS, "reason"),
        merge_batch,
        warehouse.progress_path(checkpoint_name),
        listening,
    )
    log.info("skipped %d records: %s", skipped_counts.total(), dict(skipped_counts))
    return skipped_counts
