"""Queue consumer that stages messages for one session, then merges all of stream staging into the fact table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.jobs.merge import MergeRule, merge_stream_staging
from wardhouse.schemas import DATASET_ID
from wardhouse.sources.queue import MessageQueue
from wardhouse.sources.tables import UpsertResult
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.listening import (
    UNTIL_DRAINED,
    MicroBatchId,
    StreamOptions,
    run_stream,
)
from wardhouse.streaming.messages import decode

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SessionReport:
    """A consumer session's stop reason, merge result and streaming query exception, if any."""

    ended_by: str
    merge: UpsertResult
    failure: StreamingQueryException | None = None

    def raise_if_failed(self) -> None:
        """Re-raise the streaming query exception, if any."""
        if self.failure:
            raise self.failure


def stage_messages(
    warehouse: Warehouse,
    queue: MessageQueue,
    listening: StreamOptions = UNTIL_DRAINED,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> str:
    """Append each parseable delivery to stream staging exactly once, and return the stream's stop reason.

    Redeliveries and rows with null keys are also staged; the merge handles them. Malformed messages do not stop the
    stream. They are deduplicated and written to the rejected messages table with their original bytes.
    """
    staging_table = warehouse.stream_staging
    rejected_table = warehouse.rejected_messages
    staging_table.create()

    def stage_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        batch_df.persist()
        try:
            staging_table.add_batch(batch.name, batch_df.filter("readable"))
            malformed = batch_df.filter("NOT readable").select(
                *rejected_table.schema.names
            )
            min_id, max_id = malformed.agg(
                F.min("message_id"), F.max("message_id")
            ).first()
            if min_id is not None:
                already_rejected = rejected_table.read_other_batches(batch.name).filter(
                    F.col("message_id").between(min_id, max_id)
                )
                rejected_table.add_batch(
                    batch.name,
                    malformed.distinct().join(
                        already_rejected, "message_id", "left_anti"
                    ),
                )
        finally:
            batch_df.unpersist()

    decoded = decode(queue.subscribe(), clock, dataset_id)
    stream = decoded.withColumn("body", F.when(~F.col("readable"), F.col("body")))
    return run_stream(
        stream, stage_batch, warehouse.progress_path("landing"), listening
    )


def run_consumer_session(
    warehouse: Warehouse,
    queue: MessageQueue,
    listening: StreamOptions = UNTIL_DRAINED,
    *,
    rule: MergeRule = MergeRule.ALWAYS,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> SessionReport:
    """Stage messages, then run a single merge. Staged rows are merged even if the streaming query fails."""
    failure = None
    try:
        stop_reason = stage_messages(
            warehouse, queue, listening, clock=clock, dataset_id=dataset_id
        )
    except StreamingQueryException as error:
        log.error("the listener failed; merging what has landed: %s", error)
        stop_reason, failure = "failure", error
    return SessionReport(
        stop_reason, merge_stream_staging(warehouse, rule=rule, clock=clock), failure
    )
