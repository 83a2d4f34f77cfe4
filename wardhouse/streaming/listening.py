"""Bounded execution of streaming queries, with graceful shutdown between micro-batches."""

import math
import threading
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardhouse.session import session_defaults, get_task_slots
from wardhouse.sources.files import batched_listing

_POLL_SECONDS = 0.1

# Without watermarks, state grows with the input, so store it on disk instead of the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger settings and stop conditions for a stream.

    Unless `live` is set, the stream stops after processing the data available at startup. A live stream polls for
    input every `interval` seconds and stops after `idle_limit` seconds without any. Both stop at `time_limit`,
    or when a micro-batch would exceed `batch_limit`, in which case that batch is left for the next run.
    """

    live: bool = False
    time_limit: float = math.inf
    idle_limit: float = math.inf
    interval: float = 1.0
    batch_limit: float = math.inf


UNTIL_DRAINED = StreamOptions()
TIMED_SESSION = StreamOptions(live=True, time_limit=150)


class MicroBatchId(NamedTuple):
    """A micro-batch identifier that is stable across replays."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """Return a batch name that is unique across streams."""
        return f"{self.stream_id}-{self.number}"


BatchHandler = Callable[[DataFrame, MicroBatchId], None]


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    options: StreamOptions = UNTIL_DRAINED,
    output_mode: str = "append",
) -> str:
    """Pass each micro-batch to `handler`, resuming from the checkpoint, and return the stop reason.

    The reason is `drained`, `idle`, `time_limit` or `batch_limit`. Failures are raised after the query has stopped.
    """
    spark = stream.sparkSession
    sink = _ForeachBatchSink(handler, options.batch_limit)
    trigger = (
        {"processingTime": f"{options.interval} seconds"}
        if options.live
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    # Spark cannot change the number of state partitions later, so base the default on the cluster size.
    defaults = {
        **_ROCKSDB_STATE_CONF,
        "spark.sql.shuffle.partitions": get_task_slots(spark),
    }
    with session_defaults(spark, defaults), batched_listing(spark):
        query = writer.foreachBatch(sink.write).start()
    sink.stream_id.set_result(query.id)
    try:
        return _await_stop_condition(query, sink, options)
    finally:
        sink.close()
        query.stop()


class _ForeachBatchSink:
    """Batch handler wrapper that lets another thread block new calls and wait for the in-flight call to finish."""

    def __init__(self, handler: BatchHandler, batch_limit: float) -> None:
        self.handle = handler
        self.batches_left = batch_limit
        self.stream_id: Future[str] = Future()
        self.busy = threading.Lock()
        self.closed = threading.Event()
        self.last_active = time.monotonic()

    def write(self, batch_df: DataFrame, batch_number: int) -> None:
        self.batches_left -= 1
        if self.batches_left < 0:
            self.closed.wait()
        with self.busy:
            if self.closed.is_set():
                # Returning normally would commit the batch and lose its messages.
                raise InterruptedError(
                    "the session is over; this batch is left for the next one"
                )
            self.handle(batch_df, MicroBatchId(self.stream_id.result(), batch_number))
            self.last_active = time.monotonic()

    def close(self) -> None:
        self.closed.set()
        with self.busy:
            pass


def _await_stop_condition(
    query: StreamingQuery, sink: _ForeachBatchSink, options: StreamOptions
) -> str:
    deadline = time.monotonic() + options.time_limit
    while not query.awaitTermination(_POLL_SECONDS):
        if time.monotonic() >= deadline:
            return "time_limit"
        if sink.batches_left < 0:
            return "batch_limit"
        if time.monotonic() - sink.last_active >= options.idle_limit and _is_idle(
            query
        ):
            return "idle"
    return "drained"


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the query has polled for input and found none on its latest poll."""
    has_polled = query.lastProgress is not None
    status = query.status
    return (
        has_polled and not status["isDataAvailable"] and not status["isTriggerActive"]
    )
