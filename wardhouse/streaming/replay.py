"""Replay of a source with no live feed through the full streaming pipeline: queue, stream staging and fact table."""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import read_clock
from wardhouse.functions.json_text import to_json_object
from wardhouse.functions.times import timestamp_literal, ntz_to_micros
from wardhouse.operators.joins import flag_candidate_matches, find_duplicate_keys
from wardhouse.operators.records import typed_columns
from wardhouse.operators.running import preceding_count, with_running_aggregates
from wardhouse.schemas import ATTRIBUTE_COLUMNS, DATASET_ID, KEY_COLUMN
from wardhouse.sources.queue import MessageQueue
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.consumer import SessionReport, run_consumer_session
from wardhouse.streaming.messages import encode

log = logging.getLogger(__name__)

MESSAGE_INTERVAL = timedelta(seconds=1)

_SORT_COLUMNS = ("undated", "age", "keyless", KEY_COLUMN, "tie_break")


class ReplayReport(NamedTuple):
    """A replay's published message count and consumer session report."""

    published: int
    session: SessionReport


def publish_in_order(
    queue: MessageQueue,
    raw_df: DataFrame,
    start_time: datetime,
    dataset_id: str = DATASET_ID,
) -> int:
    """Publish each raw record with a unique simulated send time, without sleeping, and return the record count.

    Send times increase from `start_time` in one-second steps, from the newest record to the oldest. Ties are broken by
    key and then the remaining values, ascending with nulls last throughout; duplicates get consecutive timestamps.
    `raw_df` is read twice and must be deterministic.
    """
    with Scratch(raw_df.sparkSession) as scratch:
        # The row ID distinguishes identical records. Materializing it keeps it stable across retries.
        row_id = F.monotonically_increasing_id().alias("arrival")
        records = scratch.store(
            _with_sort_columns(raw_df).select("*", row_id, F.lit(0).alias("replay"))
        )
        numbered = with_running_aggregates(
            records, ["replay"], [*_SORT_COLUMNS, "arrival"], earlier=preceding_count()
        )
        offset_micros = F.col("earlier") * (
            MESSAGE_INTERVAL // timedelta(microseconds=1)
        )
        queue.publish(
            encode(
                numbered,
                F.timestamp_micros(
                    F.unix_micros(timestamp_literal(start_time)) + offset_micros
                ),
                dataset_id,
            ),
            start_time,
        )
        return records.count()


def _with_sort_columns(raw_df: DataFrame) -> DataFrame:
    """Return each `record` with its sort columns.

    Only records with duplicate keys can tie on time and key. The rest get a null `tie_break`, which avoids casting,
    storing and shuffling a second copy of their values alongside the JSON text.
    """
    typed_exprs = typed_columns(raw_df)
    keyed = raw_df.withColumn("_key", typed_exprs[KEY_COLUMN])
    attributes = [
        typed_exprs[name] for name in ATTRIBUTE_COLUMNS if name != "created_at"
    ]
    tie_break = F.struct(
        *(field for value in attributes for field in (value.isNull(), value))
    )
    records = flag_candidate_matches(
        keyed, find_duplicate_keys(keyed, "_key"), "_may_tie"
    ).select(
        to_json_object(raw_df.columns).alias("record"),
        typed_exprs["created_at"].alias("created_at"),
        F.col("_key").alias(KEY_COLUMN),
        F.when(F.col("_may_tie"), tie_break).alias("tie_break"),
    )
    sort_exprs = {
        "undated": F.isnull("created_at"),
        "age": -ntz_to_micros("created_at"),
        "keyless": F.isnull(KEY_COLUMN),
    }
    return records.withColumns(sort_exprs).select("record", *_SORT_COLUMNS)


def replay_source(
    warehouse: Warehouse,
    queue: MessageQueue,
    raw_df: DataFrame,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> ReplayReport:
    """Publish and stage all raw records, then run a single merge as of the last message's send time."""
    start_time = read_clock(clock)
    published_count = publish_in_order(queue, raw_df, start_time, dataset_id)
    end_time = start_time + max(published_count - 1, 0) * MESSAGE_INTERVAL
    session_report = run_consumer_session(
        warehouse, queue, clock=end_time, dataset_id=dataset_id
    )
    log.info(
        "replayed %d messages, which affected %d rows",
        published_count,
        session_report.merge.affected,
    )
    return ReplayReport(published_count, session_report)
