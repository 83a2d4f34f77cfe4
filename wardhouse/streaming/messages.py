"""Encoding source records as messages, and decoding deliveries into raw rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.days import read_clock
from wardhouse.functions.json_text import is_json_value, append_json_fields
from wardhouse.functions.times import format_timestamp
from wardhouse.operators.records import drop_null_keys, parse_records, to_typed
from wardhouse.schemas import (
    DATASET_ID,
    DELIVERY_SCHEMA,
    RAW_COLUMNS,
    RAW_PAYLOAD_COLUMNS,
)
from wardhouse.sources.queue import MessageQueue
from wardhouse.sources.requests import RequestSource

SENT_AT_FIELD = "streamed_at_utc"
REPLAY_COUNT = 100


def encode(
    records: DataFrame, sent_at: datetime | Column, dataset_id: str = DATASET_ID
) -> DataFrame:
    """Encode each `record` as a UTF-8 JSON message `body` containing its fields plus two envelope fields.

    `sent_at` is either a single timestamp for all messages or a column of per-message timestamps.
    """
    envelope = {
        "source_dataset_id": F.lit(dataset_id),
        SENT_AT_FIELD: format_timestamp(sent_at),
    }
    return records.select(
        append_json_fields(F.col("record"), envelope).cast("binary").alias("body")
    )


def publish_records(
    queue: MessageQueue,
    records: DataFrame,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> None:
    """Publish one message for each `record`."""
    now = read_clock(clock)
    queue.publish(encode(records, now, dataset_id), now)


def publish_latest_records(
    queue: MessageQueue,
    source: RequestSource,
    count: int = REPLAY_COUNT,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> None:
    """Publish the latest records from a source that has no live feed."""
    publish_records(
        queue, source.read_newest(count), clock=clock, dataset_id=dataset_id
    )


def decode(
    deliveries: DataFrame, clock: datetime | None = None, dataset_id: str = DATASET_ID
) -> DataFrame:
    """Add the raw columns and `streamed_at_utc` to each delivery, or a rejection `reason` if it is malformed.

    The partition date is the unvalidated date prefix of `created_date`. If a message has no send time, its extraction
    time falls back to `clock`, then to the micro-batch timestamp. Supports both streaming and batch DataFrames.
    """
    body_text = F.col("body").cast("string")
    rejection_reason = (
        F.when(F.col("readable"), None)
        .when(F.length("body") == 0, "empty")
        .when(~F.is_valid_utf8(body_text), "not_utf8")
        .when(is_json_value(body_text), "not_object")
        .otherwise("not_json")
    )
    batch_time = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    now = batch_time if clock is None else F.lit(read_clock(clock).isoformat())
    derived_columns = {
        "source_dataset_id": F.lit(dataset_id),
        "source_partition_date": F.substring(
            F.nullif("created_date", F.lit("")), 1, 10
        ),
        "etl_extracted_at_utc": F.coalesce(F.nullif(SENT_AT_FIELD, F.lit("")), now),
        "reason": rejection_reason,
    }
    parsed = parse_records(deliveries, body_text, [*RAW_PAYLOAD_COLUMNS, SENT_AT_FIELD])
    return parsed.withColumns(derived_columns).select(
        *DELIVERY_SCHEMA.names, "reason", *RAW_COLUMNS, SENT_AT_FIELD, "readable"
    )


def parse_typed_messages(
    deliveries: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Return the typed row, `message_id` and `published_at` for each parseable delivery with a non-null key."""
    return drop_null_keys(
        to_typed(decode(deliveries, clock), keep=["message_id", "published_at"])
    )
