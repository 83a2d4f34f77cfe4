"""Message queues. A delivery is a row of `message_id`, `published_at` and `body`; a redelivery duplicates the row."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_literal
from wardhouse.schemas import DELIVERY_SCHEMA
from wardhouse.sources.tables import ParquetTable

_OFFSET_BITS = 48


class MessageQueue(Protocol):
    """Queue interface shared by the producer and the consumers."""

    def publish(self, messages_df: DataFrame, published_at: datetime) -> None:
        """Publish one message for each `body`."""

    def subscribe(self) -> DataFrame:
        """Return the stream of deliveries, starting from the earliest retained message."""


class FolderQueue:
    """A queue backed by a directory of Parquet files. `files_per_batch` caps the files read per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> None:
        self.deliveries = ParquetTable(spark, path, DELIVERY_SCHEMA)
        self.files_per_batch = files_per_batch

    def publish(self, messages_df: DataFrame, published_at: datetime) -> None:
        """Publish one message for each `body`, with monotonically increasing IDs. Unsafe for concurrent publishers."""
        last_id = self.deliveries.read().agg(F.max("message_id")).first()[0] or 0
        envelope = {
            "message_id": F.monotonically_increasing_id() + last_id + 1,
            "published_at": timestamp_literal(published_at),
        }
        self.deliveries.append(messages_df.withColumns(envelope))

    def subscribe(self) -> DataFrame:
        """Return the stream of deliveries, reading all files regardless of age."""
        self.deliveries.create()
        reader = self.deliveries.spark.readStream.schema(DELIVERY_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.deliveries.path)


@dataclass(frozen=True)
class KafkaQueue:
    """A queue backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic: str

    def publish(self, messages_df: DataFrame, published_at: datetime) -> None:
        """Publish one message for each `body`. Kafka assigns its own timestamps, so `published_at` is ignored."""
        writer = messages_df.select(F.col("body").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topic
        ).save()

    def subscribe(self) -> DataFrame:
        """Return the stream of deliveries."""
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return kafka_to_deliveries(
            reader.options(subscribe=self.topic, startingOffsets="earliest").load()
        )


def kafka_to_deliveries(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to deliveries, deriving `message_id` from the partition and offset."""
    return kafka_df.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        F.col("timestamp").alias("published_at"),
        F.coalesce("value", F.lit(b"")).alias("body"),
    )
