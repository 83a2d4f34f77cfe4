"""Metric tables updated incrementally from the message stream. Each monitor returns its table when it stops."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.parsing import parse_timestamp
from wardhouse.functions.times import day_of, resolution_hours, utc_date, utc_hour
from wardhouse.operators.dashboard import (
    HOURS_COLUMN,
    mean_hours,
    rollup_measures,
    volume_measures,
)
from wardhouse.operators.joins import KeySet, broadcast_if_small, semi_join
from wardhouse.operators.versions import max_per_group, get_latest_versions
from wardhouse.schemas import KEY_COLUMN
from wardhouse.sources.queue import MessageQueue
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.tables import SnapshotTable
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.listening import (
    UNTIL_DRAINED,
    MicroBatchId,
    StreamOptions,
    run_stream,
)
from wardhouse.streaming.messages import SENT_AT_FIELD, decode, parse_typed_messages
from wardhouse.streaming.state import (
    DatePartitionedStateLog,
    StateLog,
    deduplicate_stream,
)

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"

_AGENCY_COUNTS_SCHEMA = "agency string, status string, requests bigint, resolved bigint"
_COUNTED_VERSION_SCHEMA = f"{KEY_COLUMN} string, number bigint, agency string, status string, created_day date, {HOURS_COLUMN} bigint"


def monitor_feed_health(
    warehouse: Warehouse, queue: MessageQueue, listening: StreamOptions = UNTIL_DRAINED
) -> DataFrame:
    """Count deliveries and distinct, rejected and null-key messages by UTC publish hour, with the maximum delay."""
    count_columns = ["deliveries", "messages", "rejected", "keyless"]
    schema = f"hour_start timestamp, {', '.join(f'{name} bigint' for name in count_columns)}, max_delay_micros bigint"
    table = SnapshotTable(warehouse.spark, warehouse.path("feed_health"), schema)
    checkpoint_path = warehouse.progress_path("feed_health")

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        max_delay = F.max("max_delay_micros").alias("max_delay_micros")
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in count_columns), max_delay
        )

    state_log = StateLog(
        warehouse.spark, f"{checkpoint_path}/hours", schema, aggregate_by_hour
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        batch_metrics = batch_df.groupBy("hour_start").agg(
            F.sum(F.when(F.col("message_id").isNull(), F.col("copies"))).alias(
                "deliveries"
            ),
            F.count("message_id").alias("messages"),
            F.count_if(~F.col("readable")).alias("rejected"),
            F.count_if(F.col("readable") & F.col("no_key")).alias("keyless"),
            F.max("delay").alias("max_delay_micros"),
        )
        state_log.note(batch, batch_metrics)
        table.overwrite(aggregate_by_hour(state_log.entries()))

    deliveries = queue.subscribe()
    hour = utc_hour("published_at").alias("hour_start")
    delay = (
        F.unix_micros("published_at")
        - F.unix_micros(parse_timestamp(F.col(SENT_AT_FIELD)))
    ).alias("delay")
    messages = decode(deliveries).select(
        hour,
        "message_id",
        "readable",
        F.col(KEY_COLUMN).isNull().alias("no_key"),
        delay,
    )
    # Each delivery yields a message row, deduplicated across batches, and a marker row, counted in every batch.
    delivery_markers = deliveries.select(
        hour, F.current_timestamp().alias("batch_time")
    )
    stream = messages.unionByName(delivery_markers, allowMissingColumns=True)
    run_stream(
        deduplicate_stream(stream), process_batch, checkpoint_path, listening, "update"
    )
    return table.read()


def sliding_complaint_counts(
    warehouse: Warehouse, queue: MessageQueue, listening: StreamOptions = UNTIL_DRAINED
) -> DataFrame:
    """Count distinct requests by borough and complaint type in 24-hour wall-clock windows sliding every six hours."""
    group_keys = ["period_start", "borough", "complaint_type"]
    schema = "period_start timestamp_ntz, borough string, complaint_type string, requests bigint"
    table = warehouse.monthly_table(
        "sliding_complaint_counts", schema, day_of("period_start"), group_keys
    )
    checkpoint_path = warehouse.progress_path("sliding_complaint_counts")

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(F.sum("requests").alias("requests"))

    def get_latest_counts(counts: DataFrame) -> DataFrame:
        return max_per_group(counts, group_keys, ["number", "requests"])

    state_schema = f"{schema}, number bigint"
    state_log = DatePartitionedStateLog(
        warehouse.spark,
        f"{checkpoint_path}/counts",
        state_schema,
        get_latest_counts,
        group_keys,
        day_of("period_start"),
    )

    def process_batch(new_requests: DataFrame, batch: MicroBatchId) -> None:
        with Scratch(warehouse.spark) as scratch:
            deltas = scratch.store(
                sum_counts(new_requests.withColumn("requests", F.lit(1)))
            )
            previous_counts = get_latest_counts(
                semi_join(
                    state_log.before(batch, state_log.settled.dates_of(deltas)),
                    deltas.select(*group_keys),
                )
            )
            updated_counts = sum_counts(
                deltas.unionByName(previous_counts.drop("number"))
            )
            updated_counts = state_log.note(
                batch,
                updated_counts.withColumn("number", F.lit(batch.number).cast("long")),
            )
        table.upsert(updated_counts, group_keys, key_fixes_date=True)

    window = F.window("created_at", WINDOW_DURATION, SLIDE_DURATION)
    windowed_requests = (
        parse_typed_messages(queue.subscribe())
        .withColumn("period_start", window["start"])
        .select(*group_keys, KEY_COLUMN)
    )
    run_stream(
        deduplicate_stream(windowed_requests),
        process_batch,
        checkpoint_path,
        listening,
        "update",
    )
    return table.read()


def monitor_agency_metrics(
    warehouse: Warehouse,
    queue: MessageQueue,
    listening: StreamOptions = UNTIL_DRAINED,
    *,
    clock: datetime | None = None,
) -> DataFrame:
    """Track request volume and resolution time by agency and status, using the latest version of each request.

    The streaming state holds the latest version of each request. Each batch adds its updated versions and retracts
    the previous contributions of those requests, so the metrics never need a full recompute.
    """
    spark = warehouse.spark
    checkpoint_path = warehouse.progress_path("agency_board")
    group_keys = ["agency", "status"]
    table = warehouse.table(
        "agency_board", f"{_AGENCY_COUNTS_SCHEMA}, mean_hours double"
    )

    def get_last_counted_versions(versions: DataFrame) -> DataFrame:
        return max_per_group(
            versions, [KEY_COLUMN], ["number", *group_keys, "created_day", HOURS_COLUMN]
        )

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return (
            deltas.groupBy(*group_keys).agg(*rollup_measures()).filter("requests > 0")
        )

    def compute_deltas(versions: DataFrame, sign: int) -> DataFrame:
        metrics = (
            versions.filter("created_day IS NOT NULL")
            .groupBy(*group_keys)
            .agg(*volume_measures())
        )
        return metrics.withColumns(
            {
                name: F.col(name) * sign
                for name in metrics.columns
                if name not in group_keys
            }
        )

    version_log = DatePartitionedStateLog(
        spark,
        f"{checkpoint_path}/counted",
        _COUNTED_VERSION_SCHEMA,
        get_last_counted_versions,
        [KEY_COLUMN],
        F.col("created_day"),
        key_fixes_day=False,
    )
    change_log = StateLog(
        spark,
        f"{checkpoint_path}/changes",
        f"{_AGENCY_COUNTS_SCHEMA}, total_hours bigint",
        sum_deltas,
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        current = version_log.note(
            batch, batch_df.withColumn("number", F.lit(batch.number).cast("long"))
        )
        superseded = get_last_counted_versions(
            KeySet(current.select(KEY_COLUMN)).members(version_log.before(batch))
        )
        change_log.note(
            batch,
            compute_deltas(current, 1).unionByName(compute_deltas(superseded, -1)),
        )
        table.overwrite(sum_deltas(change_log.entries()).select("*", mean_hours()))

    versions = get_latest_versions(
        parse_typed_messages(queue.subscribe(), clock),
        needed=["created_at", "closed_at", *group_keys],
    )
    stream = versions.select(
        KEY_COLUMN,
        *group_keys,
        day_of("created_at").alias("created_day"),
        resolution_hours().alias(HOURS_COLUMN),
    )
    run_stream(stream, process_batch, checkpoint_path, listening, "update")
    return table.read()


def monitor_closures(
    warehouse: Warehouse,
    queue: MessageQueue,
    listening: StreamOptions = UNTIL_DRAINED,
    *,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Maintain one closure notice per request that is open in the fact table but closed in a message.

    The notice references the earliest such message by publish time, and is replaced if an earlier one arrives late.
    Each batch reads the current fact table unless `fact` provides a fixed snapshot.
    """
    schema = (
        f"{KEY_COLUMN} string, message_id bigint, published_at timestamp, agency string, closed_at timestamp_ntz,"
        f" {HOURS_COLUMN} bigint, missed_due boolean"
    )
    table = warehouse.monthly_table(
        "closure_notices", schema, utc_date("published_at"), [KEY_COLUMN]
    )

    def upsert_notices(closures: DataFrame, _: MicroBatchId) -> None:
        requests = warehouse.fact.read() if fact is None else fact
        open_requests = requests.filter(F.col("closed_at").isNull()).select(
            KEY_COLUMN, "agency", "created_at", "due_at"
        )
        with Scratch(warehouse.spark) as scratch:
            closures = scratch.store(closures)
            closed_requests = (
                KeySet(closures.select(KEY_COLUMN))
                .members(open_requests)
                .join(broadcast_if_small(closures), KEY_COLUMN)
            )
            resolution_columns = {
                HOURS_COLUMN: resolution_hours(),
                "missed_due": F.col("closed_at") > F.col("due_at"),
            }
            table.upsert(closed_requests.withColumns(resolution_columns), [KEY_COLUMN])

    first_closures = (
        parse_typed_messages(queue.subscribe())
        .filter(F.col("closed_at").isNotNull())
        .groupBy(KEY_COLUMN)
        .agg(F.min(F.struct("published_at", "message_id", "closed_at")).alias("first"))
        .select(KEY_COLUMN, "first.*")
    )
    run_stream(
        first_closures,
        upsert_notices,
        warehouse.progress_path("closure_notices"),
        listening,
        "update",
    )
    return table.read()
