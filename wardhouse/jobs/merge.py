"""Merge logic shared by all ingestion sources: cast the rows, keep each request's latest version, and upsert."""

import logging
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import read_clock
from wardhouse.operators.joins import KeySet
from wardhouse.operators.records import (
    creation_day,
    extract_lineage,
    with_load_metadata,
    to_typed,
)
from wardhouse.operators.versions import (
    deduplicate_versions,
    max_per_group,
    get_latest_versions,
)
from wardhouse.schemas import (
    BATCH,
    DATASET_ID,
    KEY_COLUMN,
    EXTRACTED_AT_COLUMN,
    STREAMING_SOURCE,
    VERSION_ORDER,
)
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.tables import UpsertResult
from wardhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class MergeRule(Enum):
    """Policy for replacing an existing row. Each value lists the ordering columns on which the incoming row must not be lower.

    `ALWAYS` is last-write-wins regardless of age, so stale rows in stream staging overwrite newer batch rows.
    `UNLESS_OLDER` compares extraction timestamps. `LATEST_VERSION` also breaks ties, making merges order-independent.
    """

    ALWAYS = ()
    UNLESS_OLDER = (EXTRACTED_AT_COLUMN,)
    LATEST_VERSION = VERSION_ORDER


def upsert_fact(
    warehouse: Warehouse, updates_df: DataFrame, rule: MergeRule = MergeRule.ALWAYS
) -> UpsertResult:
    """Upsert fully processed fact rows, which must have unique keys. Updates overwrite every column, even with nulls."""
    result = warehouse.fact.upsert(updates_df, [KEY_COLUMN], rule.value)
    log.info(
        "merge affected %d rows (%d new) on %d days",
        result.affected,
        result.inserted,
        len(result.dates),
    )
    return result


def merge_raw(
    warehouse: Warehouse,
    raw_df: DataFrame,
    ingestion_source: str,
    *,
    rule: MergeRule = MergeRule.ALWAYS,
    clock: datetime | None = None,
    is_stored: bool = False,
) -> UpsertResult:
    """Merge raw rows into the fact table, creating it if needed, and tag the written rows with their ingestion source.

    Set `is_stored` if `raw_df` is cheap to rescan. This avoids shuffling requests that have only one version.
    """
    typed_df = to_typed(raw_df)
    latest_df = (
        deduplicate_versions(typed_df, get_latest_versions)
        if is_stored
        else get_latest_versions(typed_df)
    )
    return upsert_fact(
        warehouse,
        with_load_metadata(latest_df, ingestion_source, read_clock(clock)),
        rule,
    )


def merge_stream_staging(
    warehouse: Warehouse,
    *,
    rule: MergeRule = MergeRule.ALWAYS,
    clock: datetime | None = None,
) -> UpsertResult:
    """Merge the full history of stream staging into the fact table, leaving staging unchanged."""
    warehouse.stream_staging.create()
    return merge_raw(
        warehouse,
        warehouse.stream_staging.read(),
        STREAMING_SOURCE,
        rule=rule,
        clock=clock,
        is_stored=True,
    )


def refresh_open(
    warehouse: Warehouse,
    source_df: DataFrame,
    *,
    clock: datetime | None = None,
    dataset_id: str = DATASET_ID,
) -> UpsertResult:
    """Update the open requests in the fact table from a raw snapshot of the source.

    The daily load filters by creation day and misses later closures, so long-running requests would otherwise stay
    open indefinitely. Keys that are duplicated in the source are ambiguous and are skipped.
    """
    now = read_clock(clock)
    warehouse.fact.create()
    with Scratch(warehouse.spark) as scratch:
        open_keys = KeySet(
            scratch.store(
                warehouse.fact.read()
                .filter(F.col("closed_at").isNull())
                .select(KEY_COLUMN)
            )
        )
        matched_df = open_keys.members(
            source_df.withColumn(KEY_COLUMN, F.col(KEY_COLUMN).cast("string"))
        )
        typed_df = to_typed(
            matched_df.withColumns(extract_lineage(creation_day(), dataset_id, now))
        )
        latest_df = max_per_group(
            typed_df, [KEY_COLUMN], VERSION_ORDER, F.count("*").alias("listings")
        )
        return upsert_fact(
            warehouse, with_load_metadata(latest_df.filter("listings = 1"), BATCH, now)
        )
