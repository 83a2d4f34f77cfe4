"""Reconcile the fact table against a full read of the source.

The daily load filters by creation day, so it misses late-arriving, updated and withdrawn requests. These rows, and
streamed rows with no creation time, fail the warehouse quality gate on every load until they are corrected.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardhouse.days import DayRange
from wardhouse.functions.times import day_of
from wardhouse.jobs.batch_load import LoadFailedError
from wardhouse.operators.joins import KeySet, hint_shuffle_join, anti_join
from wardhouse.operators.records import (
    creation_day,
    drop_null_keys,
    extract_lineage,
    parse_records,
    with_load_metadata,
    to_typed,
)
from wardhouse.operators.versions import get_latest_versions
from wardhouse.schemas import (
    ATTRIBUTE_COLUMNS,
    BATCH,
    DATASET_ID,
    FACT_SCHEMA,
    KEY_COLUMN,
    RAW_PAYLOAD_COLUMNS,
    extend_schema,
)
from wardhouse.session import ensure_min_partitions
from wardhouse.sources.paged import PagedSource
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.tables import ParquetTable
from wardhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class EmptySourceError(LoadFailedError):
    """Raised when the source returns no records, which is far more likely a failure than every request being withdrawn."""


class SyncReport(NamedTuple):
    """Counts of fact rows inserted, updated and removed by a sync."""

    inserted: int
    updated: int
    removed: int


def removed_requests_table(warehouse: Warehouse) -> ParquetTable:
    """Return the archive table of rows removed by a sync, each with a `reason` of `undated` or `withdrawn`."""
    return warehouse.table(
        "removed_requests", extend_schema(FACT_SCHEMA, reason=StringType())
    )


def sync_with_source(
    warehouse: Warehouse,
    source: PagedSource,
    source_range: DayRange,
    *,
    dataset_id: str = DATASET_ID
) -> SyncReport:
    """Upsert new and changed source requests into the fact table, and delete undated and withdrawn ones.

    A request is withdrawn if it was created within `source_range` and its key is missing from the source. Unchanged
    rows keep their lineage. The fact table is modified only after the source has been read in full, and rows are
    archived before deletion, so a failed or interrupted run is safe to retry.
    """
    fetched_df = source.read_all()
    last_fetch_micros = fetched_df.agg(
        F.max_by(F.unix_micros("fetched_at"), "page")
    ).first()[0]
    if last_fetch_micros is None:
        raise EmptySourceError(
            "the source has no records, so the fact is left as it is"
        )
    raw_df = parse_records(
        ensure_min_partitions(fetched_df), F.col("record"), RAW_PAYLOAD_COLUMNS
    )
    raw_df = raw_df.withColumns(
        extract_lineage(creation_day(), dataset_id, F.col("fetched_at"))
    )
    warehouse.fact.create()
    fact_df = warehouse.fact.read()
    archive_table = removed_requests_table(warehouse)

    with Scratch(warehouse.spark) as scratch:
        typed_df = scratch.store(to_typed(raw_df))
        dated_df = typed_df.filter(F.col("created_at").isNotNull())
        changed_df = _find_changed_rows(scratch, dated_df, fact_df)
        undated_df = _find_unmatched_rows(
            scratch, fact_df.filter(F.col("created_at").isNull()), dated_df, "undated"
        )
        withdrawn_df = _find_unmatched_rows(
            scratch,
            fact_df.filter(source_range.holds(day_of("created_at"))),
            typed_df,
            "withdrawn",
        )
        deletes_df = scratch.store(undated_df.union(withdrawn_df))
        archive_table.append(deletes_df.subtract(archive_table.read()))
        updates_df = with_load_metadata(
            changed_df, BATCH, F.timestamp_micros(F.lit(last_fetch_micros))
        )
        result = warehouse.fact.upsert(updates_df, [KEY_COLUMN], withdrawn=deletes_df)
        removed_count = deletes_df.count()

    report = SyncReport(
        result.inserted + removed_count, result.updated - removed_count, removed_count
    )
    log.info("sync inserted %d rows, updated %d and removed %d", *report)
    return report


def _find_changed_rows(
    scratch: Scratch, source_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return the latest source versions that are missing from the fact table or differ from it.

    For most requests every version matches the fact table, so only the key and row hash are shuffled. The rest are
    compared column by column.
    """
    source_hashes_df, fact_hashes_df = (
        drop_null_keys(df).select(KEY_COLUMN, _row_hash().alias("digest"))
        for df in (source_df, fact_df)
    )
    mismatched_df = source_hashes_df.distinct().join(
        hint_shuffle_join(fact_hashes_df), [KEY_COLUMN, "digest"], "left_anti"
    )
    candidate_keys = KeySet(scratch.store(mismatched_df.select(KEY_COLUMN).distinct()))
    existing_df = candidate_keys.members(fact_df.select(KEY_COLUMN, *ATTRIBUTE_COLUMNS))
    return anti_join(
        get_latest_versions(candidate_keys.members(source_df)),
        hint_shuffle_join(existing_df),
    )


def _row_hash() -> Column:
    """Return a 128-bit hash of a row's attributes. Null indicators are included because `xxhash64` skips nulls."""
    hash_inputs = [*ATTRIBUTE_COLUMNS, *map(F.isnull, ATTRIBUTE_COLUMNS)]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def _find_unmatched_rows(
    scratch: Scratch, df: DataFrame, source_df: DataFrame, reason: str
) -> DataFrame:
    """Return rows whose keys are not in `source_df`, tagged with `reason`. Keys are anti-joined before full rows are read."""
    missing_keys_df = scratch.store(
        anti_join(
            df.select(KEY_COLUMN),
            hint_shuffle_join(source_df.select(KEY_COLUMN).distinct()),
        )
    )
    return KeySet(missing_keys_df).members(df).withColumn("reason", F.lit(reason))
