"""Tests for table maintenance: schema upgrades, imports, reorganization, compaction and quarantine."""

import pytest

from tests.compare import assert_same_frames
from tests.rows import SECOND, make_fact_rows, make_raw_rows, make_request, values
from wardhouse.jobs import maintenance
from wardhouse.jobs.merge import merge_stream_staging
from wardhouse.operators.records import to_typed
from wardhouse.operators.versions import get_latest_versions
from wardhouse.schemas import LEGACY_FACT_SCHEMA
from wardhouse.sources.tables import BatchTable


def test_upgrade_adds_column_once_without_rewriting_files(spark, warehouse):
    warehouse.fact_table(LEGACY_FACT_SCHEMA).append(
        make_fact_rows(spark, make_request("a"))
    )
    original_files = set(warehouse.fact.read().inputFiles())
    assert maintenance.upgrade_fact(warehouse) == ["ingestion_source"]
    assert maintenance.upgrade_fact(warehouse) == []
    assert original_files <= set(warehouse.fact.read().inputFiles())
    assert values(warehouse.fact.read(), "unique_key", "ingestion_source") == [
        ("a", None)
    ]


def test_partial_import_can_be_retried(spark, warehouse):
    exported_df = make_fact_rows(spark, make_request("a"), make_request("b", None))
    for df in (exported_df.filter("unique_key = 'a'"), exported_df):
        maintenance.import_fact(warehouse, df)
    assert_same_frames(warehouse.fact.read(), exported_df)


def test_reorganize_compacts_small_files_and_preserves_rows(spark, warehouse):
    requests = [
        make_request("a"),
        make_request("b", borough="X"),
        make_request("c", None),
    ]
    for request in requests:
        warehouse.fact.append(make_fact_rows(spark, request))
    maintenance.reorganize_fact(warehouse)

    assert len(warehouse.fact.read().inputFiles()) <= 3
    assert_same_frames(warehouse.fact.read(), make_fact_rows(spark, *requests))
    partitions_df = maintenance.describe_fact_partitions(warehouse)
    assert values(partitions_df, "created_day", "row_count", "cluster_groups") == [
        (None, 1, 1),
        ("2025-01-15", 2, 2),
    ]


def test_compaction_preserves_raw_values_and_sums_delivery_counts(spark, warehouse):
    tied_versions = [
        make_request("a", stamp=SECOND, closed_date=text)
        for text in ("N/A", "later", None)
    ]
    staged_df = make_raw_rows(
        spark, make_request("a"), *tied_versions, make_request("b"), make_request(None)
    )
    warehouse.stream_staging.add_batch("one", staged_df)
    compacted_df = maintenance.compact_stream_staging(warehouse)
    assert values(compacted_df, "unique_key", "closed_date", "deliveries") == [
        ("a", "later", 4),
        ("b", None, 1),
    ]
    assert_same_frames(
        get_latest_versions(to_typed(warehouse.stream_staging.read())),
        get_latest_versions(to_typed(staged_df)),
    )

    warehouse.stream_staging.add_batch("two", make_raw_rows(spark, make_request("a")))
    assert values(
        maintenance.compact_stream_staging(warehouse), "unique_key", "deliveries"
    ) == [("a", 5), ("b", 1)]


def test_interrupted_compaction_preserves_all_keys(spark, warehouse, monkeypatch):
    warehouse.stream_staging.add_batch(
        "one",
        make_raw_rows(spark, make_request("a"), make_request("a"), make_request("b")),
    )

    def truncate_and_fail(table, df, _):
        table.overwrite(df.limit(0))
        raise OSError("made-up failure after the old files are gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(BatchTable, "_publish", truncate_and_fail)
        maintenance.compact_stream_staging(warehouse)
    assert merge_stream_staging(warehouse).affected == 2


def test_quarantine_splits_invalid_and_clean_rows_idempotently(spark, warehouse):
    raw_df = make_raw_rows(
        spark,
        make_request(None, None),
        make_request("a", ""),
        make_request("b", "soon"),
        make_request(""),
        make_request(""),
    )
    maintenance.quarantine(warehouse, raw_df)
    quarantine_table, clean_table = maintenance.quarantine(warehouse, raw_df)
    assert values(quarantine_table.read(), "unique_key", "reason") == [
        (None, "null_key"),
        ("a", "missing_created"),
        ("b", "unreadable_created"),
    ]
    assert_same_frames(
        quarantine_table.read().drop("reason").union(clean_table.read()), raw_df
    )
