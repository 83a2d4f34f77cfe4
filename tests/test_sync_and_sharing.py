"""Tests for syncing the fact table with the source, source replay, catalog access and date-range queries."""

from datetime import timedelta

import pytest

from tests.rows import (
    EARLIER,
    NOW,
    make_fact_rows,
    make_raw_rows,
    make_request,
    make_source_rows,
    corrupt_partitions,
    values,
)
from wardhouse.days import DayRange
from wardhouse.jobs.maintenance import upgrade_fact
from wardhouse.jobs.merge import merge_raw
from wardhouse.jobs.sync import (
    EmptySourceError,
    removed_requests_table,
    sync_with_source,
)
from wardhouse.reports.resolution import period_resolution_stats
from wardhouse.reports.volume import published_row_counts
from wardhouse.schemas import LEGACY_FACT_SCHEMA, STREAMING_SOURCE
from wardhouse.sources.page_clients import store_pages
from wardhouse.sources.paged import PagedSource
from wardhouse.sources.queue import FolderQueue
from wardhouse.sources.tables import DatePartitionedTable
from wardhouse.streaming.replay import replay_source

YEAR = DayRange.of("2025-01-01", "2025-12-31")


def seconds_after_now(seconds):
    return NOW + timedelta(seconds=seconds)


def paged_source(warehouse, *requests):
    client = store_pages(
        make_source_rows(warehouse.spark, *requests), None, warehouse.path("pages")
    )
    return PagedSource(
        warehouse.spark, client, 2, clock=lambda page: NOW + timedelta(seconds=page)
    )


def test_sync_retry_repairs_fact_table_and_archives_removed_rows_once(
    spark, warehouse, monkeypatch
):
    existing_records = [
        make_request(key) for key in ("same", "changed", "gone", "unreadable")
    ]
    existing_records += [
        make_request("old", "2024-01-01"),
        make_request("undated", None),
        make_request("dated", None),
    ]
    warehouse.fact.append(make_fact_rows(spark, *existing_records))
    source_records = [
        make_request("changed", status="Closed"),
        *map(make_request, ["dated", "new", "same"]),
        make_request("unreadable", "?"),
    ]
    source = paged_source(warehouse, *source_records)

    def fail_upsert(*_, **__):
        raise OSError("made-up failure after rows were set aside")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(DatePartitionedTable, "upsert", fail_upsert)
        sync_with_source(warehouse, source, YEAR)
    assert sync_with_source(warehouse, source, YEAR) == (1, 2, 2)
    assert sync_with_source(warehouse, source, YEAR) == (0, 0, 0)

    assert values(warehouse.fact.read(), "unique_key", "etl_loaded_at") == [
        *((key, seconds_after_now(3)) for key in ("changed", "dated", "new")),
        *((key, EARLIER) for key in ("old", "same", "unreadable")),
    ]
    assert values(warehouse.fact.read(), "etl_extracted_at")[3:] == [
        seconds_after_now(1),
        seconds_after_now(1),
        seconds_after_now(2),
    ]
    removed = values(removed_requests_table(warehouse).read(), "unique_key", "reason")
    assert removed == [("gone", "withdrawn"), ("undated", "undated")]


def test_sync_with_empty_source_raises_without_deleting_rows(spark, warehouse):
    warehouse.fact.append(make_fact_rows(spark, make_request("a")))
    with pytest.raises(EmptySourceError):
        sync_with_source(warehouse, paged_source(warehouse), YEAR)
    assert values(warehouse.fact.read(), "unique_key") == ["a"]


def test_replay_assigns_timestamps_in_newest_first_order(spark, warehouse):
    records = [
        make_request("a", None),
        make_request("b"),
        make_request("b"),
        make_request(None),
        make_request("c", "2025-03-01"),
    ]
    queue = FolderQueue(spark, warehouse.path("queue"))
    published_count, report = replay_source(
        warehouse, queue, make_source_rows(spark, *records), clock=NOW
    )
    assert (published_count, report.merge.affected) == (5, 3)
    assert values(
        warehouse.fact.read(), "unique_key", "etl_extracted_at", "etl_loaded_at"
    ) == [
        ("a", seconds_after_now(4), seconds_after_now(4)),
        ("b", seconds_after_now(2), seconds_after_now(4)),
        ("c", seconds_after_now(0), seconds_after_now(4)),
    ]


def test_other_session_sees_upgraded_fact_table_changes_via_catalog(spark, warehouse):
    warehouse.fact_table(LEGACY_FACT_SCHEMA).append(
        make_fact_rows(spark, make_request("old", "2019-01-01"), make_request("moves"))
    )
    upgrade_fact(warehouse)
    warehouse.publish_catalog("shared")
    reader = spark.newSession()

    def get_row_counts():
        counts_df = published_row_counts(reader, "shared")
        return values(counts_df, *counts_df.columns)

    assert get_row_counts() == [(None, 2, 1, 2, 0)]
    merge_raw(
        warehouse,
        make_raw_rows(
            spark, make_request("moves", "2025-02-01", closed_date="2025-02-02")
        ),
        STREAMING_SOURCE,
    )
    assert get_row_counts() == [(None, 1, 0, 1, 0), ("streaming", 1, 1, 1, 1)]
    warehouse.publish_catalog("shared")
    assert reader.table("shared.fact_service_requests").count() == 2
    assert (
        reader.table("shared.daily_staging").isEmpty()
        and reader.table("shared.stream_staging").isEmpty()
    )


def test_period_stats_prune_partitions_and_reflect_later_merges(
    spark, warehouse, capsys
):
    warehouse.set_up()
    requests = [
        make_request("a", closed_date="2025-01-15T12:30:00"),
        make_request("b"),
        make_request("c", "2025-01-16"),
    ]
    merge_raw(warehouse, make_raw_rows(spark, *requests), STREAMING_SOURCE)
    with corrupt_partitions([warehouse.fact.path], "2025-01-16"):
        stats_df = period_resolution_stats(
            spark, warehouse.view, "2025-01-15", "2025-01-15"
        )
        assert values(stats_df, "requests", "resolved", "mean_hours") == [(2, 1, 2.0)]
    stats_df.explain("formatted")
    (filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 2025-01-15" in filters and "<= 2025-01-15" in filters
