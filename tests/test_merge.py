"""Tests for selecting the latest record versions and upserting them into the fact table."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_frames
from tests.rows import (
    FIRST,
    NOW,
    SECOND,
    THIRD,
    make_fact_rows,
    make_raw_rows,
    make_request,
    values,
)
from wardhouse.jobs.merge import MergeRule, merge_raw, refresh_open
from wardhouse.operators import joins
from wardhouse.operators.dashboard import daily_summary
from wardhouse.operators.records import with_load_metadata, to_typed
from wardhouse.operators.versions import get_latest_versions
from wardhouse.schemas import CLUSTER_COLUMNS, FACT_SCHEMA, STREAMING_SOURCE
from wardhouse.session import create_empty_df
from wardhouse.sources import tables

JAN_15 = date(2025, 1, 15)
JAN_16 = date(2025, 1, 16)


def merge(warehouse, *requests, rule=MergeRule.ALWAYS):
    return merge_raw(
        warehouse,
        make_raw_rows(warehouse.spark, *requests),
        STREAMING_SOURCE,
        rule=rule,
        clock=NOW,
    )


def stored_days(warehouse):
    return values(warehouse.fact.read_with_partition(), "unique_key", "created_day")


def partition_files(warehouse, day):
    return sorted(Path(warehouse.fact.path).glob(f"created_day={day}/*.parquet"))


def test_selects_latest_version_regardless_of_row_order(spark):
    versions = [
        make_request("stamped", stamp=None, status="lost"),
        make_request("stamped", status="kept"),
        make_request("unstamped", stamp="just now", status="kept"),
        make_request("zoned", stamp="2025-02-01T10:00:00+07:00", status="lost"),
        make_request("zoned", stamp="2025-02-01T04:00:00Z", status="kept"),
        make_request("tied", agency="B", status="kept"),
        make_request("tied", agency="A", status="lost"),
        make_request("tied", status="lost"),
        make_request("", status="kept"),
        make_request(None, status="lost"),
    ]
    expected = [(key, "kept") for key in ("", "stamped", "tied", "unstamped", "zoned")]
    for ordered_versions in (versions, versions[::-1]):
        typed_df = to_typed(make_raw_rows(spark, *ordered_versions))
        assert values(get_latest_versions(typed_df), "unique_key", "status") == expected
        assert (
            values(
                get_latest_versions(typed_df, needed=["status"]), "unique_key", "status"
            )
            == expected
        )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_merge_replaces_entire_rows_and_is_idempotent(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    existing_df = make_fact_rows(
        spark,
        make_request("a", stamp=THIRD, closed_date="2025-01-20"),
        make_request("b"),
    )
    incoming = [
        make_request("a"),
        make_request("c", None),
        make_request("old", "0001-01-01", "0001-01-01"),
    ]
    upserted_df = with_load_metadata(
        to_typed(make_raw_rows(spark, *incoming)), STREAMING_SOURCE, NOW
    )
    expected_df = existing_df.filter("unique_key = 'b'").unionByName(upserted_df)
    warehouse.fact.append(existing_df)

    result = merge(warehouse, *incoming)
    assert (result.affected, result.inserted, result.updated) == (3, 2, 1)
    assert values(warehouse.fact.read(), "closed_at") == [None] * 4
    assert_same_frames(warehouse.fact.read(), expected_df)
    assert merge(warehouse, *incoming).updated == 3
    assert_same_frames(warehouse.fact.read(), expected_df)


def test_merge_removes_key_from_old_partition_when_date_changes(spark, warehouse):
    warehouse.fact.append(
        make_fact_rows(
            spark,
            make_request("a"),
            make_request("b", None),
            make_request("c", "2025-01-20"),
        )
    )
    unaffected_files = partition_files(warehouse, "2025-01-20")

    result = merge(
        warehouse, make_request("a", "2025-01-16"), make_request("b", "2025-01-16")
    )
    assert result.dates == {None, "2025-01-15", "2025-01-16"}
    assert stored_days(warehouse) == [
        ("a", "2025-01-16"),
        ("b", "2025-01-16"),
        ("c", "2025-01-20"),
    ]
    merge(warehouse, make_request("a", "soon"))
    assert stored_days(warehouse) == [
        ("a", None),
        ("b", "2025-01-16"),
        ("c", "2025-01-20"),
    ]
    assert partition_files(warehouse, "2025-01-20") == unaffected_files


@pytest.mark.parametrize(
    ("rule", "replaced"),
    [
        (
            MergeRule.ALWAYS,
            ["bare", "equal", "lower", "new", "newer", "older", "unstamped"],
        ),
        (MergeRule.UNLESS_OLDER, ["bare", "equal", "lower", "new", "newer"]),
        (MergeRule.LATEST_VERSION, ["bare", "equal", "new", "newer"]),
    ],
)
def test_merge_rules(spark, warehouse, rule, replaced):
    existing = [
        make_request(key, stamp=SECOND, agency="B")
        for key in ("older", "newer", "equal", "lower", "unstamped")
    ]
    warehouse.fact.append(
        make_fact_rows(spark, *existing, make_request("bare", stamp=None))
    )
    result = merge(
        warehouse,
        make_request("older", "2025-01-16", FIRST),
        make_request("newer", "2025-01-17", THIRD),
        make_request("equal", stamp=SECOND, agency="B"),
        make_request("lower", stamp=SECOND, agency="A"),
        *(make_request(key, stamp=None) for key in ("unstamped", "bare", "new")),
        rule=rule,
    )
    assert (
        values(
            warehouse.fact.read().filter("ingestion_source = 'streaming'"), "unique_key"
        )
        == replaced
    )
    assert (result.affected, warehouse.fact.read().count()) == (len(replaced), 7)


def test_merge_without_valid_keys_creates_empty_fact_table(warehouse):
    assert merge(warehouse, make_request(None)).affected == 0
    assert warehouse.fact.stored_columns() == FACT_SCHEMA.names
    assert warehouse.fact.read().isEmpty()


def test_next_merge_recovers_interrupted_publish(spark, warehouse, monkeypatch):
    warehouse.fact.append(
        make_fact_rows(spark, make_request("moved"), make_request("bystander"))
    )
    warehouse.build_summary()

    def truncate_partition_and_fail(table, *_):
        create_empty_df(spark, FACT_SCHEMA).write.mode("overwrite").parquet(
            f"{table.path}/created_day={JAN_15}"
        )
        raise OSError("made-up failure between dropping a day and writing it")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(
            tables.DatePartitionedTable, "_publish", truncate_partition_and_fail
        )
        merge(warehouse, make_request("moved", "2025-01-16"))
    assert warehouse.fact.read().isEmpty()

    merge(warehouse, make_request("other", "2025-03-01"))
    assert stored_days(warehouse) == [
        ("bystander", "2025-01-15"),
        ("moved", "2025-01-16"),
        ("other", "2025-03-01"),
    ]
    assert_same_frames(warehouse.summary.read(), daily_summary(warehouse.fact.read()))

    merge(warehouse, make_request("moved", "2025-01-17"))
    warehouse.fact.create()
    assert stored_days(warehouse) == [
        ("bystander", "2025-01-15"),
        ("moved", "2025-01-17"),
        ("other", "2025-03-01"),
    ]


def test_large_partition_is_split_into_clustered_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "LARGEST_FILE_ROWS", 100)
    common_fields = {"complaint_type": "Flooding", "status": "Open"}
    spike_requests = [
        make_request(str(n), borough=f"B{n % 7}", agency=f"A{n % 3}", **common_fields)
        for n in range(400)
    ]
    warehouse.fact.append(
        make_fact_rows(spark, *spike_requests, make_request("calm", "2025-01-16"))
    )

    rows_by_file = [
        pq.read_table(file, columns=list(CLUSTER_COLUMNS)).to_pylist()
        for file in partition_files(warehouse, JAN_15)
    ]
    cluster_keys = [tuple(row.values()) for rows in rows_by_file for row in rows]
    assert max(map(len, rows_by_file)) <= 150
    assert cluster_keys == sorted(cluster_keys)
    assert len(warehouse.fact.read([JAN_16]).inputFiles()) == 1
    assert warehouse.fact.read([date(2000, 1, 1), None]).isEmpty()


def test_merge_refreshes_summary_for_affected_months_only(spark, warehouse):
    day_by_key = {
        "moves": "2025-01-15",
        "stays": "2025-01-20",
        "alone": "2025-02-01",
        "far": "2025-05-05",
    }
    warehouse.fact.append(
        make_fact_rows(
            spark, *(make_request(key, day) for key, day in day_by_key.items())
        )
    )
    warehouse.build_summary()
    unaffected_files = warehouse.summary.read([date(2025, 5, 1)]).inputFiles()

    for _ in range(2):
        merge(
            warehouse,
            make_request("moves", "2025-03-01", closed_date="2025-03-02"),
            make_request("alone", None),
        )
        assert values(
            warehouse.summary.read(), "created_day", "requests", "total_hours"
        ) == [
            ("2025-01-20", 1, 0),
            ("2025-03-01", 1, 24),
            ("2025-05-05", 1, 0),
        ]
    assert warehouse.summary.read([date(2025, 5, 1)]).inputFiles() == unaffected_files


def test_merge_refreshes_summary_built_from_empty_fact_table(warehouse):
    warehouse.build_summary()
    merge(warehouse, make_request("a"))
    assert values(warehouse.summary.read(), "requests") == [1]


@pytest.mark.parametrize("view", ["session_view", "default.stored_view"])
def test_dashboard_view_reflects_subsequent_merges(warehouse, view):
    warehouse.view = view
    warehouse.set_up()
    assert warehouse.dashboard().isEmpty()
    merge(warehouse, make_request("a"), make_request("undated", None))
    assert values(warehouse.dashboard(), "unique_key", "resolution_hours") == [
        ("a", None)
    ]
    merge(warehouse, make_request("a", closed_date="2025-01-15T12:00:00"))
    assert values(warehouse.dashboard(), "unique_key", "resolution_hours") == [("a", 2)]
    warehouse.set_up()
    assert warehouse.fact.read().count() == 2


def test_refresh_updates_only_open_requests_with_one_source_match(spark, warehouse):
    existing = [
        make_request("open"),
        make_request("closed", closed_date="2025-01-16"),
        make_request("twice"),
        make_request("gone"),
    ]
    warehouse.fact.append(make_fact_rows(spark, *existing))
    incoming = [
        make_request(key, "2025-01-17", status="new")
        for key in ("open", "closed", "twice", "twice", "unknown")
    ]
    refresh_open(warehouse, make_raw_rows(spark, *incoming), clock=NOW)
    assert values(
        warehouse.fact.read(), "unique_key", "status", "source_partition_date"
    ) == [
        ("closed", None, "2025-01-15"),
        ("gone", None, "2025-01-15"),
        ("open", "new", "2025-01-17"),
        ("twice", None, "2025-01-15"),
    ]
