"""Tests for lake extraction, staging, the daily load and the run log."""

import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.compare import assert_same_frames
from tests.rows import (
    NOW,
    THIRD,
    make_fact_rows,
    frame,
    lake_lines,
    make_request,
    make_source_rows,
    values,
)
from wardhouse.days import DayRange
from wardhouse.jobs import run_log
from wardhouse.jobs.batch_load import (
    LoadFailedError,
    backfill,
    load_day,
    load_log_table,
    rebuild_from_lake,
)
from wardhouse.jobs.extract import extract
from wardhouse.jobs.merge import merge_raw
from wardhouse.jobs.staging import (
    StagingReport,
    stage_from_lake,
    stage_with_inferred_schema,
)
from wardhouse.plans.snapshot import TABLE_SCHEMAS
from wardhouse.session import create_local_df
from wardhouse.sources.requests import TableSource
from wardhouse.sources.warehouse import Warehouse

JAN_15, JAN_16, JAN_17, JAN_18 = DayRange.of("2025-01-15", "2025-01-18")


def source(spark, *requests):
    return TableSource(make_source_rows(spark, *requests))


@pytest.mark.parametrize(
    "day",
    [
        "yesterday",
        "2025-1-5",
        "20250105",
        "2025-02-30",
        "2025-01-05 ",
        datetime(2025, 1, 5),
    ],
)
def test_load_rejects_malformed_date(spark, warehouse, day):
    with pytest.raises(ValueError):
        load_day(warehouse, source(spark), JAN_15, override=day)
    assert not Path(warehouse.root).exists()


def test_backfill_rejects_reversed_range_or_naive_datetime(spark, warehouse):
    with pytest.raises(ValueError, match="reversed"):
        backfill(warehouse, source(spark), JAN_16, JAN_15)
    with pytest.raises(ValueError, match="time zone"):
        backfill(warehouse, source(spark), JAN_15, JAN_16, clock=datetime(2025, 6, 1))


def test_lake_stores_full_records_as_gzip_json_lines(spark, warehouse):
    record = {
        "unique_key": "007",
        "created_date": "2025-01-15T10:00:00",
        "note": "café\n🚧",
        "place": {"at": [1.5]},
    }
    schema = "unique_key string, created_date string, note string, place struct<at: array<double>>"
    manifest = extract(
        TableSource(create_local_df(spark, [record.values()], schema)),
        warehouse.lake,
        JAN_15,
        clock=NOW,
    )

    (file,) = Path(manifest.first().lake_location).glob("*.gz")
    text = gzip.decompress(file.read_bytes()).decode()
    assert file.parent.name == "created_date=2025-01-15"
    assert "café\\n🚧" in text
    lineage = {
        "source_partition_date": "2025-01-15",
        "etl_extracted_at_utc": NOW.isoformat(),
    }
    assert json.loads(text) == record | lineage | {"source_dataset_id": "city-req1"}


def test_rerun_overwrites_only_requested_partitions_and_skips_empty_days(
    spark, warehouse, caplog
):
    initial_source = source(
        spark, *(make_request(str(day), str(day)) for day in (JAN_15, JAN_16, JAN_17))
    )
    extract(initial_source, warehouse.lake, JAN_15, JAN_17)
    manifest = extract(
        source(spark, make_request("new"), make_request("ignored", "2025-01-17")),
        warehouse.lake,
        JAN_15,
        JAN_16,
    )

    manifest_rows = values(manifest, "target_date", "row_count", "outcome")
    assert manifest_rows == [("2025-01-15", 1, "ok"), ("2025-01-16", 0, "empty")]
    assert values(warehouse.lake.records(), "unique_key") == [
        "2025-01-16",
        "2025-01-17",
        "new",
    ]
    assert "no records for 2025-01-16" in caplog.text


def test_large_partition_is_split_across_files_even_if_all_rows_are_duplicates(
    spark, warehouse
):
    lines = spark.range(60_000).selectExpr(
        "date_add(DATE '2025-01-15', int(id % 2)) AS folder_day",
        "if(id % 2 = 0, '{}', string(id)) AS line",
    )
    assert warehouse.lake.publish(lines) == {JAN_15: 30_000, JAN_16: 30_000}
    assert (
        min(len(warehouse.lake.lines([day]).inputFiles()) for day in (JAN_15, JAN_16))
        >= 3
    )
    assert_same_frames(warehouse.lake.lines(), lines)


def test_staging_is_overwritten_and_preserves_time_of_day(spark, warehouse):
    assert stage_from_lake(warehouse) == StagingReport(0, 0)
    # The malformed lines are synthetic.
    lines = {
        JAN_15: [make_request("a"), "", '{"unique_key": "cut', '{"unique_key":\r5}'],
        JAN_16: [make_request("b")],
    }
    warehouse.lake.publish(lake_lines(spark, lines))

    assert stage_from_lake(warehouse) == StagingReport(3, 2)
    assert stage_from_lake(warehouse, [JAN_15, JAN_18]) == StagingReport(2, 2)
    assert values(
        warehouse.daily_staging.read(), "folder_day", "unique_key", "created_date"
    ) == [
        ("2025-01-15", "5", None),
        ("2025-01-15", "a", "2025-01-15T10:00:00"),
    ]


def test_schema_inference_preserves_new_and_nested_fields(spark, warehouse):
    assert stage_with_inferred_schema(warehouse).isEmpty()
    lines = [
        '{"unique_key": 1, "tags": ["x"], "place": {"floor": 2}, "urgent": false, "urgent": true}',
        '{"unique_key": "02", "Urgent": "very", "folder_day": "own"}',
        '{"unique_key": 3} {"doubled": 4}',
    ]
    warehouse.lake.publish(lake_lines(spark, {JAN_15: lines, JAN_16: ['{"later": 1}']}))

    staged_df = stage_with_inferred_schema(warehouse, [JAN_15])
    assert dict(staged_df.dtypes) == {
        "folder_day": "date",
        "folder_day_2": "string",
        "place": "struct<floor:bigint>",
        "tags": "array<string>",
        "unique_key": "string",
        "urgent": "boolean",
        "Urgent_2": "string",
    }
    assert values(
        staged_df, "unique_key", "folder_day", "urgent", "Urgent_2", "folder_day_2"
    ) == [
        ("02", "2025-01-15", None, "very", "own"),
        ("1", "2025-01-15", True, None, None),
    ]


def test_override_sets_load_date_and_rerun_is_idempotent(spark, warehouse):
    requests = source(spark, make_request("a"), make_request("b", "2025-01-16"))
    load_day(warehouse, requests, JAN_15, "2025-01-16", clock=NOW).raise_if_failed()
    first_load = warehouse.fact.read().toArrow()
    load_day(warehouse, requests, JAN_16, "", clock=NOW).raise_if_failed()
    assert first_load["unique_key"].to_pylist() == ["b"]
    assert warehouse.fact.read().toArrow() == first_load


def test_failed_staging_gate_blocks_merge(spark, warehouse):
    report = load_day(
        warehouse, source(spark, make_request("a"), make_request(None)), JAN_15
    )
    with pytest.raises(
        LoadFailedError,
        match=r"staging_gate \(keys_filled, keys_unique\) failed on 2025-01-15",
    ):
        report.raise_if_failed()
    assert warehouse.fact.read().isEmpty()


def test_failed_warehouse_gate_does_not_roll_back_merge(spark, warehouse):
    merge_raw(
        warehouse, make_source_rows(spark, make_request("undated", None)), "streaming"
    )
    report = load_day(warehouse, source(spark, make_request("a")), JAN_15)
    assert report.skipped_days == []
    assert values(load_log_table(warehouse).read(), "failed_step", "failed_rules") == [
        ("warehouse_gate", ["created_filled"])
    ]
    assert values(warehouse.fact.read(), "unique_key") == ["a", "undated"]


def test_backfill_matches_sequential_daily_loads(spark, warehouse, tmp_path):
    invalid_batch = [
        make_request(key, "2025-01-18") for key in ("moves", "twice", "twice")
    ]
    requests = source(
        spark,
        make_request("stays"),
        make_request("moves"),
        make_request("moves", "2025-01-17"),
        *invalid_batch,
    )
    report = backfill(warehouse, requests, JAN_15, JAN_18, clock=NOW)

    sequential_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    daily_results = [
        load_day(sequential_warehouse, requests, day, clock=NOW).days[0]
        for day in DayRange(JAN_15, JAN_18)
    ]
    assert list(report.days) == daily_results
    assert [day.failed_step for day in report.days] == [
        None,
        "extract",
        None,
        "staging_gate",
    ]
    assert report.skipped_days == [JAN_16, JAN_18]
    assert values(warehouse.fact.read(), "source_partition_date") == [
        "2025-01-15",
        "2025-01-17",
    ]
    assert_same_frames(warehouse.fact.read(), sequential_warehouse.fact.read())


def test_later_corrections_do_not_mask_earlier_gate_failures(spark, warehouse):
    existing = [
        make_request("undated", None),
        make_request("stray"),
        *[make_request("twice", "2025-02-01")] * 2,
    ]
    warehouse.fact.append(make_fact_rows(spark, *existing))
    corrections = [
        make_request("undated", "2025-01-16"),
        make_request("twice", "2025-01-17"),
        make_request("stray", "2025-01-17"),
    ]
    report = backfill(
        warehouse,
        source(spark, make_request("a"), *corrections),
        JAN_15,
        JAN_17,
        clock=NOW,
    )
    assert [day.failed_rules for day in report.days] == [
        ("day_count_matches", "keys_unique", "created_filled"),
        ("keys_unique",),
        (),
    ]


def test_rebuild_uses_latest_valid_partition_regardless_of_extract_timestamps(
    spark, warehouse
):
    lines = {
        JAN_15: [make_request("7", stamp=THIRD, status="first")],
        JAN_16: [make_request(7, status="second")],
        JAN_17: [make_request("7", status="beside a damaged line"), "{"],
        JAN_18: [make_request("7"), make_request(7)],
    }
    warehouse.lake.publish(lake_lines(spark, lines))
    assert rebuild_from_lake(warehouse).skipped_days == [JAN_17, JAN_18]
    assert values(warehouse.fact.read(), "unique_key", "status") == [("7", "second")]


@pytest.fixture
def logged_runs(spark):
    """Return a log of six runs, with ids in reverse start order, and their staged rows."""
    runs = {
        6: (None, ["a", "b"]),
        5: ("", ["a"]),
        4: ("soon", ["a"]),
        3: ("", []),
        2: ("", ["a", None]),
        1: ("", ["b", "b"]),
    }
    log = [
        (run_id, JAN_15, override, NOW - timedelta(hours=run_id))
        for run_id, (override, _) in runs.items()
    ]
    rows = [
        make_request(key, status=f"run {run_id}", run_id=run_id)
        for run_id, (_, keys) in runs.items()
        for key in keys
    ]
    orphan_row = make_request("c", run_id=99)
    return create_local_df(spark, log, TABLE_SCHEMAS["batch_runs"]), frame(
        spark, [*rows, orphan_row], TABLE_SCHEMAS["daily_staging"]
    )


def test_pending_runs_are_processed_in_start_order_across_restarts(
    warehouse, logged_runs
):
    assert run_log.process_pending_runs(warehouse, *logged_runs, stop_after=1) == 1
    assert values(warehouse.fact.read(), "status") == ["run 6", "run 6"]
    assert run_log.process_pending_runs(warehouse, *logged_runs) == 5
    assert run_log.process_pending_runs(warehouse, *logged_runs) == 0

    assert values(warehouse.fact.read(), "unique_key", "status", "etl_loaded_at") == [
        ("a", "run 5", NOW - timedelta(hours=5)),
        ("b", "run 6", NOW - timedelta(hours=6)),
    ]
    outcomes = ["repeated_key", "null_key", "empty", "bad_date", "merged", "merged"]
    assert values(
        run_log.recorded_runs_table(warehouse).read(), "run_id", "outcome"
    ) == list(enumerate(outcomes, start=1))


def test_latest_non_empty_run_republishes_its_partition(spark, warehouse, logged_runs):
    warehouse.lake.publish(
        lake_lines(
            spark, {JAN_15: [make_request("old")], JAN_16: [make_request("other")]}
        )
    )
    unaffected_files = warehouse.lake.lines([JAN_16]).inputFiles()
    run_log.republish_runs(warehouse.lake, *logged_runs)
    assert values(warehouse.lake.records(), "unique_key") == ["b", "b", "other"]
    assert warehouse.lake.lines([JAN_16]).inputFiles() == unaffected_files
